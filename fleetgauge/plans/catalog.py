"""Job discovery by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import plans

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions under ``fleetgauge.plans`` that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs
