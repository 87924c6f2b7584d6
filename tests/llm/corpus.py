"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables used to generate synthetic text for each language.
SYLLABLES = {
    "en": "th er ing an ed wh ly sh ou ea tion ble".split(),
    "de": "sch ung ein keit tz pf ü ver ge lich ß ach".split(),
    "es": "ción ñ ado os ue mente ll rr ez í ga ja".split(),
    "fi": "ää kk lä uu ssa ks yö ine pä ii hy mm".split(),
    "ru": "ст ов ра ни ко пр ый ать же чи ло да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!",
    "One",
    "two  WORDS\n",
    "\x00 nul\x00inside \x1c",
    "İstanbul ΟΔΟΣ Straße ǅ 😀 👩‍👩‍👧 naïve  thin  space  \n\n\nend　 \u0085 .",
    "漢字だけの文には空白がない。" * 40,
    "x" * 5000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, about a third of which are short, high-frequency words."""
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4, 5])))
        for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.12) for word in words)
        .capitalize()
        .rstrip(".")
        + "."
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words_of(text)]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_records(df)}
