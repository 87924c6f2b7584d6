"""Jobs that process the fleet's tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also have a ``run_`` (batch) or ``start_`` (streaming) entry point that takes storage locations. If a
job can be expressed in plain SQL, the equivalent query is in an adjacent ``.sql`` file named after the job.
"""
