"""Run parameters fixed once per run.

A run's ``run_ts`` (the load time stamped on combined rows) and its day are
resolved once and passed down, so a rerun with the same parameters gives
identical rows.  ``ranklake.run_ts`` in the session conf overrides the
default load time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Load time stamped on combined rows when a run names none: midnight after the
# last captured day, so reruns are reproducible.
DEFAULT_RUN_TS = "2024-07-01 00:00:00"


def resolve_run_ts(spark: SparkSession, run_ts: str | None = None) -> str:
    """The run's load time: the argument, else the session conf, else the default."""
    if run_ts is not None:
        return run_ts
    return spark.conf.get("ranklake.run_ts", None) or DEFAULT_RUN_TS
