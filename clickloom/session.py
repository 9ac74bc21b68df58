"""Spark session setup for standalone jobs. The library also works with any existing session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every raw table has its own generated classes, which overflow the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, so very wide tables are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a year of daily partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Spark regenerates the plan description after every stage, and the verbose default is slow for plans this wide.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def open_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("clickloom").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the session's input split size at `size` bytes, unless it is already smaller."""
    config_key = "spark.sql.files.maxPartitionBytes"
    number, unit = re.match(
        r"(\d+)([bkmgtp]?)", spark.conf.get(config_key).strip().lower()
    ).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") <= size:
        yield
        return
    original_value = spark.conf.get(config_key, None)
    spark.conf.set(config_key, size)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(config_key)
        else:
            spark.conf.set(config_key, original_value)
