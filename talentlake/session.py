"""A SparkSession configured the way the jobs expect.

Hire times carry their own UTC marker and are read without the session zone,
but load times are shown in the session zone, so UTC keeps printed values
equal to the stored ones.  Adaptive execution re-plans joins and shuffle
partition counts from measured sizes and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "talentlake", **conf: str) -> SparkSession:
    """Get or create a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
