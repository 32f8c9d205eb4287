"""Relational databases over JDBC: report queries in, tables out.

The caller supplies the JDBC URL and connection properties (user, password,
driver class); nothing here names a database.

* ``read_query`` runs a SQL statement inside the database and exposes its
  result as a DataFrame (one partition: the database does the work).
* ``read_table`` reads a whole table in parallel, split into ranges of a
  numeric column, for tables too large for one connection.
* ``write_table`` appends or replaces a table in batched inserts.  Limits the
  database enforces (key, ``VARCHAR(n)``) should be checked first with
  ``constraint_violations`` so offending rows are quarantined instead of
  failing the write half way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Rows per INSERT batch; the original loader appended history 1000 rows at a time.
DEFAULT_BATCH_SIZE = 1000

# Column types for tables Spark creates, matching the stored tables' limits.
EMPLOYEE_COLUMN_TYPES = "name VARCHAR(255), datetime VARCHAR(50)"


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str]) -> DataFrame:
    """The result of ``query``, run by the database, as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
) -> DataFrame:
    """A whole table read by ``num_partitions`` connections over ranges of ``partition_column``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "append",
    batch_size: int = DEFAULT_BATCH_SIZE,
    column_types: str | None = None,
    max_connections: int | None = None,
) -> None:
    """Write ``df`` to ``table`` in inserts of ``batch_size`` rows.

    ``mode="overwrite"`` truncates an existing table instead of dropping it, so
    its declared keys and column limits survive.  ``max_connections`` caps the
    number of tasks writing at once (Spark coalesces to it).
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
