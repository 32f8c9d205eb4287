"""Dense 1-based numbering of rows in a total order, without one-task windows.

``row_number()`` over a window with no partition moves every row into one
task.  Here the rows are range-partitioned and sorted by Spark, each row gets
its position inside its partition, and a tiny table of per-partition counts
(one row per partition, so its size is bounded by the partition count, not
the data) turns positions into global numbers.  The sorted rows are
checkpointed first so both uses see the same partition assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.sources.tables import ensure_checkpoint_dir


def ordinal(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add column ``name``: the 1-based rank of each row under ``order_by``.

    ``order_by`` must be a total order (no ties) for the numbering to be
    reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    marked = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        marked.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
        .drop("_part", "_pos", "_offset")
    )
