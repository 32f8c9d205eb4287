"""CSV files in a folder, read as landing tables.

Files are read as text, one record per line, so the same parser and the same
fixed schemas serve files and stored upload lines.  The lines are stored once as
a work table: a refresh of one dimension then reads little more than its own file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.schemas import ALLOWED_FILES
from talentlake.sources.landing import LandingTables
from talentlake.sources.tables import stored


def csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as an upload: ``path, file_id, file_name, load_ts``.

    The load time is the file's modification time in whole seconds.  The id is
    a hash of path, time and length, so a file sent again under its old name is
    a new upload.  No file is opened for this.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    meta = files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    return meta.select(
        "path",
        F.xxhash64("path", "modified", "size").alias("file_id"),
        "file_name",
        F.date_trunc("second", "modified").alias("load_ts"),
    )


def text_of_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """Lines of some files under ``folder``: ``path, start, place, line``.  No other file is opened."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .option("lineSep", "\n")
        .text(folder)
        .where(F.col("_metadata.file_path").isin(paths))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )


def land_csv_files(
    spark: SparkSession, folder: str, uploads: DataFrame | None = None, loaded: DataFrame | None = None
) -> LandingTables:
    """Landing tables of the files under ``folder``.

    ``uploads`` has one row per file, with the columns of ``csv_uploads``; files
    that share a ``file_id`` are parts of one upload, in the order of their
    paths.  Files whose name does not load and uploads in ``loaded``
    (``file_id``) are not read; they have no lines.
    """
    if uploads is None:
        uploads = csv_uploads(spark, folder)
    wanted = uploads.where(F.col("file_name").isin(*ALLOWED_FILES)).select("path", "file_id")
    if loaded is not None:
        wanted = wanted.join(loaded, "file_id", "left_anti")
    wanted = stored(wanted, "csv-files")
    # One short text for each new file, as many as Spark's own listing holds.
    text = text_of_files(spark, folder, [r.path for r in wanted.select("path").collect()])
    lines = stored(text.join(wanted, "path"), "csv-lines")
    # A file may be read in several blocks.  Lines are numbered within their block, after all lines before it.
    before = Window.partitionBy("file_id").orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file_id", "path", "start")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
        .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    )
    # Blocks, like uploads, are stored: Spark then knows that they are few and sends them to the lines.
    numbered = lines.join(stored(blocks, "csv-blocks"), ["file_id", "path", "start"]).select(
        "file_id", (F.col("place") - F.col("first") + F.col("before") + 1).cast("int").alias("line_no"), "line"
    )
    return LandingTables(stored(uploads.drop("path").distinct(), "csv-uploads"), numbered, lines_together=True)
