"""The landing area: uploaded files, their text lines and the load log.

Every upload is one row of ``upload_files``; its text is in ``upload_lines``,
one row per line; ``load_log`` records which stage of which upload a loading
run committed.  This module validates uploads (routing) and reads the lines of
accepted uploads as headerless CSV bound by position to the target table's
fixed schema.  Parsing is per line and narrow: no shuffle.

Load order is ``load_ts``, then ``file_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.csv_text import csv_fields, field_count, strip_carriage_return, typed_value
from talentlake.schemas import ALLOWED_FILES, DEPARTMENTS, EMPLOYEE_FILE, EMPLOYEE_TARGET

LOAD_ORDER = ("load_ts", "file_id")


def load_order_cols() -> list[Column]:
    return [F.col(c) for c in LOAD_ORDER]


@dataclass(frozen=True)
class LandingTables:
    """The three landing tables as DataFrames.

    ``lines_together`` says that the lines of an upload lie together, as those of a file do.
    """

    files: DataFrame
    lines: DataFrame
    log: DataFrame | None = None
    lines_together: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, root: str, with_log: bool = True, line_partitions: int | None = None
    ) -> "LandingTables":
        """Read ``upload_files``, ``upload_lines`` and ``load_log`` Parquet under ``root``.

        ``line_partitions`` deals the lines anew over so many partitions, for
        tables written as a few large row groups, which few tasks can read.
        """
        base = root.rstrip("/")
        files = spark.read.parquet(f"{base}/upload_files.parquet")
        lines = spark.read.parquet(f"{base}/upload_lines.parquet")
        if line_partitions:
            lines = lines.repartition(line_partitions)
        log = spark.read.parquet(f"{base}/load_log.parquet") if with_log else None
        return cls(files, lines, log)


def route_column(file_name: Column, allowed: tuple[str, ...] = ALLOWED_FILES) -> tuple[Column, Column]:
    """(target, reason) for a file name: the table it loads, or why it is refused.

    The name must equal an allowed name byte for byte.  The reason is the first
    that holds: ``missing``, ``empty``, ``not_csv``, ``not_allowed``.
    """
    target = F.when(file_name.isin(*allowed), F.substring_index(file_name, ".", 1))
    reason = (
        F.when(target.isNotNull(), F.lit(None).cast("string"))
        .when(file_name.isNull(), F.lit("missing"))
        .when(file_name == "", F.lit("empty"))
        .when(~file_name.endswith(".csv"), F.lit("not_csv"))
        .otherwise(F.lit("not_allowed"))
    )
    return target, reason


def routes(files: DataFrame, allowed: tuple[str, ...] = ALLOWED_FILES) -> DataFrame:
    """Every upload with ``target`` and ``reason`` (no ordering column)."""
    target, reason = route_column(F.col("file_name"), allowed)
    return files.select("file_id", "file_name", "load_ts", target.alias("target"), reason.alias("reason"))


def routed_uploads(files: DataFrame, allowed: tuple[str, ...] = ALLOWED_FILES) -> DataFrame:
    """Accepted uploads only: ``file_id, target, load_ts``."""
    return routes(files, allowed).where(F.col("target").isNotNull()).select("file_id", "target", "load_ts")


def _routed_text(routed: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty lines of routed uploads, carriage return removed, read once into ``_f``.

    The manifest side of the join is small (one row per upload) and Spark
    broadcasts it when its measured size allows.
    """
    text = strip_carriage_return(F.col("line"))
    return (
        lines.select("file_id", "line_no", text.alias("_text"))
        .where(F.col("_text") != "")
        .join(routed, "file_id")
        .select("file_id", "line_no", "target", "load_ts", "_text", csv_fields(F.col("_text"), len(EMPLOYEE_FILE)).alias("_f"))
    )


def parse_lines(routed: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the lines of routed uploads by position against their target's schema.

    One row per non-empty line (after removing one trailing carriage return).
    Fields bind by position; missing fields are NULL, extra ones ignored, empty
    ones NULL.  Integer fields are NULL unless they are a sign plus digits in
    32-bit range.  A header line is an ordinary row with a NULL id.  Lines of
    unknown or refused uploads drop out in the join with the manifest.

    Dimension files have the first fields of an employee file, an id and a name,
    so one set of columns serves all targets.  The typed fields come out of a
    one-element ``inline`` generator.  Filters that later code puts on them (for
    example "all keys present") cannot be pushed below a generator, so each line
    is read and converted exactly once instead of once per use inside a
    pushed-down predicate.
    """
    values = []
    for place, field in enumerate(EMPLOYEE_FILE.fields):
        value = typed_value(F.col(f"_f.f{place + 1}"), field.dataType)
        if place >= len(DEPARTMENTS):
            value = F.when(F.col("target") == EMPLOYEE_TARGET, value)
        values.append(value.alias("name_text" if field.name == "name" else field.name))
    return _routed_text(routed, lines).select("file_id", "line_no", "target", "load_ts", F.inline(F.array(F.struct(*values))))


def field_counts(routed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per non-empty routed line: its first fields as ``_f`` and the number of all as ``fields``."""
    return _routed_text(routed, lines).withColumn("fields", field_count(F.col("_text")))
