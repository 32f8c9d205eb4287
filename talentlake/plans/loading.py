"""Loading: dimension refresh, employee history, per-upload cleaning, current state.

All of it is derived from the parsed landing lines with DataFrame operations:

* dimensions: the last accepted refresh of each dimension, one row per id;
* history: every parsed employee row of every accepted upload, uncleaned,
  stamped with the upload's load time;
* clean batches: per upload, rows missing a key dropped, then one row per id;
* current state: the clean batches upserted in load order.  An id keeps the
  hire time of the first upload that held it and takes name, department, job
  and load time from the last one.  ``upsert_state`` does this in one
  aggregation keyed by id, so there is no per-upload loop and no join per
  upload, however many uploads there are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.dedup import dedup_by_key
from talentlake.operators.upsert import upsert_into_state, upsert_state
from talentlake.schemas import DIMENSION_TARGETS, EMPLOYEE_TARGET
from talentlake.sources.landing import LOAD_ORDER, LandingTables, parse_lines, routed_uploads
from talentlake.sources.tables import stored

HISTORY_COLUMNS = ("file_id", "line_no", "id", "name", "datetime", "department_id", "job_id", "load_timestamp")
CURRENT_COLUMNS = ("id", "name", "datetime", "department_id", "job_id", "load_timestamp")
KEY_COLUMNS = ("id", "department_id", "job_id")
# Within one upload, rows of the same id are ranked by these, ascending, NULLs last;
# line_no only separates rows that are equal in every other column.
SURVIVOR_ORDER = ("name", "datetime", "department_id", "job_id", "line_no")


def last_upload_of(routed: DataFrame, target: str) -> DataFrame:
    """One-row frame: the manifest row of the last accepted upload for ``target``.

    A global aggregate without grouping keys always yields exactly one row,
    so joining with it broadcasts a proven single row.
    """
    return (
        routed.where(F.col("target") == target)
        .agg(F.max(F.struct(*[F.col(c) for c in LOAD_ORDER], F.col("target"))).alias("_last"))
        .select("_last.file_id", "_last.target", "_last.load_ts")
        .where(F.col("file_id").isNotNull())
    )


def dimension_rows(routed: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Parsed rows of the last accepted ``target`` upload: ``file_id, line_no, id, name_text``.

    Only that upload's lines are read: its id reaches the scan as a scalar
    subquery, so row groups and files without it are skipped.
    """
    last = last_upload_of(routed, target)
    own = lines.where(F.col("file_id") == last.select("file_id").scalar())
    return parse_lines(F.broadcast(last), own).select("file_id", "line_no", "id", "name_text")


def dimension_table(rows: DataFrame, name_column: str) -> DataFrame:
    """One row per id (NULL ids are one group); the smallest name wins, NULL last."""
    table = rows.select("id", F.col("name_text").alias(name_column))
    return dedup_by_key(table, ["id"])


def history_rows(parsed: DataFrame) -> DataFrame:
    """Every parsed employee line, uncleaned, stamped with its upload's load time."""
    return parsed.where(F.col("target") == EMPLOYEE_TARGET).select(
        "file_id",
        "line_no",
        "id",
        F.col("name_text").alias("name"),
        "datetime",
        "department_id",
        "job_id",
        F.col("load_ts").alias("load_timestamp"),
    )


def keyed_rows(history: DataFrame) -> DataFrame:
    """History rows that have every key: the NULL filter runs before any dedup."""
    cond = F.lit(True)
    for c in KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return history.where(cond)


def clean_batches(history: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Each upload cleaned alone: keyed rows, then one row per (file_id, id)."""
    survivors = dedup_by_key(
        keyed_rows(history).select("file_id", "id", *SURVIVOR_ORDER, "load_timestamp"),
        ["file_id", "id"],
        order_by=SURVIVOR_ORDER,
    )
    cols = ["file_id", "id", "name", "datetime", "department_id", "job_id", "load_timestamp"]
    if keep_line_no:
        cols.insert(2, "line_no")
    return survivors.select(*cols)


def _state_arguments(rows: DataFrame) -> dict:
    # Rows that only line_no tells apart leave the same state, so it is left out.
    return {
        "rows": rows.select(F.unix_micros("load_timestamp").alias("_ts"), "file_id", *CURRENT_COLUMNS),
        "key": "id", "batch_order": ("_ts", "file_id"), "values": CURRENT_COLUMNS[1:], "row_order": SURVIVOR_ORDER[:-1], "first_values": ("datetime",),
    }


def employee_state(rows: DataFrame, count_as: str | None = None) -> DataFrame:
    """The upserted state of keyed history rows, mergeable with that of any others.

    ``rows`` are keyed history rows (``file_id``, the five fields,
    ``load_timestamp``); uncleaned duplicates are fine, the per-upload survivor
    is chosen inside the same aggregation.
    """
    return upsert_state(**_state_arguments(rows), count_as=count_as)


def upserted_state(before: DataFrame | None, rows: DataFrame) -> DataFrame:
    """A stored state of employees after the upsert of more keyed history rows, in one aggregation of both."""
    return employee_state(rows) if before is None else upsert_into_state(before, **_state_arguments(rows))


def current_rows(state: DataFrame, *extra: str) -> DataFrame:
    """The current table that a state of employees describes: the hire time first stored, all else from the last upload."""
    columns = [F.col("first.datetime") if c == "datetime" else F.col(f"last.{c}") for c in CURRENT_COLUMNS[1:]]
    return state.select("id", *columns, *extra)


def fold_current(rows: DataFrame, count_as: str | None = None) -> DataFrame:
    """Current state after upserting every upload of ``rows`` in load order."""
    return current_rows(employee_state(rows, count_as), *([count_as] if count_as else []))


class Hiring:
    """Derived tables of one landing area, built lazily and shared between reports."""

    def __init__(self, landing: LandingTables):
        self.landing = landing

    @cached_property
    def routed(self) -> DataFrame:
        return routed_uploads(self.landing.files)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_lines(self.routed, self.landing.lines)

    @cached_property
    def history(self) -> DataFrame:
        return history_rows(self.parsed)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_batches(self.history)

    @cached_property
    def current(self) -> DataFrame:
        return fold_current(keyed_rows(self.history))

    def dimension_rows(self, target: str, routed: DataFrame | None = None) -> DataFrame:
        """Parsed rows of the last accepted ``target`` upload among ``routed`` (default: all)."""
        return dimension_rows(self.routed if routed is None else routed, self.landing.lines, target)

    @cached_property
    def dimension_history(self) -> DataFrame:
        """Parsed rows of every accepted dimension upload.

        The smallest and largest of their ids reach the scan as scalar
        subqueries, so row groups and files outside that range are skipped.
        """
        uploads = self.routed.where(F.col("target").isin(*DIMENSION_TARGETS))
        first, last = (uploads.agg(end("file_id")).scalar() for end in (F.min, F.max))
        return parse_lines(uploads, self.landing.lines.where(F.col("file_id").between(first, last)))

    def history_once(self) -> DataFrame:
        """The history rows written once, for jobs that read them several times."""
        return stored(self.history, "history")

    def current_once(self) -> DataFrame:
        """The current table written once to the checkpoint folder, for jobs that read it several times.

        Each read of ``current`` would otherwise parse every landing line and
        shuffle the history again.
        """
        return stored(self.current, "current")

    @cached_property
    def departments(self) -> DataFrame:
        return dimension_table(self.dimension_rows("departments"), "department")

    @cached_property
    def jobs(self) -> DataFrame:
        return dimension_table(self.dimension_rows("jobs"), "job")
