"""Audits of the loaded data: what the loads refuse, change, lose or merge.

Each function derives one table from the landing tables (through ``Hiring``)
with joins and aggregations keyed by upload and employee id.  Per-id windows
run only over clean batches, which hold one row per (upload, id): a window
partition is then at most as large as the number of uploads, never the
number of raw lines, however hot an id is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.csv_text import is_bad_int, strip_carriage_return
from talentlake.functions.hire_time import hire_quarter, hire_year, is_valid_hire_time, parse_hire_time
from talentlake.functions.names import name_key
from talentlake.operators.constraints import constraint_violations
from talentlake.operators.dedup import dedup_by_key
from talentlake.operators.key_bits import key_bits, split_by_bits
from talentlake.plans.loading import (
    SURVIVOR_ORDER,
    Hiring,
    dimension_table,
    fold_current,
    keyed_rows,
)
from talentlake.schemas import DATETIME_MAX_CHARS, DIMENSION_TARGETS, EMPLOYEE_TARGET, NAME_MAX_CHARS
from talentlake.sources.landing import field_counts
from talentlake.sources.tables import stored

DIMENSION_NAME_COLUMN = {"departments": "department", "jobs": "job"}


# ---------------------------------------------------------------- history rules


def history_constraint_violations(history: DataFrame) -> DataFrame:
    """History rows a keyed, length-limited table would refuse, one row per broken rule."""
    return constraint_violations(
        history,
        not_null=["id"],
        max_lengths={"name": NAME_MAX_CHARS, "datetime": DATETIME_MAX_CHARS},
    ).select("file_id", "line_no", "rule", "id")


def dimension_constraint_violations(h: Hiring) -> DataFrame:
    """Rows of the current dimension uploads with a NULL or repeated id, or a too-long name."""
    parts = []
    for target in DIMENSION_TARGETS:
        rows = h.dimension_rows(target).withColumn("target", F.lit(target))
        parts.append(
            constraint_violations(
                rows,
                not_null=["id"],
                max_lengths={"name_text": NAME_MAX_CHARS},
                rule_names={"name_text_too_long": "name_too_long"},
                repeated=["id"],
                within=["file_id"],
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select("target", "file_id", "line_no", "rule", "id", "name_text")


def malformed_lines(h: Hiring) -> DataFrame:
    """Routed lines with the wrong number of fields or a non-empty field that is no integer."""
    lines = field_counts(h.routed, h.landing.lines)
    employee = F.col("target") == EMPLOYEE_TARGET
    expected = F.when(employee, F.lit(5)).otherwise(F.lit(2))
    bad_int = is_bad_int(F.col("_f.f1")) | (employee & (is_bad_int(F.col("_f.f4")) | is_bad_int(F.col("_f.f5"))))
    flagged = lines.select(
        "file_id",
        "line_no",
        F.col("fields").cast("int").alias("fields"),
        (F.col("fields") < expected).alias("short"),
        (F.col("fields") > expected).alias("long"),
        bad_int.alias("bad_int"),
    )
    return flagged.where(F.col("short") | F.col("long") | F.col("bad_int"))


# ---------------------------------------------------------------- rejected rows


def _survivor_lines(history: DataFrame) -> DataFrame:
    """(file_id, id, line_no) of the row each upload keeps per id."""
    kept = dedup_by_key(
        keyed_rows(history).select("file_id", "id", *SURVIVOR_ORDER),
        ["file_id", "id"],
        order_by=SURVIVOR_ORDER,
    )
    return kept.select("file_id", "id", F.col("line_no").alias("_kept_line"))


def _unkeyed_rows(history: DataFrame) -> DataFrame:
    """History rows without a key, with the first missing one as ``reason``."""
    missing = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("department_id").isNull(), F.lit("null_department_id"))
        .when(F.col("job_id").isNull(), F.lit("null_job_id"))
    )
    return history.where(missing.isNotNull()).withColumn("reason", missing)


def history_with_reason(history: DataFrame) -> DataFrame:
    """Every history row with ``reason``: NULL for the row its upload keeps.

    Rows missing a key get the first missing key's reason without any join;
    keyed rows are compared with their upload's survivor for that id, a join of
    all keyed rows against one row per (upload, id).
    """
    keyed = keyed_rows(history)
    checked = keyed.join(_survivor_lines(history), ["file_id", "id"]).select(
        *history.columns,
        F.when(F.col("line_no") != F.col("_kept_line"), F.lit("duplicate_id")).alias("reason"),
    )
    return checked.unionByName(_unkeyed_rows(history))


def refused_rows(history: DataFrame) -> DataFrame:
    """The rows of ``history_with_reason`` that have a reason.

    Ids that an upload repeats are found first, by counting.  The history is not
    shuffled to pick out their rows: a bit table leaves out most others before
    the join.  Only the rows found are compared.
    """
    keyed = keyed_rows(history)
    repeated = keyed.groupBy("file_id", "id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")
    repeated = stored(repeated, "repeated-ids")
    likely = split_by_bits(keyed, "id", stored(key_bits(repeated, "id"), "repeated-bits"))[0]
    rows = stored(likely.join(repeated, ["file_id", "id"], "left_semi"), "repeated-rows")
    return history_with_reason(rows).where(F.col("reason").isNotNull()).unionByName(_unkeyed_rows(history))


def rejected_rows(history: DataFrame) -> DataFrame:
    """History rows the current table does not take from their upload, with the reason."""
    return refused_rows(history).select("file_id", "line_no", "reason", "id", "name", "datetime", "department_id", "job_id")


def batch_quality_summary(h: Hiring) -> DataFrame:
    """Per employee upload: lines, parsed rows, rejects per reason, kept rows, bad hire times."""
    uploads = h.routed.where(F.col("target") == EMPLOYEE_TARGET).select("file_id")
    lines = (
        h.landing.lines.join(uploads, "file_id")
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    reason = F.col("reason")
    rows = history_with_reason(h.history_once()).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("parsed"),
        *[F.count_if(reason == r).alias(r) for r in ("null_id", "null_department_id", "null_job_id", "duplicate_id")],
        F.count_if(reason.isNull()).alias("kept"),
        F.count_if(reason.isNull() & ~is_valid_hire_time(F.col("datetime"))).alias("bad_datetime"),
    )
    counts = ["parsed", "null_id", "null_department_id", "null_job_id", "duplicate_id", "kept", "bad_datetime"]
    return (
        uploads.join(lines, "file_id", "left")
        .join(rows, "file_id", "left")
        .select(
            "file_id",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        )
    )


# ---------------------------------------------------------------- current table


def unparseable_hire_times(current: DataFrame) -> DataFrame:
    """Current ids whose stored hire time is NULL or not a valid timestamp."""
    dt = F.col("datetime")
    return current.where(~is_valid_hire_time(dt)).select(
        "id",
        "datetime",
        dt.isNull().alias("missing"),
        F.coalesce(dt.startswith("2021"), F.lit(False)).alias("starts_2021"),
    )


def orphan_hires(current: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Current ids whose department or job matches no dimension row."""
    deps = departments.where(F.col("id").isNotNull()).select(
        F.col("id").alias("department_id"), F.lit(True).alias("_dep")
    ).distinct()
    jbs = jobs.where(F.col("id").isNotNull()).select(F.col("id").alias("job_id"), F.lit(True).alias("_job")).distinct()
    joined = current.join(deps, "department_id", "left").join(jbs, "job_id", "left")
    return joined.select(
        "id",
        "department_id",
        "job_id",
        F.col("_dep").isNull().alias("department_missing"),
        F.col("_job").isNull().alias("job_missing"),
    ).where(F.col("department_missing") | F.col("job_missing"))


def parsed_hire_times(current: DataFrame) -> DataFrame:
    """Each current id with its strictly parsed hire time, year and quarter."""
    text = F.col("datetime")
    return current.select(
        "id", parse_hire_time(text).alias("hired_at"), hire_year(text).alias("year"), hire_quarter(text).alias("quarter")
    )


# ---------------------------------------------------------------- upload lineage


def _clean_with_previous(clean: DataFrame) -> DataFrame:
    """Clean rows with the previous clean row of the same id in load order (``prev_*``)."""
    w = Window.partitionBy("id").orderBy("load_timestamp", "file_id")
    return clean.select(
        "*",
        F.lag("file_id").over(w).alias("prev_file_id"),
        F.lag("name").over(w).alias("prev_name"),
        F.lag("department_id").over(w).alias("prev_department_id"),
        F.lag("job_id").over(w).alias("prev_job_id"),
    )


def upsert_changes(clean: DataFrame) -> DataFrame:
    """What each upload did to each id it held: ``insert``, ``update`` or ``touch``.

    The stored name, department and job before an upload are those of the
    previous upload holding the id, because every upsert overwrites them.
    """
    prev = _clean_with_previous(clean)
    change = (
        F.when(F.col("prev_file_id").isNull(), F.lit("insert"))
        .when(_changed_from_previous(), F.lit("update"))
        .otherwise(F.lit("touch"))
    )
    return prev.select("file_id", "id", change.alias("change"))


def _changed_from_previous() -> Column:
    """True where name, department or job differ from the id's previous upload."""
    columns = ("name", "department_id", "job_id")
    same = [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in columns]
    return ~(same[0] & same[1] & same[2])


def employee_versions(clean: DataFrame) -> DataFrame:
    """Every name, department and job an id had, each from the upload that stored it to the next change.

    Uploads that repeat the stored values start nothing; values that return
    after a change are a new version.
    """
    starts = _clean_with_previous(clean).where(F.col("prev_file_id").isNull() | _changed_from_previous())
    w = Window.partitionBy("id").orderBy("load_timestamp", "file_id")
    return starts.select(
        "id", F.row_number().over(w).alias("version"), "name", "department_id", "job_id", "file_id",
        F.col("load_timestamp").alias("valid_from"), F.lead("load_timestamp").over(w).alias("valid_to"),
    )


def duplicate_lines_within_upload(h: Hiring) -> DataFrame:
    """Lines of an employee upload whose text it holds more than once, with the first one's number."""
    uploads = h.routed.where(F.col("target") == EMPLOYEE_TARGET).select("file_id")
    lines = (
        h.landing.lines.select("file_id", "line_no", strip_carriage_return(F.col("line")).alias("line"))
        .where(F.col("line") != "").join(uploads, "file_id", "left_semi")
    )
    repeated = (
        lines.groupBy("file_id", "line").agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return lines.join(repeated, ["file_id", "line"]).select("file_id", "line_no", "line", "first_line_no", "copies")


def department_moves(clean: DataFrame) -> DataFrame:
    """Each change of department between consecutive uploads holding an id."""
    prev = _clean_with_previous(clean)
    return prev.where(
        F.col("prev_file_id").isNotNull() & ~F.col("department_id").eqNullSafe(F.col("prev_department_id"))
    ).select(
        "id",
        "file_id",
        F.col("prev_department_id").alias("from_department_id"),
        F.col("department_id").alias("to_department_id"),
    )


def current_row_provenance(clean: DataFrame) -> DataFrame:
    """Per id: first upload holding it, last upload holding it, number of uploads."""
    order = F.struct(F.unix_micros("load_timestamp"), F.col("file_id"))
    return clean.groupBy("id").agg(
        F.min_by("file_id", order).alias("first_file_id"),
        F.max_by("file_id", order).alias("last_file_id"),
        F.count(F.lit(1)).alias("versions"),
    )


def stale_hire_times(state: DataFrame) -> DataFrame:
    """Current ids whose stored hire time differs from the one their last upload sent.

    ``state`` is that of ``employee_state``, which holds both times.
    """
    return state.where(~F.col("first.datetime").eqNullSafe(F.col("last.datetime"))).select(
        "id", F.col("first.datetime").alias("stored_datetime"), F.col("last.datetime").alias("latest_datetime")
    )


def names_lost_to_null(clean: DataFrame) -> DataFrame:
    """Ids whose last upload left them without a name that an earlier one had given."""
    sent = F.struct(F.unix_micros("load_timestamp"), F.col("file_id"), F.col("name"))
    ends = clean.groupBy("id").agg(F.max(sent).alias("_last"), F.max(F.when(F.col("name").isNotNull(), sent)).alias("_named"))
    return ends.where(F.col("_last.name").isNull() & F.col("_named").isNotNull()).select(
        "id", F.col("_named.name").alias("last_name"), F.col("_named.file_id").alias("last_file_id")
    )


def reloaded_uploads(h: Hiring) -> DataFrame:
    """Employee uploads whose lines equal those of an earlier upload, with the first such upload.

    Each upload gets a content fingerprint: its line count and two sums of
    64-bit hashes of (line_no, line) under different seeds.  Sums do not
    depend on row order, so the fingerprint is one map-side-combined
    aggregation, whatever the size of an upload.  Within a fingerprint the
    earliest upload is the candidate original; every later one is then
    verified against it line by line (a join on line_no comparing the text),
    so a hash collision can never report unequal uploads as copies.
    """
    uploads = h.routed.where(F.col("target") == EMPLOYEE_TARGET).select("file_id", "load_ts")
    lines = h.landing.lines.join(uploads.select("file_id"), "file_id")
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second seed")).cast("decimal(38,0)")
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    # An upload without any line has an empty fingerprint.
    prints = uploads.join(prints, "file_id", "left").select(
        "file_id",
        "load_ts",
        F.coalesce("_n", F.lit(0)).alias("_n"),
        F.coalesce("_h1", F.lit(0)).alias("_h1"),
        F.coalesce("_h2", F.lit(0)).alias("_h2"),
    )
    fp = ["_n", "_h1", "_h2"]
    first = prints.groupBy(*fp).agg(
        F.min(F.struct("load_ts", "file_id")).alias("_first")
    ).select(*fp, F.col("_first.file_id").alias("original_file_id"))
    candidates = prints.join(first, fp).where(F.col("file_id") != F.col("original_file_id"))
    a = lines.select("file_id", "line_no", F.col("line").alias("_a"))
    b = lines.select(F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("_b"))
    matched = (
        candidates.select("file_id", "original_file_id", "_n")
        .join(a, "file_id")
        .join(b, ["original_file_id", "line_no"])
        .where(F.col("_a") == F.col("_b"))
        .groupBy("file_id", "original_file_id", "_n")
        .agg(F.count(F.lit(1)).alias("_same"))
        .where(F.col("_same") == F.col("_n"))
        .select("file_id", "original_file_id")
    )
    empty_copies = candidates.where(F.col("_n") == 0).select("file_id", "original_file_id")
    return matched.unionByName(empty_copies)


# ---------------------------------------------------------------- dimensions


def dimension_refresh_diff(h: Hiring) -> DataFrame:
    """Per dimension upload after the first of its name: ids added, removed or renamed.

    Every dimension upload's table is built alone (one row per id, the same
    survivor rule as the refresh) and compared with the table of the previous
    upload of the same name, through a full outer join on (upload, id) where a
    NULL id is a key of its own.
    """
    dims = h.routed.where(F.col("target").isin(*DIMENSION_TARGETS))
    w = Window.partitionBy("target").orderBy("load_ts", "file_id")
    pairs = dims.select("target", "file_id", F.lag("file_id").over(w).alias("prev_file_id")).where(
        F.col("prev_file_id").isNotNull()
    )
    rows = h.dimension_history.select("file_id", "id", "name_text")
    tables = dedup_by_key(rows, ["file_id", "id"])
    new = pairs.join(tables, "file_id").select("target", "file_id", "id", F.col("name_text").alias("new_name"))
    old = pairs.join(tables.withColumnRenamed("file_id", "prev_file_id"), "prev_file_id").select(
        F.col("target").alias("_t"), F.col("file_id").alias("_f"), F.col("id").alias("_id"), F.col("name_text").alias("old_name")
    )
    cond = (new["file_id"] == old["_f"]) & new["id"].eqNullSafe(old["_id"])
    joined = new.join(old, cond, "full_outer")
    present_new = F.col("file_id").isNotNull()
    present_old = F.col("_f").isNotNull()
    change = (
        F.when(~present_old, F.lit("added"))
        .when(~present_new, F.lit("removed"))
        .when(~F.col("new_name").eqNullSafe(F.col("old_name")), F.lit("renamed"))
    )
    return joined.select(
        F.coalesce("target", "_t").alias("target"),
        F.coalesce("file_id", "_f").alias("file_id"),
        F.when(present_new, F.col("id")).otherwise(F.col("_id")).alias("id"),
        change.alias("change"),
        "old_name",
        "new_name",
    ).where(F.col("change").isNotNull())


def name_collisions(table: DataFrame, name_column: str) -> DataFrame:
    """Ids whose names equal another id's up to case and accents, with the group's label.

    Groups are formed by an aggregation on the collated name, joined back on
    the same key, so a large group is combined map-side and never gathered.
    """
    named = table.where(F.col("id").isNotNull() & F.col(name_column).isNotNull())
    key = name_key(F.col(name_column))
    groups = (
        named.groupBy(key.alias("_k"))
        .agg(F.min(name_column).alias("label"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return (
        named.select("id", name_column, key.alias("_k"))
        .join(groups, "_k")
        .select("id", name_column, F.col("label").cast("string").alias("label"), "group_size")
    )


# ---------------------------------------------------------------- history table


def history_by_load_date(history: DataFrame) -> DataFrame:
    """History rows and distinct uploads per calendar date of the load time."""
    return history.groupBy(F.to_date("load_timestamp").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("uploads")
    )


def current_as_of(h: Hiring, as_of: str) -> DataFrame:
    """The current table after only the employee uploads loaded at or before ``as_of``."""
    history = h.history.where(F.col("load_timestamp") <= F.to_timestamp(F.lit(as_of)))
    return fold_current(keyed_rows(history))


def dimensions_as_of(h: Hiring, target: str, as_of: str) -> DataFrame:
    """A dimension table as refreshed from its last upload loaded at or before ``as_of``."""
    routed = h.routed.where(F.col("load_ts") <= F.to_timestamp(F.lit(as_of)))
    return dimension_table(h.dimension_rows(target, routed), DIMENSION_NAME_COLUMN[target])



def upload_latency(h: Hiring) -> DataFrame:
    """Per accepted upload: seconds from arrival to load, and its number of lines."""
    lines = h.landing.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    files = h.landing.files.join(h.routed.select("file_id", "target"), "file_id")
    return files.join(lines, "file_id", "left").select(
        "file_id",
        "target",
        "uploaded_at",
        "load_ts",
        (F.unix_micros("load_ts") - F.unix_micros("uploaded_at")).alias("_us"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    ).select(
        "file_id", "target", "uploaded_at", "load_ts",
        (F.col("_us") / F.lit(1_000_000)).cast("double").alias("latency_seconds"), "lines",
    )
