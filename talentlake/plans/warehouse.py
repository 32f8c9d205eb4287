"""Stored tables of a load and the jobs that write them.

A warehouse is one folder holding Parquet tables:

* ``departments``, ``jobs``: each refresh writes a new version beside the old one;
* ``history``: append-only, one folder for each load, partitioned by ``load_date``
  so date filters prune; rows that break a declared length limit stand in
  partitions of their own, named by ``rule``, and do not count as history;
* ``current``: one row per employee id in its mergeable form, so uploads may be
  loaded in any order; each upsert writes a new version;
* ``quarantine``: append-only rejected rows, kept like history;
* ``erased``: ids of employees who were erased on request; no table takes them again;
* ``load_log``: one row per committed (upload, stage).

A load writes its rows to folders of its own and then commits them with one
entry in ``load_log``.  Readers see only committed loads, so a load that stops
anywhere leaves nothing behind that a later run would repeat.

Loading runs in two commits: the history of every pending upload is appended
and logged first, then the current table is upserted from the history just
written and logged.  Reading the parsed rows back from history means the
landing lines are parsed once.  The upsert of all pending uploads is one
aggregation (see ``fold_current``), not one job per upload; if it fails, the
error is raised and the committed history stays.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from talentlake.operators.constraints import broken_lengths
from talentlake.operators.key_bits import key_bits, split_by_bits
from talentlake.operators.upsert import states_together
from talentlake.plans.audits import DIMENSION_NAME_COLUMN, refused_rows
from talentlake.plans.loading import HISTORY_COLUMNS, Hiring, current_rows, dimension_table, employee_state, history_rows, keyed_rows, last_upload_of, upserted_state
from talentlake.schemas import DIMENSION_TARGETS, EMPLOYEE_LENGTHS, EMPLOYEE_TARGET, EMPLOYEES
from talentlake.sources.csv_files import land_csv_files
from talentlake.sources.landing import parse_lines, routes
from talentlake.sources.tables import append_table, latest_version, next_version, path_exists, read_table, remove_folder, small_tasks, stored, write_version, written

LOG_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("stage", StringType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("load", StringType(), True),
    ]
)
QUARANTINE_COLUMNS = ("file_id", "line_no", "reason", "id", "name", "datetime", "department_id", "job_id")


def _dated_schema(columns: tuple[str, ...]) -> StructType:
    """The named columns as stored, and the partition columns."""
    types = {f.name: f.dataType for f in EMPLOYEES.fields}
    types |= {"file_id": LongType(), "line_no": IntegerType(), "reason": StringType(), "rule": StringType()}
    types |= {"load": StringType(), "load_date": DateType()}
    return StructType([StructField(c, types[c], True) for c in (*columns, *PARTITIONS)])


FEW_ERASED = 1_000_000
"""So many erased ids are sent to the rows, which then are not shuffled to leave them out."""
PARTITIONS = ("load", "rule", "load_date")
HISTORY_SCHEMA = _dated_schema(HISTORY_COLUMNS)
QUARANTINE_SCHEMA = _dated_schema(QUARANTINE_COLUMNS)


@dataclass(frozen=True)
class Warehouse:
    """Paths of the stored tables under ``root``, and the folders of employee rows made through this object."""

    spark: SparkSession
    root: str
    _made: set[str] = field(default_factory=set, repr=False, compare=False)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """A stored table as it lies there; of a dimension, the last version."""
        version = latest_version(self.spark, self.path(table)) if table in DIMENSION_TARGETS else None
        return self.spark.read.parquet(self.path(table)) if version is None else version

    # -------------------------------------------------------------- dimensions

    def refresh_dimension(self, h: Hiring, target: str) -> DataFrame:
        """Replace ``target`` with the table built from its last accepted upload.

        Readers see the old version until the new one is complete.
        """
        return write_version(dimension_table(h.dimension_rows(target), DIMENSION_NAME_COLUMN[target]), self.path(target))

    # -------------------------------------------------------------- history

    def _append(self, table: str, rows: DataFrame, columns: tuple[str, ...], load: str, together: bool = False) -> None:
        ruled = ["rule"] if "rule" in rows.columns else []
        dated = self._not_erased(rows).select(*columns, *ruled, F.to_date("load_timestamp").alias("load_date"))
        self._made.add(f"{self.path(table)}/load={load}")
        if not together or self._many_erased():
            # A day's rows go to few tasks, so each day gets few files; a large day is split.
            dated = dated.hint("rebalance", "load_date")
        # What is the same in all rows is added after the shuffle.
        rule = F.col("rule") if ruled else F.lit(None).cast("string").alias("rule")
        dated = dated.select(*columns, F.lit(load).alias("load"), rule, "load_date")
        with small_tasks(self.spark):
            append_table(dated, self.path(table), partition_by=PARTITIONS)

    def _live(self) -> DataFrame:
        """``file_id, load`` of committed history, without what was withdrawn or written anew since."""
        stage = F.col("stage")
        return (
            self.log()
            .groupBy("file_id", "load")
            .agg(F.bool_or(stage == "history").alias("_in"), F.bool_or(stage.isin("withdrawn", "compacted")).alias("_out"))
            .where(F.col("_in") & ~F.col("_out"))
            .select("file_id", "load")
        )

    def _committed_rows(self, table: str, schema: StructType, uploads: DataFrame | None = None) -> DataFrame:
        """Rows of live history, of all uploads or of some (``file_id``).

        For some uploads, the log tells which loads hold them, and only those
        loads' folders are read.
        """
        if uploads is not None:
            return self._rows_of(table, schema, stored(self._live().join(uploads, "file_id", "left_semi"), "wanted-loads"))
        return read_table(self.spark, self.path(table), schema).join(self._live(), ["file_id", "load"], "left_semi")

    def _rows_of(self, table: str, schema: StructType, held: DataFrame) -> DataFrame:
        """Rows of the uploads in some loads (``file_id, load``), read from those loads' folders alone."""
        # One short name for each load.
        loads = [r.load for r in held.select("load").distinct().collect()]
        rows = read_table(self.spark, self.path(table), schema).where(F.col("load").isin(loads))
        return rows.join(held, ["file_id", "load"], "left_semi")

    def append_history(
        self, history: DataFrame, uploads: DataFrame, enforce_limits: bool = False, list_rejected: bool = False, together: bool = False
    ) -> None:
        """Append the history of ``uploads`` (``file_id``) as one load and commit it.

        With ``enforce_limits``, rows with a text longer than its column allows
        are set aside, once for each limit they break; both kinds of rows are
        written in one pass.  With ``list_rejected``, rows that the current table
        does not take from their upload are also written to ``quarantine``.
        With ``together``, the rows of an upload lie together in ``history``; they
        are written without a shuffle, in about one file for each upload.
        ``compact`` joins these files.
        """
        load = uuid.uuid4().hex
        if enforce_limits:
            history = history.withColumn("rule", F.explode_outer(broken_lengths(EMPLOYEE_LENGTHS)))
        self._append("history", history, HISTORY_COLUMNS, load, together)
        if list_rejected:
            # The rows just stored are read back, so lines are not parsed again.
            own = read_table(self.spark, self.path("history"), HISTORY_SCHEMA).where((F.col("load") == load) & F.col("rule").isNull())
            with small_tasks(self.spark):
                refused = refused_rows(own).drop("rule")
            self._append("quarantine", refused, QUARANTINE_COLUMNS, load)
        self.log_commits(uploads.withColumn("load", F.lit(load)), "history")

    def history(self, uploads: DataFrame | None = None) -> DataFrame:
        """The history table without its partition columns, of all uploads or of some (``file_id``)."""
        return self._committed_rows("history", HISTORY_SCHEMA, uploads).where(F.col("rule").isNull()).select(*HISTORY_COLUMNS)

    def rejected(self) -> DataFrame:
        """The quarantine table without its partition columns."""
        return self._committed_rows("quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Rows kept out of history, with the length limit (``rule``) they break."""
        return self._committed_rows("history", HISTORY_SCHEMA).where(F.col("rule").isNotNull()).select(*HISTORY_COLUMNS, "rule")

    def compact(self) -> None:
        """Write all live history and quarantine anew as one load, with few files for each date.

        One log entry takes the old loads out and the new one in, so readers see
        the same rows before, during and after.  The old folders stay for the
        warehouse's owner to clear.
        """
        self._write_anew(self._live())

    def _write_anew(self, live: DataFrame, together: bool = False) -> None:
        """Write the uploads of some live loads (``file_id, load``) as one new load that takes their place.

        With ``together``, a date's rows stay in about as many files as they are in, and are not shuffled.
        """
        load = uuid.uuid4().hex
        live = stored(live, "compacted")
        for table, schema, columns in (("history", HISTORY_SCHEMA, HISTORY_COLUMNS), ("quarantine", QUARANTINE_SCHEMA, QUARANTINE_COLUMNS)):
            rows = self._rows_of(table, schema, live)
            if "load_timestamp" not in columns:
                rows = rows.withColumn("load_timestamp", F.col("load_date").cast("timestamp"))
            self._append(table, rows, columns, load, together)
        new = live.select("file_id", F.lit(load).alias("load"), F.lit("history").alias("stage"))
        self.log_commits(new.union(live.select("file_id", "load", F.lit("compacted"))))

    # -------------------------------------------------------------- current

    def current(self) -> DataFrame | None:
        state = latest_version(self.spark, self.path("current"))
        return None if state is None else current_rows(state)

    def _write_current(self, state: DataFrame) -> DataFrame:
        path = next_version(self.spark, self.path("current"))
        state = self._not_erased(state)
        with small_tasks(self.spark):
            state = written(state, path)
        self._made.add(path)
        return current_rows(state)

    def upsert_current(self, history: DataFrame) -> DataFrame:
        """Upsert the cleaned uploads of ``history`` into the stored current table.

        Each takes effect at its place in load order, whenever it arrives: the
        result is that of loading all uploads at once.
        """
        return self._write_current(upserted_state(latest_version(self.spark, self.path("current")), keyed_rows(history)))

    def upsert_few(self, history: DataFrame) -> DataFrame:
        """``upsert_current`` for uploads that hold few of the stored employees: all others are copied, not shuffled."""
        state = latest_version(self.spark, self.path("current"))
        if state is None:
            return self.upsert_current(history)
        rows = keyed_rows(history)
        held, others = split_by_bits(state, "id", stored(key_bits(rows, "id"), "held-ids"))
        return self._write_current(states_together(others, upserted_state(held, rows), "id"))

    def withdraw(self, uploads: DataFrame) -> DataFrame:
        """Take uploads (``file_id``) out of history and rebuild the current table without them.

        The log marks them as withdrawn, which hides their rows; if the rebuild
        then fails, calling this again finishes it.  Ids that history does not
        hold change nothing.  Employees whom these uploads do not hold are copied
        from the current table, if that is complete.
        """
        state = latest_version(self.spark, self.path("current"))
        log, stage = self.log(), F.col("stage")
        loads = log.where(stage == "history").join(uploads, "file_id", "left_semi").select("file_id", "load").distinct()
        not_rebuilt = log.where(stage == "withdrawn").join(log.where(stage == "rebuilt"), ["file_id", "load"], "left_anti")
        not_upserted = self._live().join(self.committed("current"), "file_id", "left_anti")
        complete = state is not None and not_rebuilt.isEmpty() and not_upserted.isEmpty()
        bits = stored(key_bits(keyed_rows(self.history(uploads)), "id"), "held-ids") if complete else None
        self.log_commits(loads, "withdrawn")
        rows = keyed_rows(self.history())
        if complete:
            others = split_by_bits(state, "id", bits)[1]
            new = states_together(others, employee_state(split_by_bits(rows, "id", bits)[0]), "id")
        else:
            new = employee_state(rows)
        current = self._write_current(new)
        self.log_commits(loads, "rebuilt")
        return current

    # -------------------------------------------------------------- erasure

    def _not_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased employees; rows without an id stay."""
        if not self.exists("erased"):
            return rows
        erased = self.read("erased")
        return rows.join(erased if self._many_erased() else F.broadcast(erased), "id", "left_anti")

    def _many_erased(self) -> bool:
        return self.exists("erased") and self.read("erased").count() > FEW_ERASED

    def erase(self, ids: DataFrame) -> DataFrame:
        """Remove employees (``id``) from history, quarantine and the current table for good.

        Returns one row per distinct id that is not NULL, with the rows that each
        table lost.  Later loads leave these employees out.  Only loads that hold
        them are written anew.  Old folders with their rows are removed if this
        object made them; ``folders_holding`` lists those of earlier runs for the
        warehouse's owner to remove.  No load or report may run meanwhile.  If
        erasing stops half way, calling it again finishes it.
        """
        ids = stored(ids.select(F.col("id").cast("int")).where("id IS NOT NULL").distinct(), "to-erase")
        state = latest_version(self.spark, self.path("current"))
        tables = {"history_rows": self.history(), "quarantine_rows": self.rejected(), "current_rows": state}
        counted = ids.select("id", *[F.lit(0).alias(c) for c in tables])
        for name, rows in tables.items():
            if rows is not None:
                ones = [F.lit(int(c == name)).alias(c) for c in tables]
                counted = counted.union(rows.select("id").join(ids, "id", "left_semi").select("id", *ones))
        report = stored(counted.groupBy("id").agg(*[F.sum(c).alias(c) for c in tables]), "erased")

        append_table(ids, self.path("erased"))
        holding = self.folders_holding(ids)
        loads = {path.rsplit("/load=", 1)[1] for path in holding if "/load=" in path}
        live = self._live().where(F.col("load").isin(list(loads)))
        if not live.isEmpty():
            self._write_anew(live, together=True)
        if state is not None:
            self._write_current(state)
        for path in self._made.intersection(holding):
            remove_folder(self.spark, path)
            self._made.remove(path)
        return report

    def folders_holding(self, ids: DataFrame) -> list[str]:
        """Folders of history, quarantine and current with rows of some employees (``id``), those that no reader sees included."""
        found = []
        for table, part in (("history", "load"), ("quarantine", "load"), ("current", "v")):
            if self.exists(table):
                schema = StructType([StructField("id", IntegerType()), StructField(part, StringType())])
                rows = read_table(self.spark, self.path(table), schema).join(ids, "id", "left_semi")
                # One short name for each load or version.
                found += [f"{self.path(table)}/{part}={r[0]}" for r in rows.select(part).distinct().collect()]
        return sorted(found)

    # -------------------------------------------------------------- commit log

    def log(self) -> DataFrame:
        return read_table(self.spark, self.path("load_log"), LOG_SCHEMA)

    def log_commits(self, uploads: DataFrame, stage: str | None = None) -> None:
        """Record that ``stage`` of every upload in ``uploads`` (``file_id``, perhaps ``load``) is committed.

        Without ``stage``, each row of ``uploads`` names its own.

        The entries of one call go into one file, which appears whole or not at all.
        """
        load = F.col("load") if "load" in uploads.columns else F.lit(None).cast("string")
        rows = uploads.select(
            F.col("file_id").cast("long"),
            F.col("stage") if stage is None else F.lit(stage).alias("stage"),
            F.current_timestamp().alias("committed_at"),
            load.alias("load"),
        )
        append_table(rows.coalesce(1), self.path("load_log"))

    def committed(self, stage: str) -> DataFrame:
        """Distinct ``file_id`` of uploads whose ``stage`` is logged; repeated log rows count once."""
        return self.log().where(F.col("stage") == stage).select("file_id").distinct()


def employee_uploads(h: Hiring) -> DataFrame:
    return h.routed.where(F.col("target") == EMPLOYEE_TARGET).select("file_id")


def dimension_uploads(h: Hiring) -> DataFrame:
    return h.routed.where(F.col("target").isin(*DIMENSION_TARGETS)).select("file_id", "target")


def load_uploads(
    h: Hiring, wh: Warehouse, pending_history: DataFrame, pending_current: DataFrame, enforce_limits: bool = False
) -> DataFrame:
    """Append history of ``pending_history`` uploads, then upsert ``pending_current`` ones.

    Both arguments are frames of ``file_id``.  The upsert reads the rows to
    merge back from the history table, so only uploads whose history is
    committed can be upserted.  Upserting the last uploads a second time changes
    nothing, so a stop before their log entry does no harm.  Returns the current
    table as stored.
    """
    history = h.history.join(pending_history, "file_id", "left_semi")
    wh.append_history(history, pending_history, enforce_limits, list_rejected=True, together=h.landing.lines_together)
    current = wh.upsert_current(wh.history(pending_current))
    wh.log_commits(pending_current, "current")
    return current


def refresh_dimensions(h: Hiring, wh: Warehouse) -> None:
    """Replace each dimension table whose last upload is new, and log all new uploads.

    A late upload that an already loaded one follows changes nothing.
    """
    pending = dimension_uploads(h).join(wh.committed("dimension"), "file_id", "left_anti")
    pending = stored(pending, "pending_dimension")
    for target in DIMENSION_TARGETS:
        if not pending.join(last_upload_of(h.routed, target), "file_id", "left_semi").isEmpty():
            wh.refresh_dimension(h, target)
    wh.log_commits(pending, "dimension")


def process_employee_uploads(h: Hiring, wh: Warehouse) -> DataFrame:
    """Load every accepted employee upload into an empty or existing warehouse.

    Refused uploads are filtered out by routing before any line is read.
    """
    uploads = employee_uploads(h)
    return load_uploads(h, wh, uploads, uploads)


def resume_load(h: Hiring, wh: Warehouse, enforce_limits: bool = False) -> DataFrame:
    """Finish a stopped load from its commit log without repeating committed work.

    Uploads without a ``history`` commit are appended to history; uploads
    without a ``current`` commit (including one stopped between the two
    stages) are upserted after the stored current table; dimensions are
    refreshed.  Every new commit is logged.
    """
    uploads = employee_uploads(h)
    pending_history = uploads.join(wh.committed("history"), "file_id", "left_anti")
    pending_current = uploads.join(wh.committed("current"), "file_id", "left_anti")
    # Both sets are read from the log before anything new is logged.
    pending_history = stored(pending_history, "pending_history")
    pending_current = stored(pending_current, "pending_current")
    refresh_dimensions(h, wh)
    return load_uploads(h, wh, pending_history, pending_current, enforce_limits)


def load_csv_files(wh: Warehouse, folder: str, uploads: DataFrame | None = None) -> DataFrame:
    """Load the CSV files under ``folder`` into the lasting tables of ``wh``; return the current table.

    Dimension files replace their tables, employee files join history and are
    upserted in load order.  Employee rows that break a declared length limit
    are set aside.  Files loaded before are not opened, so the same folder
    can be loaded again whenever files have arrived, in any order.  ``uploads`` describes the
    files (see ``land_csv_files``); by default it is read from the folder.
    """
    loaded = wh.committed("history").union(wh.committed("dimension"))
    return resume_load(Hiring(land_csv_files(wh.spark, folder, uploads, loaded)), wh, enforce_limits=True)


def recover_refused_uploads(h: Hiring, wh: Warehouse) -> DataFrame:
    """Load employee uploads that were refused for their file name alone; return the current table.

    A refused upload is taken for one of employees if more than half of its rows
    have all keys.  It joins history with its own load time and takes effect at
    its place in load order, so it never replaces newer data.  The log lists it
    as ``recovered``; running this again finds nothing new, and a run that
    stopped is finished.
    """
    refused = routes(h.landing.files).where(F.col("target").isNull()).select("file_id", F.lit(EMPLOYEE_TARGET).alias("target"), "load_ts")
    refused = refused.join(wh.committed("recovered"), "file_id", "left_anti")
    rows = stored(history_rows(parse_lines(refused, h.landing.lines)), "refused")
    sizes = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = keyed_rows(rows).groupBy("file_id").agg(F.count(F.lit(1)).alias("_keyed"))
    found = stored(sizes.join(keyed, "file_id").where(2 * F.col("_keyed") > F.col("_rows")).select("file_id"), "recovered")
    if not found.isEmpty():
        new = stored(found.join(wh.committed("history"), "file_id", "left_anti"), "recovered")
        wh.append_history(rows.join(new, "file_id", "left_semi"), new, list_rejected=True)
        wh.upsert_few(wh.history(found))
        wh.log_commits(found, "current")
        wh.log_commits(found, "recovered")
    current = wh.current()
    return wh.upsert_current(wh.history()) if current is None else current
