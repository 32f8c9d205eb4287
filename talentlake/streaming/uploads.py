"""Loading employee uploads as they arrive on a stream of upload lines.

Upload lines land as Parquet files in an arrivals folder, in any order.  One ``foreachBatch`` writer keeps five
tables in a warehouse folder:

* ``history``: every parsed row, appended per micro-batch;
* ``quarantine``: rejected rows with their reason, appended per micro-batch;
* ``current``: the current state in its mergeable form, one version per
  micro-batch, so late uploads and uploads split between micro-batches end in the
  same table (only ``quarantine`` judges repeated ids within a micro-batch);
* ``counts``: 2021 hires by department id, job id and quarter, counted from ``current``
  after every micro-batch;
* ``report``: the coded 2021 quarterly report, made from these counts.

Progress is checkpointed by Structured Streaming.  A micro-batch that is run
again after a failure rewrites exactly the folders named after its batch id
(``batch=N`` for appends, ``v=N`` for versions, built from version ``N-1``),
so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentlake.plans.audits import rejected_rows
from talentlake.plans.loading import HISTORY_COLUMNS, current_rows, history_rows, keyed_rows, upserted_state
from talentlake.plans.reports import hire_counts, named_counts
from talentlake.plans.warehouse import HISTORY_SCHEMA, QUARANTINE_COLUMNS, QUARANTINE_SCHEMA
from talentlake.schemas import EMPLOYEE_TARGET
from talentlake.sources.landing import parse_lines, routed_uploads
from talentlake.sources.tables import compressed, latest_version, read_table, small_tasks, written

LINE_SCHEMA = "file_id BIGINT, line_no INT, line STRING"


@dataclass(frozen=True)
class StreamTables:
    """Folders of the stream's output tables and its checkpoint."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def read_arrivals(spark: SparkSession, arrivals: str) -> DataFrame:
    """The stream of upload lines landing as Parquet files under ``arrivals``."""
    return spark.readStream.schema(LINE_SCHEMA).parquet(arrivals)


class EmployeeStreamWriter:
    """The ``foreachBatch`` function of the employee upload stream."""

    def __init__(self, files: DataFrame, departments: DataFrame, jobs: DataFrame, tables: StreamTables):
        self.files = files
        self.departments = departments
        self.jobs = jobs
        self.tables = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with small_tasks(batch.sparkSession):
            self._load(batch, batch_id)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = routed_uploads(self.files).where(F.col("target") == EMPLOYEE_TARGET)
        # The rows just stored are read back, so lines are parsed once and no memory holds them.
        path = self.tables.path(f"history/batch={batch_id}")
        history = written(history_rows(parse_lines(routed, batch)), path, "overwrite")
        compressed(rejected_rows(history), "overwrite").parquet(self.tables.path(f"quarantine/batch={batch_id}"))
        previous = latest_version(spark, self.tables.path("current"), before=batch_id)
        state = upserted_state(previous, keyed_rows(history))
        compressed(state, "overwrite").parquet(self.tables.path(f"current/v={batch_id}"))
        # Counted from the table just stored: its rows are summed where they lie, none is shuffled.
        counts = hire_counts(current_rows(spark.read.parquet(self.tables.path(f"current/v={batch_id}"))))
        compressed(counts, "overwrite").parquet(self.tables.path(f"counts/v={batch_id}"))
        report = named_counts(spark.read.parquet(self.tables.path(f"counts/v={batch_id}")), self.departments, self.jobs)
        compressed(report, "overwrite").parquet(self.tables.path(f"report/v={batch_id}"))


def start_employee_stream(
    lines: DataFrame, files: DataFrame, departments: DataFrame, jobs: DataFrame, tables: StreamTables
) -> StreamingQuery:
    """Start the stream and process everything that has arrived, then stop.

    ``lines`` is the streaming frame of upload lines, ``files`` the upload
    manifest, ``departments`` and ``jobs`` the stored dimension tables, which
    every micro-batch reads for its report.
    Running it again later picks up only what arrived since.
    """
    writer = EmployeeStreamWriter(files, departments, jobs, tables)
    return (
        lines.writeStream.foreachBatch(writer)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_history_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return read_table(spark, tables.path("history"), HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def stream_quarantine_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return read_table(spark, tables.path("quarantine"), QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def stream_current_table(spark: SparkSession, tables: StreamTables) -> DataFrame | None:
    state = latest_version(spark, tables.path("current"))
    return None if state is None else current_rows(state)


def stream_report_table(spark: SparkSession, tables: StreamTables) -> DataFrame | None:
    return latest_version(spark, tables.path("report"))
