"""Resuming a stopped load and re-running stream batches neither repeat nor lose rows.

All names, ids and times below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentlake import catalog
from talentlake.plans import warehouse
from talentlake.plans.loading import Hiring
from talentlake.plans.reports import hires_by_quarter, moved_counts
from talentlake.plans.warehouse import Warehouse, load_uploads, resume_load
from talentlake.sources.landing import LandingTables
from talentlake.sources.tables import small_tasks, written
from talentlake.streaming.uploads import (
    EmployeeStreamWriter,
    StreamTables,
    read_arrivals,
    start_employee_stream,
    stream_current_table,
    stream_history_table,
    stream_report_table,
)

FILES = [
    (1, "departments.csv", "2024-01-01 00:00:00"),
    (2, "jobs.csv", "2024-01-01 00:00:00"),
    (3, "hired_employees.csv", "2024-02-01 00:00:00"),
    (4, "hired_employees.csv", "2024-03-01 00:00:00"),
    (5, "hired_employees.csv", "2024-04-01 00:00:00"),
]
LINES = {
    1: ["1,Ops", "2,Sales"],
    2: ["10,Clerk", "11,Driver"],
    3: ["1,Ann,2021-01-01T00:00:00Z,1,10", "2,Bob,2021-04-01T00:00:00Z,2,11", ",Nobody,,1,10"],
    4: ["1,Ann B,2022-01-01T00:00:00Z,2,10", "3,Cy,2021-07-01T00:00:00Z,1,11"],
    5: ["2,Bob,2021-04-01T00:00:00Z,1,11", "2,Bob,2021-04-01T00:00:00Z,1,11"],
}


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_after_stop_between_stages(spark, landing, tmp_path):
    root = landing(FILES, LINES)
    h = Hiring(LandingTables.read(spark, root))
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def uploads(ids):
        return spark.createDataFrame([(i,) for i in ids], "file_id BIGINT")

    # The stopped run: upload 3 fully loaded, upload 4 appended to history only.
    load_uploads(h, wh, uploads([3, 4]), uploads([3]))
    current = _sorted(resume_load(h, wh))
    assert current == _sorted(catalog.load_current(spark, root))
    history = wh.history()
    history_rows = history.count()
    assert _sorted(history) == _sorted(catalog.load_history(spark, root))
    assert history.groupBy("file_id", "line_no").count().where(F.col("count") > 1).count() == 0
    log = wh.read("load_log")
    assert log.where(F.col("stage") == "current").groupBy("file_id").count().where(F.col("count") > 1).count() == 0
    # Resuming a finished load changes nothing.
    again = resume_load(h, wh)
    assert _sorted(again) == current
    assert wh.history().count() == history_rows


def test_stop_before_the_log_entry_repeats_nothing(spark, landing, tmp_path, monkeypatch):
    root = landing(FILES, LINES)
    h = Hiring(LandingTables.read(spark, root))
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def stop(self, uploads, stage):
        if stage != "dimension":
            raise RuntimeError("stopped for the test")

    # First the history is written but not logged, then the current table.
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "log_commits", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            resume_load(h, wh)
    assert wh.history().isEmpty() and wh.rejected().isEmpty()
    uploads = h.routed.where("target = 'hired_employees'").select("file_id")
    wh.append_history(h.history, uploads, list_rejected=True)
    wh.upsert_current(wh.history())
    assert _sorted(resume_load(h, wh)) == _sorted(catalog.load_current(spark, root))
    assert sorted((r.file_id, r.line_no) for r in wh.history().collect()) == [(3, 1), (3, 2), (3, 3), (4, 1), (4, 2), (5, 1), (5, 2)]
    assert [(r.file_id, r.line_no, r.reason) for r in wh.rejected().orderBy("file_id").collect()] == [
        (3, 3, "null_id"),
        (5, 2, "duplicate_id"),
    ]


def test_a_resumed_load_sorts_in_small_tasks(spark, landing, tmp_path, monkeypatch):
    name, sizes = "spark.sql.files.maxPartitionBytes", []
    default = spark.conf.get(name)

    def watched(df, path, mode="error"):
        sizes.append(spark.conf.get(name))
        return written(df, path, mode)

    monkeypatch.setattr(warehouse, "written", watched)
    resume_load(Hiring(LandingTables.read(spark, landing(FILES, LINES))), Warehouse(spark, str(tmp_path / "wh")))
    assert sizes == ["16m"] and spark.conf.get(name) == default
    # A size that the session was given holds.
    spark.conf.set(name, "64m")
    with small_tasks(spark):
        assert spark.conf.get(name) == "64m"
    spark.conf.unset(name)


def test_stream_batches_are_idempotent(spark, landing, tmp_path):
    root = landing(FILES, LINES)
    landing_tables = LandingTables.read(spark, root)
    tables = StreamTables(str(tmp_path / "stream"))
    arrivals = str(tmp_path / "arrivals")
    dimensions = (Hiring(landing_tables).departments, Hiring(landing_tables).jobs)
    for group in ([3], [4, 5]):
        landing_tables.lines.where(F.col("file_id").isin(group)).write.mode("append").parquet(arrivals)
        start_employee_stream(read_arrivals(spark, arrivals), landing_tables.files, *dimensions, tables).awaitTermination()
    # A restart with nothing new processes nothing.
    start_employee_stream(read_arrivals(spark, arrivals), landing_tables.files, *dimensions, tables).awaitTermination()
    assert _sorted(stream_history_table(spark, tables)) == _sorted(catalog.load_history(spark, root))
    assert _sorted(stream_current_table(spark, tables)) == _sorted(catalog.load_current(spark, root))
    # Running the last batch again (as after a failure before its commit) rewrites the same rows.
    writer = EmployeeStreamWriter(landing_tables.files, *dimensions, tables)
    last_batch = landing_tables.lines.where(F.col("file_id").isin(4, 5))
    writer(last_batch, 1)
    assert _sorted(stream_history_table(spark, tables)) == _sorted(catalog.load_history(spark, root))
    assert _sorted(stream_current_table(spark, tables)) == _sorted(catalog.load_current(spark, root))


def test_report_follows_employees_that_move(spark, landing, tmp_path):
    """After each micro-batch the report equals one counted anew, whatever order uploads arrive in."""
    files = [*FILES, (6, "hired_employees.csv", "2024-05-01 00:00:00"), (7, "hired_employees.csv", "2024-01-15 00:00:00")]
    moves = {
        # Employee 2 moves back, 3 leaves the known departments, 4 is new and hired in another year.
        6: ["2,Bob,2021-04-01T00:00:00Z,2,11", "3,Cy,2021-07-01T00:00:00Z,99,11", "4,Di,2020-02-01T00:00:00Z,1,10"],
        # The earliest upload arrives last and brings another hire time for employee 1.
        7: ["1,Ann,2021-10-01T00:00:00Z,1,10"],
    }
    tables = LandingTables.read(spark, landing(files, LINES | moves))
    h = Hiring(tables)
    stream = StreamTables(str(tmp_path / "stream"))
    writer = EmployeeStreamWriter(tables.files, h.departments, h.jobs, stream)
    for batch, uploads in enumerate([[4], [3, 6], [5], [7]]):
        writer(tables.lines.where(F.col("file_id").isin(uploads)), batch)
        full = hires_by_quarter(stream_current_table(spark, stream), h.departments, h.jobs)
        assert _sorted(stream_report_table(spark, stream)) == _sorted(full)
    assert _sorted(stream_report_table(spark, stream)) == [("Sales", "Clerk", 0, 0, 0, 1), ("Sales", "Driver", 0, 1, 0, 0)]


def test_only_changed_employees_are_counted_again(spark):
    schema = "department_id INT, job_id INT, Q1 BIGINT, Q2 BIGINT, Q3 BIGINT, Q4 BIGINT"

    def counts(*rows):
        return spark.createDataFrame(list(rows), schema)

    got = moved_counts(counts((1, 1, 5, 0, 0, 0), (1, 2, 0, 1, 0, 0)), counts((1, 2, 0, 1, 0, 0)), counts((1, 1, 0, 1, 0, 0), (None, 3, 0, 0, 0, 1)))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 5, 1, 0, 0), (None, 3, 0, 0, 0, 1)}


def test_failed_merge_keeps_the_current_table(spark, landing, tmp_path):
    root = landing(FILES, LINES)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    history = Hiring(LandingTables.read(spark, root)).history
    before = _sorted(wh.upsert_current(history))
    broken = history.withColumn("name", F.raise_error(F.lit("stopped for the test")).cast("string"))
    with pytest.raises(Exception, match="stopped for the test"):
        wh.upsert_current(broken)
    assert _sorted(wh.current()) == before
