"""Erasing employees from stored tables; all names, ids and times are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from talentlake import catalog
from talentlake.plans import warehouse
from talentlake.plans.loading import Hiring
from talentlake.plans.warehouse import Warehouse, process_employee_uploads
from talentlake.sources.landing import LandingTables
from talentlake.sources.tables import append_table

FILES = [
    (3, "hired_employees.csv", "2024-02-01 00:00:00"),
    (4, "hired_employees.csv", "2024-03-01 00:00:00"),
]
LINES = {
    3: ["1,Ann,2021-01-01T00:00:00Z,1,10", "1,Ann,2021-01-01T00:00:00Z,1,10", "2,Bob,,2,10", ",Nobody,,1,10"],
    4: ["1,Ann,2022-01-01T00:00:00Z,,10", "1,Anna,,2,10", "3,Cy,,1,10"],
}


@pytest.fixture
def loaded(spark, landing, tmp_path):
    h, wh = Hiring(LandingTables.read(spark, landing(FILES, LINES))), Warehouse(spark, str(tmp_path / "wh"))
    process_employee_uploads(h, wh)
    return h, wh


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id INT")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _tables(wh):
    return [_rows(t) for t in (wh.history(), wh.rejected(), wh.current())]


def _ids_in_files(wh) -> set:
    """Every id in any Parquet file of the three tables, read without Spark."""
    files = [f for t in ("history", "quarantine", "current") for f in Path(wh.path(t)).rglob("*.parquet")]
    return {i for f in files for i in pq.ParquetFile(f).read(columns=["id"])["id"].to_pylist()}


def test_erased_employees_leave_every_file(spark, loaded):
    h, wh = loaded
    without_ann = [[r for r in rows if 1 not in (r[2 if n == 0 else 3 if n == 1 else 0],)] for n, rows in enumerate(_tables(wh))]
    assert _rows(wh.erase(_ids(spark, 99, 1, None, 1))) == [(1, 4, 2, 1), (99, 0, 0, 0)]
    assert _tables(wh) == without_ann
    assert _ids_in_files(wh) == {2, 3, None}
    assert wh.folders_holding(_ids(spark, 1)) == []


def test_erasure_does_not_shuffle_the_rows_that_stay(spark, loaded, monkeypatch):
    h, wh = loaded
    plans = []

    def watched(df, path, partition_by=()):
        plans.append((path.rsplit("/", 1)[1], df._jdf.queryExecution().optimizedPlan().toString()))
        append_table(df, path, partition_by)

    monkeypatch.setattr(warehouse, "append_table", watched)
    wh.erase(_ids(spark, 1))
    rewritten = [plan for table, plan in plans if table in ("history", "quarantine")]
    assert len(rewritten) == 2 and not any("Rebalance" in plan for plan in rewritten)


def test_later_loads_leave_them_out(spark, loaded):
    h, wh = loaded
    wh.erase(_ids(spark, 1))
    current = process_employee_uploads(h, wh)
    assert [r[0] for r in _rows(current)] == [2, 3]
    assert _rows(wh.erase(_ids(spark, 1))) == [(1, 0, 0, 0)]
    assert _ids_in_files(wh) == {2, 3, None}


def test_hidden_rows_go_too(spark, loaded):
    h, wh = loaded
    wh.withdraw(spark.createDataFrame([(4,)], "file_id BIGINT"))
    wh.compact()
    assert _rows(wh.erase(_ids(spark, 3))) == [(3, 0, 0, 0)]
    assert 3 not in _ids_in_files(wh)
    assert [r[0] for r in _rows(wh.current())] == [1, 2]


def test_folders_of_earlier_runs_are_listed_not_removed(spark, loaded):
    h, wh = loaded
    later = Warehouse(spark, wh.root)
    before = later.folders_holding(_ids(spark, 2))
    later.erase(_ids(spark, 2))
    assert later.folders_holding(_ids(spark, 2)) == before and len(before) == 2
    assert [r[0] for r in _rows(later.current())] == [1, 3]
    assert later.history().where("id = 2").isEmpty()


def test_nothing_to_erase(spark, landing, tmp_path, loaded):
    h, wh = loaded
    before = _tables(wh)
    assert _rows(wh.erase(_ids(spark))) == [] and _tables(wh) == before
    empty = Warehouse(spark, str(tmp_path / "empty"))
    assert _rows(empty.erase(_ids(spark, 1))) == [(1, 0, 0, 0)]
