"""Version history, directory, repeated lines and withdrawn uploads, with rows written by hand.

All names, ids and times below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentlake import catalog
from talentlake.plans import warehouse
from talentlake.plans.loading import Hiring, employee_state
from talentlake.plans.warehouse import Warehouse, process_employee_uploads
from talentlake.sources.landing import LandingTables

FILES = [
    (1, "departments.csv", "2024-01-01 00:00:00"),
    (2, "jobs.csv", "2024-01-01 00:00:00"),
    (3, "hired_employees.csv", "2024-02-01 00:00:00"),
    (4, "hired_employees.csv", "2024-03-01 00:00:00"),
    (5, "hired_employees.csv", "2024-04-01 00:00:00"),
]
LINES = {
    1: ["1,Ops", "2,", ",Nowhere"],
    2: ["10,Clerk"],
    3: ["1,Ann,2021-01-01T00:00:00Z,1,10", "2,Bob,2021-13-01T00:00:00Z,2,10", "3,Cy,,1,99"],
    4: ["1,Ann,2022-01-01T00:00:00Z,1,10", "2,,2021-04-01T00:00:00Z,2,10\r", "2,,2021-04-01T00:00:00Z,2,10", "", "", "x", "x"],
    5: ["1,Ann,2021-01-01T00:00:00Z,2,10", "2,Bob,2021-04-01T00:00:00Z,2,10", "4,Di,2021-05-01T00:00:00Z,1,10"],
}


@pytest.fixture
def root(landing):
    return landing(FILES, LINES)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_versions(spark, root):
    day = [F.date_format(c, "MM-dd").alias(c) for c in ("valid_from", "valid_to")]
    got = _rows(catalog.employee_versions(spark, root), "id", "version", "name", "department_id", "file_id", *day)
    assert got == sorted(
        [
            (1, 1, "Ann", 1, 3, "02-01", "04-01"), (1, 2, "Ann", 2, 5, "04-01", None),
            (2, 1, "Bob", 2, 3, "02-01", "03-01"), (2, 2, None, 2, 4, "03-01", "04-01"), (2, 3, "Bob", 2, 5, "04-01", None),
            (3, 1, "Cy", 1, 3, "02-01", None), (4, 1, "Di", 1, 5, "04-01", None),
        ],
        key=str,
    )


def test_directory_loses_nobody(spark, root):
    year = F.year("hired_at").alias("year")
    got = _rows(catalog.employee_directory(spark, root), "id", "name", "department", "job", year)
    assert got == [(1, "Ann", None, "Clerk", 2021), (2, "Bob", None, "Clerk", None), (3, "Cy", "Ops", None, None), (4, "Di", "Ops", "Clerk", 2021)]


def test_repeated_lines(spark, root):
    got = _rows(catalog.duplicate_lines_within_upload(spark, root), "file_id", "line_no", "line", "first_line_no", "copies")
    text = "2,,2021-04-01T00:00:00Z,2,10"
    assert got == [(4, 2, text, 2, 2), (4, 3, text, 2, 2), (4, 6, "x", 6, 2), (4, 7, "x", 6, 2)]


@pytest.fixture
def loaded(spark, root, tmp_path):
    h, wh = Hiring(LandingTables.read(spark, root)), Warehouse(spark, str(tmp_path / "wh"))
    process_employee_uploads(h, wh)
    return wh


def _uploads(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "file_id BIGINT")


def test_withdrawal_rebuilds_only_employees_it_concerns(spark, loaded, monkeypatch):
    rebuilt = []

    def watched(rows):
        rebuilt.append({r.id for r in rows.collect()})
        return employee_state(rows)

    monkeypatch.setattr(warehouse, "employee_state", watched)
    current = loaded.withdraw(_uploads(spark, 4))
    assert rebuilt == [{1, 2}] and _rows(current, "id", "name") == [(1, "Ann"), (2, "Bob"), (3, "Cy"), (4, "Di")]


def test_next_withdrawal_finishes_one_that_failed(spark, loaded, monkeypatch):
    def stop(self, state):
        raise OSError("made-up stop")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_write_current", stop)
        with pytest.raises(OSError):
            loaded.withdraw(_uploads(spark, 3))
    assert _rows(loaded.withdraw(_uploads(spark, 4)), "id", "datetime") == [
        (1, "2021-01-01T00:00:00Z"), (2, "2021-04-01T00:00:00Z"), (4, "2021-05-01T00:00:00Z"),
    ]


def test_withdrawn_uploads_leave_no_trace(spark, root):
    columns = ("id", "name", "datetime", "department_id")
    assert _rows(catalog.withdraw_uploads(spark, root), *columns) == [
        (1, "Ann", "2022-01-01T00:00:00Z", 2), (2, "Bob", "2021-04-01T00:00:00Z", 2), (4, "Di", "2021-05-01T00:00:00Z", 1),
    ]
    assert _rows(catalog.withdraw_uploads(spark, root, []), "*") == _rows(catalog.load_current(spark, root), "*")
    assert _rows(catalog.withdraw_uploads(spark, root, [5, 5, 77, 1, 4, 3]), "*") == []
