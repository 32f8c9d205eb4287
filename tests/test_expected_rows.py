"""Every row of the loads, audits and reports over one small landing area, worked out by hand.

All names, ids and times below are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from talentlake import catalog
from tests.conftest import write_landing

LONG_NAME = "é" * 256
LONG_TIME = "2021-06-06" + "0" * 41

FILES = [
    (1, "departments.csv", "2024-01-01 00:00:00"),
    (2, "jobs.csv", "2024-01-01 00:00:00", "2023-12-31 23:59:58.5"),
    (3, "hired_employees.csv", "2024-02-01 00:00:00"),
    (4, "hired_employees.csv", "2024-03-01 00:00:00", "2024-02-29 23:00:00"),
    (5, "hired_employees.csv", "2024-03-01 06:00:00"),
    (6, "departments.csv", "2024-08-01 00:00:00"),
    (7, "jobs.csv", "2024-08-01 00:00:00"),
    (8, "hired_employees.csv", "2024-09-01 00:00:00"),
    (9, "hired_employees.txt", "2024-09-02 00:00:00"),
]
FIRST_HIRES = [
    "1,Ann,2021-01-05T00:00:00Z,1,10",
    "2,Bob,2021-05-05T00:00:00Z,2,11",
    "3,Cy,2021-8-8T00:00:00Z,2,12",
    ",Dee,2021-01-01T00:00:00Z,1,10",
    "5,Eve,2021-01-01T00:00:00Z,,10",
    "",
]
LINES = {
    1: ["1,Ops", "2,Sales", "3,Lab"],
    2: ["10,Clerk", "11,Cook"],
    3: FIRST_HIRES,
    4: [
        "1,Ann,2022-02-02T00:00:00Z,2,10",
        "4,Flo,2020-12-31T23:59:59Z,4,12",
        "4,Gus,2020-12-31T23:59:59Z,4,12",
        f"6,{LONG_NAME},,9,10",
        "7,Hal,2021-03-03T00:00:00Z,1,",
    ],
    5: FIRST_HIRES,
    6: ["1,Ops", "2,Retail", "2,Sales", ",Nobody", "4,ops"],
    7: ["10,Clerk", "11,Chef", "11,", "12,clerk", ",Ghost", f"13,{LONG_NAME}"],
    8: [
        "2,Bob,2021-05-05T00:00:00Z,1,11",
        "8,Ida,2021-12-31T12:00:00Z,2,10",
        f"9,Jo,{LONG_TIME},4,99",
        "10,Kay,2019-02-02T00:00:00Z,2,10",
    ],
    9: ["99,Refused,2021-01-01T00:00:00Z,1,10"],
}

# Rows by job; a job in ORDERED also promises this order.
ORDERED = {"hires_by_quarter_all_years", "hires_by_quarter_as_of", "hires_per_department"}
EXPECTED = {
    "load_jobs": [(10, "Clerk"), (11, "Chef"), (12, "clerk"), (13, LONG_NAME), (None, "Ghost")],
    "constraint_violations": [
        (3, 4, "null_id", None), (4, 4, "name_too_long", 6), (5, 4, "null_id", None), (8, 3, "datetime_too_long", 9),
    ],
    "dimension_constraint_violations": [
        ("departments", 6, 2, "repeated_id", 2, "Retail"), ("departments", 6, 3, "repeated_id", 2, "Sales"),
        ("departments", 6, 4, "null_id", None, "Nobody"), ("jobs", 7, 2, "repeated_id", 11, "Chef"),
        ("jobs", 7, 3, "repeated_id", 11, None), ("jobs", 7, 5, "null_id", None, "Ghost"),
        ("jobs", 7, 6, "name_too_long", 13, LONG_NAME),
    ],
    # Upload, lines, parsed, rejected by reason (4), kept, bad hire times.
    "batch_quality_summary": [
        (3, 6, 5, 1, 1, 0, 0, 3, 1), (4, 5, 5, 0, 0, 1, 1, 3, 1), (5, 6, 5, 1, 1, 0, 0, 3, 1), (8, 4, 4, 0, 0, 0, 0, 4, 1),
    ],
    "history_by_load_date": [(date(2024, 2, 1), 5, 1), (date(2024, 3, 1), 10, 2), (date(2024, 9, 1), 4, 1)],
    "reloaded_uploads": [(5, 3)],
    "dimension_refresh_diff": [
        ("departments", 6, 2, "renamed", "Sales", "Retail"), ("departments", 6, 3, "removed", "Lab", None),
        ("departments", 6, 4, "added", None, "ops"), ("departments", 6, None, "added", None, "Nobody"),
        ("jobs", 7, 11, "renamed", "Cook", "Chef"), ("jobs", 7, 12, "added", None, "clerk"),
        ("jobs", 7, 13, "added", None, LONG_NAME), ("jobs", 7, None, "added", None, "Ghost"),
    ],
    "job_name_collisions": [(10, "Clerk", "Clerk", 2), (12, "clerk", "Clerk", 2)],
    "current_as_of": [
        (1, "Ann", "2021-01-05T00:00:00Z", 1, 10, "2024-03-01 06:00:00"),
        (2, "Bob", "2021-05-05T00:00:00Z", 2, 11, "2024-03-01 06:00:00"),
        (3, "Cy", "2021-8-8T00:00:00Z", 2, 12, "2024-03-01 06:00:00"),
        (4, "Flo", "2020-12-31T23:59:59Z", 4, 12, "2024-03-01 00:00:00"),
        (6, LONG_NAME, None, 9, 10, "2024-03-01 00:00:00"),
    ],
    # First and last upload, and how many hold the id.
    "current_row_provenance": [(1, 3, 5, 3), (2, 3, 8, 3), (3, 3, 5, 2), (4, 4, 4, 1), (6, 4, 4, 1), (8, 8, 8, 1), (9, 8, 8, 1), (10, 8, 8, 1)],
    "department_moves": [(1, 4, 1, 2), (1, 5, 2, 1), (2, 8, 2, 1)],
    "orphan_hires": [(6, 9, 10, True, False), (9, 4, 99, False, True)],
    "parsed_hire_times": [
        (1, "2021-01-05 00:00:00", 2021, 1), (2, "2021-05-05 00:00:00", 2021, 2), (3, None, None, None),
        (4, "2020-12-31 23:59:59", 2020, 4), (6, None, None, None), (8, "2021-12-31 12:00:00", 2021, 4),
        (9, None, None, None), (10, "2019-02-02 00:00:00", 2019, 1),
    ],
    "unparseable_hire_times": [(3, "2021-8-8T00:00:00Z", False, True), (6, None, True, False), (9, LONG_TIME, False, True)],
    "hires_by_quarter_all_years": [
        (2019, "Retail", "Clerk", 1, 0, 0, 0), (2020, "ops", "clerk", 0, 0, 0, 1), (2021, "Ops", "Chef", 0, 1, 0, 0),
        (2021, "Ops", "Clerk", 1, 0, 0, 0), (2021, "Retail", "Clerk", 0, 0, 0, 1),
    ],
    "hires_by_quarter_by_ids": [
        (1, 10, "Ops", "Clerk", 1, 0, 0, 0), (1, 11, "Ops", "Chef", 0, 1, 0, 0), (2, 10, "Retail", "Clerk", 0, 0, 0, 1),
    ],
    # In July the first dimension uploads still held, and Bob was in Sales.
    "hires_by_quarter_as_of": [("Ops", "Clerk", 1, 0, 0, 0), ("Sales", "Cook", 0, 1, 0, 0)],
    # Valid hires of 2021 in departments 1, 2 and 4: 2, 1 and 0.
    "mean_hires_2021_documented": [(Decimal("1.0000"),)],
    "departments_above_mean_by_year": [
        (2019, 2, "Retail", 1, Decimal("0.3333")), (2020, 4, "ops", 1, Decimal("0.3333")), (2021, 1, "Ops", 2, Decimal("1.0000")),
    ],
    "hires_per_department": [(2, "Retail", 3), (1, "Ops", 2), (4, "ops", 2)],
    "hires_per_job": [(10, "Clerk", 4), (11, "Chef", 1), (12, "clerk", 2)],
    # As coded, all years count against 5 hires over 3 departments; as documented, only Ops is above 1.
    "report_semantics_diff": [(2, True, 3, 1), (4, True, 2, 0)],
    "hires_by_month": [
        (date(2019, 2, 1), 2, "Retail", 1), (date(2020, 12, 1), 4, "ops", 1), (date(2021, 1, 1), 1, "Ops", 1),
        (date(2021, 5, 1), 1, "Ops", 1), (date(2021, 12, 1), 2, "Retail", 1),
    ],
}


def plain_rows(df) -> list[tuple]:
    """All rows, with timestamps as text."""
    texts = [F.col(c).cast("string").alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return [tuple(r) for r in df.select(*texts).collect()]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("expected") / "landing"), FILES, LINES)


@pytest.mark.parametrize("job", EXPECTED)
def test_rows(spark, root, job):
    got = plain_rows(getattr(catalog, job)(spark, root))
    assert got == EXPECTED[job] if job in ORDERED else sorted(got, key=str) == sorted(EXPECTED[job], key=str)


def test_seconds_from_arrival_to_load(spark, root):
    got = catalog.upload_latency(spark, root).select("file_id", "target", "latency_seconds", "lines").collect()
    assert sorted(map(tuple, got)) == [
        (1, "departments", 0.0, 3), (2, "jobs", 1.5, 2), (3, "hired_employees", 0.0, 6), (4, "hired_employees", 3600.0, 5),
        (5, "hired_employees", 0.0, 6), (6, "departments", 0.0, 5), (7, "jobs", 0.0, 6), (8, "hired_employees", 0.0, 4),
    ]
