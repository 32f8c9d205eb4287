"""The report after each load date, against rows written by hand and the report as of that day.

All names and ids are made up for the tests.
"""

from __future__ import annotations

from datetime import date

from talentlake import catalog

FILES = [
    (1, "departments.csv", "2024-01-01 00:00:00"),
    (2, "jobs.csv", "2024-01-02 00:00:00"),
    (3, "hired_employees.csv", "2024-01-02 05:00:00"),
    (4, "hired_employees.csv", "2024-01-05 23:59:59"),
    (5, "departments.csv", "2024-01-07 00:00:00"),
    (6, "refused.csv", "2024-01-08 00:00:00"),
    (7, "hired_employees.csv", "2024-01-09 00:00:00"),
]
LINES = {
    1: ["1,Ops", "2,Sales"],
    2: ["10,Clerk"],
    3: ["1,Ann,2021-01-01T00:00:00Z,1,10", "2,Bob,2021-05-01T00:00:00Z,1,10", "3,Cy,2020-05-01T00:00:00Z,1,10"],
    4: ["1,Ann,2022-01-01T00:00:00Z,2,10"],
    5: ["1,OPS", "2,ops"],
    7: ["2,Bob,,9,10"],
}


def test_report_after_each_load_date(spark, landing):
    root = landing(FILES, LINES)
    rows = [tuple(r) for r in catalog.hires_by_quarter_by_load_date(spark, root).collect()]
    # Bob moved to an unknown department last, so only Ann is left, in the one spelled "ops".
    assert rows == [
        (date(2024, 1, 2), "Ops", "Clerk", 1, 1, 0, 0),
        (date(2024, 1, 5), "Ops", "Clerk", 0, 1, 0, 0),
        (date(2024, 1, 5), "Sales", "Clerk", 1, 0, 0, 0),
        (date(2024, 1, 7), "OPS", "Clerk", 1, 1, 0, 0),
        (date(2024, 1, 9), "ops", "Clerk", 1, 0, 0, 0),
    ]


def test_each_date_equals_the_report_as_of_its_end(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in catalog.hires_by_quarter_by_load_date(spark, root).collect()]
    dates = sorted({r[0] for r in rows})
    for day in (dates[0], dates[len(dates) // 2], dates[-1]):
        as_of = catalog.hires_by_quarter_as_of(spark, root, f"{day} 23:59:59.999999")
        assert [r[1:] for r in rows if r[0] == day] == [tuple(r) for r in as_of.collect()]


def test_dimension_names_are_read_from_their_uploads_alone(spark, data_dir):
    """The range of dimension upload ids reaches the scan, which can then skip other lines."""
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, "2000")
    try:
        plan = catalog.hiring(spark, f"{data_dir}/sf0.001").dimension_history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(length, before)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "line_no" in line]
    filters = [line.partition("DataFilters: ")[2].partition("Format: ")[0] for line in scans]
    assert filters and all(">= Subquery" in f and "<= Subquery" in f for f in filters), filters
