"""Report rules that an order-blind comparison cannot check: ordering, boundaries, merging.

All names, ids and times below are made up for the tests.
"""

from __future__ import annotations

from talentlake import catalog
from talentlake.plans import reports

DEPTS = ["1,Éclair", "2,eclair", "3,Zeta", "4,alpha", "5,Empty"]
JOBS = ["10,GIS Technical Architect", "11,General Manager", "12,Clerk"]
HIRES = [
    "1,A,2021-01-01T00:00:00Z,1,10",
    "2,B,2021-12-31T00:00:00Z,2,10",
    "3,C,2021-12-31T10:00:00Z,3,11",  # lost by the coded range, kept by the whole year
    "4,D,2021-05-05T00:00:00Z,4,11",
    "5,E,2021-05-05T00:00:00Z,4,12",
    "6,F,2020-05-05T00:00:00Z,4,12",
    "7,G,2021-5-5T00:00:00Z,3,12",  # unpadded: invalid, yet starts with 2021
    "8,H,2021-08-08T00:00:00Z,99,12",  # orphan department
]


def _root(landing):
    return landing(
        [
            (1, "departments.csv", "2024-01-01 00:00:00"),
            (2, "jobs.csv", "2024-01-01 00:00:00"),
            (3, "hired_employees.csv", "2024-02-01 00:00:00"),
        ],
        {1: DEPTS, 2: JOBS, 3: HIRES},
    )


def test_quarterly_report_merges_names_and_sorts_without_case(spark, landing):
    root = _root(landing)
    rows = [tuple(r) for r in catalog.hires_by_quarter(spark, root).collect()]
    assert rows == [
        ("alpha", "Clerk", 0, 1, 0, 0),
        ("alpha", "General Manager", 0, 1, 0, 0),
        ("eclair", "GIS Technical Architect", 1, 0, 0, 1),
    ]
    documented = [tuple(r) for r in catalog.hires_by_quarter_documented(spark, root).collect()]
    assert ("Zeta", "General Manager", 0, 0, 0, 1) in documented
    for row in documented:
        assert sum(row[2:]) >= 1
    diff = [tuple(r) for r in catalog.quarter_report_diff(spark, root).collect()]
    assert diff == [("Zeta", "General Manager", 0, 1)]


def test_above_mean_coded_and_documented(spark, landing):
    root = _root(landing)
    # Coded mean: 2021-prefixed rows per department_id {1:1, 2:1, 3:2, 4:2, 99:1} -> 7/5.
    assert [r.mean for r in catalog.mean_hires_2021(spark, root).collect()] == [__import__("decimal").Decimal("1.4000")]
    coded = [tuple(r) for r in catalog.departments_above_mean(spark, root).collect()]
    assert coded == [(4, "alpha", 3), (3, "Zeta", 2)]
    # Documented mean: valid 2021 hires over departments 1..5 -> (1+1+1+2+0)/5.
    documented = [tuple(r) for r in catalog.departments_above_mean_documented(spark, root).collect()]
    assert documented == [(4, "alpha", 2)]
    contributors = {r.department_id: (r.hired, r.malformed, r.known) for r in catalog.mean_contributors(spark, root).collect()}
    assert contributors[3] == (2, 1, True) and contributors[99] == (1, 0, False)


def test_no_mean_gives_no_rows(spark, landing):
    root = landing(
        [
            (1, "departments.csv", "2024-01-01 00:00:00"),
            (2, "jobs.csv", "2024-01-01 00:00:00"),
            (3, "hired_employees.csv", "2024-02-01 00:00:00"),
        ],
        {1: DEPTS, 2: JOBS, 3: ["1,A,2019-01-01T00:00:00Z,1,10"]},
    )
    assert catalog.mean_hires_2021(spark, root).count() == 0
    assert catalog.departments_above_mean(spark, root).count() == 0


def test_name_collisions(spark, landing):
    root = _root(landing)
    got = {r.id: (r.label, r.group_size) for r in catalog.department_name_collisions(spark, root).collect()}
    assert got == {1: ("eclair", 2), 2: ("eclair", 2)}


def test_quarter_report_diff_keeps_groups_of_one_report(spark):
    columns = "Department STRING, Job STRING, Q1 BIGINT, Q2 BIGINT, Q3 BIGINT, Q4 BIGINT"
    coded = spark.createDataFrame([("sales", "Clerk", 1, 0, 0, 0), ("Ops", "Clerk", 0, 0, 0, 2)], columns)
    documented = spark.createDataFrame([("Sales", "Clerk", 1, 0, 0, 1), ("Ops", "Clerk", 0, 0, 0, 2)], columns)
    got = reports.quarter_report_diff(coded, documented).collect()
    assert sorted(map(tuple, got)) == [("Sales", "Clerk", 0, 1), ("sales", "Clerk", 0, 0)]
