"""Routing, parsing, cleaning and upserting on small hand-built uploads.

All names, ids and times below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from talentlake import catalog
from talentlake.functions.hire_time import hire_quarter, is_valid_hire_time, parse_hire_time
from talentlake.operators.dedup import dedup_by_key
from talentlake.operators.upsert import replay_upserts, upsert

DEPTS = ["1,Ops", "2,Sales", "2,Aardvark", ",Nameless", "x7,Bad id"]
JOBS = ["10,Clerk", "11,Clerk/Nights", "12,clerk"]


def _files(*extra):
    base = [
        (1, "departments.csv", "2024-01-01 00:00:00"),
        (2, "jobs.csv", "2024-01-01 00:00:00"),
    ]
    return base + list(extra)


def test_routing_reasons_and_load_order(spark, landing):
    root = landing(
        _files(
            (5, None, "2024-02-01 00:00:00"),
            (6, "", "2024-02-01 00:00:00"),
            (7, "hired_employees.CSV", "2024-02-01 00:00:00"),
            (8, "Hired_Employees.csv", "2024-02-01 00:00:00"),
            (9, "hired_employees.csv", "2024-01-15 00:00:00"),
            (3, "hired_employees.csv", "2024-01-15 00:00:00"),
        ),
        {1: DEPTS, 2: JOBS},
    )
    got = {r.file_id: (r.target, r.reason, r.load_order) for r in catalog.route_uploads(spark, root).collect()}
    assert got[5][1] == "missing"
    assert got[6][1] == "empty"
    assert got[7][1] == "not_csv"
    assert got[8][1] == "not_allowed"
    assert got[9][:2] == ("hired_employees", None)
    # Ties on load_ts are broken by file_id.
    assert got[3][2] == 3 and got[9][2] == 4
    assert sorted(v[2] for v in got.values()) == list(range(1, 9))


def test_parse_odd_lines(spark, landing):
    lines = [
        '1,"Doe, Jane",2021-01-05T10:00:00Z,1,10\r',
        "",
        "id,name,datetime,department_id,job_id",
        "2,Short,2021-02-01T00:00:00Z",
        "3,Long,2021-03-01T00:00:00Z,1,10,extra",
        " 4,Space,2021-04-01T00:00:00Z,1,10",
        "1.0,Decimal,2021-04-01T00:00:00Z,1,10",
        "4294967296,Overflow,2021-04-01T00:00:00Z,1,10",
        "-5,,2021-04-01T00:00:00Z,+1,010",
    ]
    root = landing(_files((3, "hired_employees.csv", "2024-02-01 00:00:00")), {1: DEPTS, 2: JOBS, 3: lines})
    rows = {
        r.line_no: r
        for r in catalog.parse_upload_lines(spark, root).where(F.col("file_id") == 3).collect()
    }
    assert 2 not in rows  # empty line
    assert (rows[1].id, rows[1].name_text, rows[1].job_id) == (1, "Doe, Jane", 10)
    assert rows[3].id is None and rows[3].name_text == "name"  # header is a row with a NULL id
    assert rows[4].department_id is None and rows[4].job_id is None
    assert rows[5].job_id == 10
    assert rows[6].id is None and rows[7].id is None and rows[8].id is None
    assert (rows[9].id, rows[9].name_text, rows[9].department_id, rows[9].job_id) == (-5, None, 1, 10)
    malformed = {r.line_no: r for r in catalog.malformed_lines(spark, root).where(F.col("file_id") == 3).collect()}
    assert malformed[4].short and malformed[5].long and malformed[6].bad_int
    assert 1 not in malformed and 9 not in malformed


def test_hire_time_is_strict(spark):
    values = [
        ("2021-07-27T16:02:08Z", True, 3),
        ("2021-7-27T16:02:08Z", False, None),
        ("2021-07-27", False, None),
        ("2021-07-27T16:02:08.5Z", False, None),
        ("2021-07-27T16:02:08+00:00", False, None),
        ("2021-13-45T00:00:00Z", False, None),
        ("2021-02-29T00:00:00Z", False, None),
        (None, False, None),
    ]
    df = spark.createDataFrame([(v,) for v, _, _ in values], "t STRING")
    got = df.select(is_valid_hire_time(F.col("t")), hire_quarter(F.col("t")), parse_hire_time(F.col("t"))).collect()
    for (value, valid, quarter), row in zip(values, got):
        assert row[0] == valid, value
        assert row[1] == quarter, value
        assert (row[2] is not None) == valid, value


def test_clean_and_upsert_semantics(spark, landing):
    first = [
        "1,Ann,2021-01-10T00:00:00Z,1,10",
        "1,Abe,2021-02-10T00:00:00Z,1,10",  # same id twice: the smallest name survives
        "2,Bob,,1,10",
        ",NoId,2021-01-01T00:00:00Z,1,10",
        "3,NoDept,2021-01-01T00:00:00Z,,10",
    ]
    second = [
        "1,,2022-05-05T00:00:00Z,2,11",  # NULL name overwrites, datetime is never updated
        "2,Bob,2021-06-06T00:00:00Z,1,10",
        "4,Dan,2021-12-31T10:00:00Z,2,12",
    ]
    root = landing(
        _files(
            (3, "hired_employees.csv", "2024-02-01 00:00:00"),
            (4, "hired_employees.csv", "2024-03-01 00:00:00"),
        ),
        {1: DEPTS, 2: JOBS, 3: first, 4: second},
    )
    clean = {(r.file_id, r.id): r for r in catalog.clean_batch(spark, root).collect()}
    assert clean[(3, 1)].name == "Abe"
    assert (3, 3) not in clean and len([k for k in clean if k[0] == 3]) == 2
    current = {r.id: r for r in catalog.load_current(spark, root).collect()}
    assert current[1].name is None
    assert current[1].datetime == "2021-02-10T00:00:00Z"
    assert (current[1].department_id, current[1].job_id) == (2, 11)
    assert current[2].datetime is None  # the first stored value stays, even NULL
    assert str(current[4].load_timestamp) == "2024-03-01 00:00:00"
    rejected = {(r.file_id, r.line_no): r.reason for r in catalog.rejected_rows(spark, root).collect()}
    assert rejected == {(3, 1): "duplicate_id", (3, 4): "null_id", (3, 5): "null_department_id"}
    changes = {(r.file_id, r.id): r.change for r in catalog.upsert_changes(spark, root).collect()}
    assert changes[(3, 1)] == "insert" and changes[(4, 1)] == "update" and changes[(4, 2)] == "touch"
    lost = catalog.names_lost_to_null(spark, root).collect()
    assert [(r.id, r.last_name, r.last_file_id) for r in lost] == [(1, "Abe", 3)]
    stale = {r.id: r.latest_datetime for r in catalog.stale_hire_times(spark, root).collect()}
    assert stale == {1: "2022-05-05T00:00:00Z", 2: "2021-06-06T00:00:00Z"}


def test_dimension_survivor_and_null_id(spark, landing):
    root = landing(_files(), {1: DEPTS, 2: JOBS})
    deps = {r.id: r.department for r in catalog.load_departments(spark, root).collect()}
    assert deps == {1: "Ops", 2: "Aardvark", None: "Bad id"}


def test_dedup_does_not_depend_on_partitioning(spark):
    rows = [(k % 3, f"n{(k * 7) % 5}", k % 2 and None or k) for k in range(60)]
    df = spark.createDataFrame(rows, "k INT, name STRING, v INT")
    a = sorted(dedup_by_key(df.repartition(1), ["k"]).collect())
    b = sorted(dedup_by_key(df.repartition(7, "name"), ["k"]).collect())
    assert a == b


def test_upsert_once_equals_twice(spark):
    target = spark.createDataFrame([(1, "a", "t1"), (2, "b", None)], "id INT, name STRING, dt STRING")
    batch = spark.createDataFrame([(2, None, "t9"), (3, "c", "t3")], "id INT, name STRING, dt STRING")
    once = upsert(target, batch, ["id"], ["name"])
    twice = upsert(once, batch, ["id"], ["name"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(once.collect()) == [(1, "a", "t1"), (2, None, None), (3, "c", "t3")]


def test_replay_equals_sequential_upserts(spark):
    batches = [
        [(1, "a", "d1"), (2, "b", "d2")],
        [(1, None, "d9"), (3, "c", "d3")],
        [(2, "bb", "d8"), (1, "aa", "d7")],
    ]
    schema = "id INT, name STRING, dt STRING"
    state = spark.createDataFrame([], schema)
    for rows in batches:
        state = upsert(state, spark.createDataFrame(rows, schema), ["id"], ["name"])
    flat = spark.createDataFrame(
        [(n, *r) for n, rows in enumerate(batches) for r in rows], "batch INT, id INT, name STRING, dt STRING"
    )
    replayed = replay_upserts(flat, "id", ["batch"], first_cols=["dt"], last_cols=["name"])
    assert sorted(replayed.select("id", "name", "dt").collect()) == sorted(state.collect())


def test_quotes_and_carriage_returns_inside_lines(spark, landing):
    # Lines are corrupted on purpose for the test.
    lines = [
        '2,O"Brien,2021-01-05T10:00:00Z,1,10',
        "3,Ann,2021-01-05T10:00:00Z,1,10\r\r",
        "4," + '""' * 20_000 + ",2021-01-05T10:00:00Z,1,10",
        "5,Bo,2021-01-05T10:00:00Z,1,10" + "," * 30_000,
        '6,"Bo, ""B"" Day",2021-01-05T10:00:00Z,1,10',
    ]
    root = landing([(3, "hired_employees.csv", "2024-02-01 00:00:00")], {3: lines})
    got = {r.line_no: r for r in catalog.parse_upload_lines(spark, root).collect()}
    assert (got[1].id, got[1].name_text, got[1].job_id) == (2, 'O"Brien', 10)
    assert (got[2].id, got[2].job_id) == (3, None)
    assert (got[3].id, got[3].job_id) == (4, 10)
    assert (got[4].id, got[4].job_id) == (5, 10)
    assert (got[5].name_text, got[5].datetime) == ('Bo, "B" Day', "2021-01-05T10:00:00Z")
    malformed = {r.line_no: r for r in catalog.malformed_lines(spark, root).collect()}
    assert set(malformed) == {2, 4}
    assert malformed[2].bad_int and malformed[4].long and malformed[4].fields == 30_005


def test_jobs_return_no_rows_without_employee_uploads(spark, landing):
    root = landing([(1, "departments.csv", "2024-01-01 00:00:00")], {1: ["1,Ops"]})
    for job in (catalog.load_history, catalog.history_by_load_date, catalog.process_employee_uploads, catalog.rejected_rows):
        assert job(spark, root).count() == 0


def test_dimension_refresh_filters_the_scan(spark, landing):
    root = landing([(1, "departments.csv", "2024-01-01 00:00:00")], {1: ["1,Ops"]})
    plan = catalog.hiring(spark, root).departments._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(file_id,ScalarSubquery" in plan


def test_unclosed_quote_runs_to_the_end(spark, landing):
    # Lines are corrupted on purpose for the test.
    lines = ['1,"Ann,2021-01-05T00:00:00Z,1,10', '2,"Ann, B",2021-01-05T00:00:00Z,1,10', '3,"",2021-01-05T00:00:00Z,1,10']
    root = landing([(3, "hired_employees.csv", "2024-02-01 00:00:00")], {3: lines})
    assert [(r.line_no, r.fields, r.short) for r in catalog.malformed_lines(spark, root).collect()] == [(1, 2, True)]
    assert [r.department_id for r in catalog.parse_upload_lines(spark, root).orderBy("line_no").collect()] == [None, 1, 1]
