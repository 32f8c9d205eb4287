"""Loads give the same tables in any order, and read only what is new.  All names and ids are made up for the tests."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from talentlake import catalog
from talentlake.operators.key_bits import PLACES, key_bits, split_by_bits
from talentlake.operators.upsert import merged_states, upsert_into_state, upsert_state
from talentlake.plans import audits, warehouse
from talentlake.plans.audits import refused_rows
from talentlake.plans.loading import Hiring, employee_state, keyed_rows, upserted_state
from talentlake.plans.warehouse import Warehouse, load_csv_files, load_uploads, recover_refused_uploads, resume_load
from talentlake.sources.csv_files import text_of_files
from talentlake.sources.landing import LandingTables
from talentlake.sources.tables import stored

FILES = [
    (1, "departments.csv", "2024-01-01 00:00:00"),
    (2, "jobs.csv", "2024-01-01 00:00:00"),
    (3, "hired_employees.csv", "2024-02-01 00:00:00"),
    (4, "hired_employees.csv", "2024-03-01 00:00:00"),
    (5, "hired_employees.csv", "2024-03-01 00:00:00"),
    (6, "Hired_Employees.csv", "2024-02-15 00:00:00"),
    (7, "notes.csv", "2024-05-01 00:00:00"),
]
LINES = {
    1: ["1,Ops"],
    2: ["10,Clerk"],
    3: ["1,Ann,,1,10", "2,Bob,2021-04-01T00:00:00Z,1,10"],
    4: ["1,Ann B,2022-01-01T00:00:00Z,2,10", "1,Aa,2021-01-01T00:00:00Z,3,10", "3,Cy,2021-07-01T00:00:00Z,1,10"],
    5: ["2,,2021-04-01T00:00:00Z,1,11", "3,Di,,4,10"],
    6: ["2,Bert,2020-01-01T00:00:00Z,9,10", "4,Flo,2020-01-01T00:00:00Z,9,10", ",,,,"],
    7: ["meeting,at,noon,,", "8,Zoe,,1,10"],
}


def _sorted(df):
    return sorted(map(repr, df.collect()))


def _uploads(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "file_id BIGINT")


def _load(h, wh, *ids):
    uploads = _uploads(wh.spark, *ids)
    return load_uploads(h, wh, uploads, uploads)


def test_uploads_may_arrive_in_any_order(spark, landing, tmp_path):
    root = landing(FILES, LINES)
    h, expected = Hiring(LandingTables.read(spark, root)), _sorted(catalog.load_current(spark, root))
    for n, order in enumerate([(5, 3, 4), (4, 5, 3)]):
        wh = Warehouse(spark, str(tmp_path / f"wh{n}"))
        for upload in order:
            current = _load(h, wh, upload)
        assert _sorted(current) == expected == _sorted(wh.current())


def test_parts_of_an_upload_merge_into_the_whole(spark, landing):
    root = landing(FILES, LINES)
    rows = keyed_rows(Hiring(LandingTables.read(spark, root)).history)
    whole = _sorted(employee_state(rows))
    for odd in (0, 1):
        part = F.col("line_no") % 2 == odd
        assert _sorted(merged_states(employee_state(rows.where(part)), employee_state(rows.where(~part)), "id")) == whole
    assert _sorted(merged_states(employee_state(rows), employee_state(rows), "id")) == whole


def test_states_merge_in_every_order(spark):
    rows = [(n % 3, n, chr(97 + n % 5), k) for n, k in enumerate([4, None, 2, 2, 9, 1, None, 7, 3])]
    df = spark.createDataFrame(rows, "k INT, batch INT, name STRING, v INT")
    parts = [upsert_state(df.where(F.col("batch") % 3 == n), "k", ["batch"], ["name", "v"]) for n in range(3)]
    whole = _sorted(upsert_state(df, "k", ["batch"], ["name", "v"]))
    for a, b, c in itertools.permutations(parts):
        assert _sorted(merged_states(merged_states(a, b, "k"), c, "k")) == whole


def test_a_load_reads_only_its_own_history(spark, landing, tmp_path):
    h, wh = Hiring(LandingTables.read(spark, landing(FILES, LINES))), Warehouse(spark, str(tmp_path / "wh"))
    _load(h, wh, 3)
    _load(h, wh, 4, 5)
    own = wh.history(_uploads(spark, 3))
    folders = {path.split("load=")[1][:32] for path in wh.history().inputFiles() if "load=" in path}
    assert len(folders) == 2 and own.count() == 2
    scan = own._jdf.queryExecution().optimizedPlan().toString()
    assert sum(f in scan for f in folders) == 1


def test_compaction_changes_no_rows(spark, landing, tmp_path):
    root = landing(FILES, LINES)
    h, wh = Hiring(LandingTables.read(spark, root)), Warehouse(spark, str(tmp_path / "wh"))
    for upload in (3, 4, 5):
        _load(h, wh, upload)
    tables = (wh.history, wh.rejected, wh.set_aside)
    before = [_sorted(table()) for table in tables]
    wh.compact()
    assert [_sorted(table()) for table in tables] == before
    assert wh._live().select("load").distinct().count() == 1
    # A later load, a withdrawal and a resumed load work on the compacted tables.
    assert _sorted(resume_load(h, wh)) == _sorted(catalog.load_current(spark, root))
    assert _sorted(wh.withdraw(_uploads(spark, 4))) == _sorted(_load(h, Warehouse(spark, str(tmp_path / "other")), 3, 5))
    assert wh.history().where("file_id = 4").isEmpty()


def test_failed_refresh_leaves_the_dimension_readable(spark, landing, tmp_path):
    h, wh = Hiring(LandingTables.read(spark, landing(FILES, LINES))), Warehouse(spark, str(tmp_path / "wh"))
    wh.refresh_dimension(h, "departments")

    class Broken:
        def dimension_rows(self, target):
            return h.dimension_rows(target).withColumn("name_text", F.raise_error(F.lit("stopped for the test")).cast("string"))

    with pytest.raises(Exception, match="stopped for the test"):
        wh.refresh_dimension(Broken(), "departments")
    assert [tuple(r) for r in wh.read("departments").collect()] == [(1, "Ops")]


def _write(path, text: str, modified: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (modified, modified))


def test_only_new_files_are_opened(spark, tmp_path, monkeypatch):
    inbox, wh = tmp_path / "in box", Warehouse(spark, str(tmp_path / "tables"))
    opened = []

    def watched(spark, folder, paths):
        opened.append(sorted(p.rsplit("/", 2)[1] for p in paths))
        return text_of_files(spark, folder, paths)

    monkeypatch.setattr("talentlake.sources.csv_files.text_of_files", watched)
    _write(inbox / "a" / "departments.csv", "1,Ops\n", 1_700_000_000)
    _write(inbox / "b" / "hired_employees.csv", "1,Ann,,1,10\n", 1_700_000_100)
    load_csv_files(wh, str(inbox))
    _write(inbox / "c" / "hired_employees.csv", "1,Old,2020-01-01T00:00:00Z,2,10\n", 1_600_000_000)
    _write(inbox / "d" / "departments.csv", "1,Late\n", 1_600_000_000)
    current = load_csv_files(wh, str(inbox))
    load_csv_files(wh, str(inbox))
    assert opened == [["a", "b"], ["c", "d"], []]
    # Both late files are older than what is stored, so only the hire time comes from them.
    assert [tuple(r)[:4] for r in current.collect()] == [(1, "Ann", "2020-01-01T00:00:00Z", 1)]
    assert [tuple(r) for r in wh.read("departments").collect()] == [(1, "Ops")]
    folder = f"file:{str(inbox).replace(' ', '%20')}"
    scan = text_of_files(spark, str(inbox), [f"{folder}/c/hired_employees.csv"])
    assert [r.line for r in scan.collect()] == ["1,Old,2020-01-01T00:00:00Z,2,10"]


def test_refused_uploads_are_recovered_once(spark, landing, tmp_path):
    h, wh = Hiring(LandingTables.read(spark, landing(FILES, LINES))), Warehouse(spark, str(tmp_path / "wh"))
    _load(h, wh, 3, 4, 5)
    current = {r.id: r for r in recover_refused_uploads(h, wh).collect()}
    # Upload 6 comes between 3 and 5: it adds an employee and changes nobody else.
    assert current[4].name == "Flo" and (current[2].name, current[2].department_id, current[2].job_id) == (None, 1, 11)
    rows = _sorted(wh.history())
    assert wh.history().where("file_id = 6").count() == 3 and wh.history().where("file_id = 7").isEmpty()
    assert [r.file_id for r in wh.committed("recovered").collect()] == [6]
    assert {r.id: r for r in recover_refused_uploads(h, wh).collect()} == current and _sorted(wh.history()) == rows


def test_recovery_merges_only_employees_it_holds(spark, landing, tmp_path, monkeypatch):
    h, wh = Hiring(LandingTables.read(spark, landing(FILES, LINES))), Warehouse(spark, str(tmp_path / "wh"))
    _load(h, wh, 3, 4, 5)
    merged = []

    def watched(before, rows):
        merged.append([r.id for r in before.collect()])
        return upserted_state(before, rows)

    monkeypatch.setattr(warehouse, "upserted_state", watched)
    assert sorted(r.id for r in recover_refused_uploads(h, wh).collect()) == [1, 2, 3, 4]
    assert merged == [[2]]


def test_key_bits_miss_no_key(spark):
    keys = spark.createDataFrame([(5,), (-1,), (-(2**31),), (63,), (None,), (5,)], "id INT")
    rows = spark.createDataFrame([(i,) for i in (5, 6, -1, -2, -(2**31), 62, 63, 64, 5 + PLACES, None)], "id INT")
    held, others = split_by_bits(rows, "id", key_bits(keys, "id"))
    # 5 + PLACES shares its bit with 5.
    assert sorted(r.id for r in held.collect()) == [-(2**31), -1, 5, 63, 5 + PLACES]
    assert {r.id for r in others.collect()} == {6, -2, 62, 64, None}


def _shuffled_by(df, *keys: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line and all(k in line for k in keys) for line in plan.splitlines())


def test_an_upsert_shuffles_stored_and_new_rows_once(spark, tmp_path):
    rows = spark.createDataFrame(
        [(n % 3, n, n % 40, f"name {n % 7}", f"2021-01-0{1 + n % 9}T00:00:00Z", n % 4, n % 5) for n in range(200)],
        "file_id BIGINT, line_no INT, id INT, name STRING, datetime STRING, department_id INT, job_id INT",
    ).withColumn("load_timestamp", F.timestamp_seconds(F.col("file_id") * 1000))
    employee_state(rows.where("file_id <> 1")).write.parquet(f"{tmp_path}/state")
    merged = upserted_state(spark.read.parquet(f"{tmp_path}/state"), rows.where("file_id = 1"))
    assert _shuffled_by(merged, "id") == 1
    assert _sorted(merged) == _sorted(employee_state(rows))


def test_rows_are_combined_from_plain_columns(spark, landing, tmp_path):
    rows = keyed_rows(Hiring(LandingTables.read(spark, landing(FILES, LINES))).history)
    rows.write.parquet(f"{tmp_path}/rows")
    state = employee_state(spark.read.parquet(f"{tmp_path}/rows"))
    # Spark sorts what lies below the aggregation, so the structs of kept rows must not be there yet.
    aggregation, *below = state._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert aggregation.startswith("Aggregate") and "struct(" in aggregation
    assert not any("struct(" in line for line in below)


def test_upserts_of_timestamped_batches_are_those_of_all_rows(spark):
    rows = spark.createDataFrame(
        [(n % 4 or None, n % 3, "abc"[n % 3 :], n) for n in range(12)], "k INT, batch INT, name STRING, v INT"
    ).withColumn("batch", F.timestamp_seconds("batch"))
    how = {"key": "k", "batch_order": ["batch"], "values": ["name", "v"], "first_values": ["name"]}
    before = upsert_state(rows.where("v % 2 = 0"), **how)
    assert _sorted(upsert_into_state(before, rows.where("v % 2 = 1"), **how)) == _sorted(upsert_state(rows, **how))


def test_states_stored_with_more_fields_still_merge(spark):
    rows = spark.createDataFrame([("a", 1, "x", 5), ("a", 2, "y", 6), ("b", 2, "z", 7)], "k STRING, batch INT, name STRING, v INT")
    stored_before = upsert_state(rows.where("batch = 1"), "k", ["batch"], ["name", "v"])
    new = upsert_state(rows.where("batch = 2"), "k", ["batch"], ["name", "v"], first_values=["name"])
    assert _sorted(merged_states(stored_before, new, "k")) == _sorted(upsert_state(rows, "k", ["batch"], ["name", "v"], first_values=["name"]))


def test_refused_rows_are_those_with_a_reason(spark):
    rows = spark.createDataFrame(
        [(1, 1, 5, "b", None, 1, 1), (1, 2, 5, "a", None, 1, 1), (2, 1, 5, "b", None, 1, 1), (1, 3, None, "c", None, 1, 1), (1, 4, 6, "c", None, None, 1)],
        "file_id BIGINT, line_no INT, id INT, name STRING, datetime STRING, department_id INT, job_id INT",
    )
    refused = refused_rows(rows)
    assert {(r.file_id, r.line_no, r.reason) for r in refused.collect()} == {(1, 1, "duplicate_id"), (1, 3, "null_id"), (1, 4, "null_department_id")}
    # Only rows of repeated ids are left to compare: the two of upload 1.
    files = {f for f in refused.inputFiles() if "repeated-rows" in f}
    assert spark.read.parquet(*files).count() == 2


def test_many_repeated_ids_do_not_shuffle_the_history(spark, monkeypatch):
    history = spark.createDataFrame(
        [(1, n, n // 2 if n < 4 else n, "Ann", None, 1, 1) for n in range(60)],
        "file_id BIGINT, line_no INT, id INT, name STRING, datetime STRING, department_id INT, job_id INT",
    )
    joined = []

    def watched(df, label):
        if label == "repeated-rows":
            joined.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(audits, "stored", watched)
    assert sorted(r.line_no for r in refused_rows(history).collect()) == [1, 3]
    # The bit table is looked up below the join with the repeated ids.
    assert joined[0].index("LeftSemi") < joined[0].index("_bits")
