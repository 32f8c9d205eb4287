"""Loading folders of CSV files into one warehouse.  All names and ids are made up for the tests."""

from __future__ import annotations

import os

from talentlake.plans.warehouse import Warehouse, load_csv_files
from talentlake.sources.csv_files import land_csv_files


def _write(path, text: str, modified: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (modified, modified))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_second_run_builds_on_the_first(spark, tmp_path):
    inbox = tmp_path / "inbox"
    wh = Warehouse(spark, str(tmp_path / "tables"))
    _write(inbox / "a" / "departments.csv", "1,Ops\n2,Sales\n", 1_700_000_000)
    _write(inbox / "a" / "jobs.csv", '10,"Clerk, senior"\r\n', 1_700_000_000)
    long_name = "é" * 256
    first = f"1,Ann,2021-01-01T00:00:00Z,1,10\n\n2,{long_name},2021-02-01T00:00:00Z,1,10\n2,{'é' * 255},,2,10\n,Nobody,,1,10"
    _write(inbox / "a" / "hired_employees.csv", first, 1_700_000_100)
    _write(inbox / "a" / "notes.txt", "9,Not loaded,,1,10\n", 1_700_000_100)
    load_csv_files(wh, str(inbox))
    assert _rows(wh.current(), "id", "name", "department_id") == [(1, "Ann", 1), (2, "é" * 255, 2)]
    assert _rows(wh.set_aside(), "line_no", "id", "rule") == [(3, 2, "name_too_long")]
    assert _rows(wh.history(), "line_no", "id") == [(1, 1), (4, 2), (5, None)]

    # A later file under the same name, in the same folder, beside the old ones.
    _write(inbox / "b" / "hired_employees.csv", "1,Ann B,2022-01-01T00:00:00Z,2,10\n3,Cy,,1,10\n", 1_700_000_200)
    current = load_csv_files(wh, str(inbox))
    assert _rows(current, "id", "name", "datetime", "department_id") == [
        (1, "Ann B", "2021-01-01T00:00:00Z", 2),
        (2, "é" * 255, None, 2),
        (3, "Cy", None, 1),
    ]
    assert wh.history().count() == 5
    assert _rows(wh.read("departments"), "*") == [(1, "Ops"), (2, "Sales")]
    assert _rows(wh.read("jobs"), "*") == [(10, "Clerk, senior")]
    # Nothing new has arrived.
    assert _rows(load_csv_files(wh, str(inbox)), "*") == _rows(current, "*")
    assert wh.history().count() == 5


def test_lines_of_files_are_numbered_without_a_shuffle(spark, tmp_path):
    _write(tmp_path / "in" / "hired_employees.csv", "1,Ann,,1,10\n\n2,Bo,,1,10\n", 1_700_000_000)
    lines = land_csv_files(spark, str(tmp_path / "in")).lines
    assert _rows(lines, "line_no", "line") == [(1, "1,Ann,,1,10"), (2, ""), (3, "2,Bo,,1,10")]
    assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
