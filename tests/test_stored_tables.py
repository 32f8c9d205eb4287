"""How tables are stored, and what is not shuffled thanks to them.  All rows are made up."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from talentlake.plans.workforce import duplicate_employees
from talentlake.sources.tables import append_table, stored, write_version


def test_lasting_tables_are_compressed_with_zstandard(spark, tmp_path):
    rows = spark.range(100)
    append_table(rows, f"{tmp_path}/appended")
    write_version(rows, f"{tmp_path}/versions")
    files = list(Path(tmp_path).rglob("*.parquet"))
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_work_tables_are_compressed_with_zstandard(spark):
    files = [urlparse(f).path for f in stored(spark.range(100), "numbers").inputFiles()]
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_few_shared_names_do_not_shuffle_all_employees(spark):
    rows = [
        (1, "Ana  Roe", "2021-03-01T08:00:00Z"), (2, "ÁNA ROE", "2021-03-01T19:00:00Z"), (3, "Ana Roe", "2021-03-02T08:00:00Z"),
        (4, "Bo", "2021-03-01T08:00:00Z"), (5, " ", "2021-03-01T08:00:00Z"), (6, " ", "2021-03-01T08:00:00Z"), (7, "Bo", "2021-03-01"),
    ]
    current = spark.createDataFrame([(*r, 1, 2) for r in rows], "id int, name string, datetime string, department_id int, job_id int")
    found = duplicate_employees(current)
    assert sorted((r.id, r.person_id, r.ids) for r in found.collect()) == [(1, 1, 2), (2, 1, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
