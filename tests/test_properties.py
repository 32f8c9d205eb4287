"""Properties that hold on any landing data: run on the smallest generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from talentlake import catalog

def _total(df):
    return df.agg(F.sum(F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4"))).first()[0] or 0


def test_quarters_add_up_to_the_hires_they_group(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    merged = catalog.hires_by_quarter_documented(spark, root)
    by_ids = catalog.hires_by_quarter_by_ids(spark, root)
    assert _total(merged) == _total(by_ids)
    for row in merged.collect():
        assert row.Q1 + row.Q2 + row.Q3 + row.Q4 >= 1
    assert _total(catalog.hires_by_quarter(spark, root)) <= _total(merged)


def test_history_holds_every_parsed_employee_line(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    history = catalog.load_history(spark, root)
    parsed = catalog.parse_upload_lines(spark, root).where(F.col("target") == "hired_employees")
    assert history.count() == parsed.count()
    summary = catalog.batch_quality_summary(spark, root).collect()
    for row in summary:
        rejected = row.null_id + row.null_department_id + row.null_job_id + row.duplicate_id
        assert row.parsed == rejected + row.kept
        assert row.lines >= row.parsed
    assert sum(r.parsed for r in summary) == history.count()


def test_current_holds_one_row_per_cleaned_id(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    current = catalog.load_current(spark, root)
    clean = catalog.clean_batch(spark, root)
    assert current.count() == current.select("id").distinct().count()
    assert current.count() == clean.select("id").distinct().count()
    provenance = catalog.current_row_provenance(spark, root)
    assert provenance.agg(F.sum("versions")).first()[0] == clean.count()
