"""How the quarterly hires report moved from load to load.

The report is not computed anew for every date.  An employee counts for one
department, job and quarter from one load to the next that holds them, so each
change adds one there and takes one away later.  These changes are summed per
department, job and date before running totals turn them into counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.hire_time import hire_quarter, in_hire_range
from talentlake.operators.dedup import dedup_by_key
from talentlake.plans.loading import Hiring
from talentlake.plans.reports import merge_names, year_range
from talentlake.schemas import DIMENSION_TARGETS

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def load_calendar(routed: DataFrame) -> DataFrame:
    """Per date with an accepted upload, the last refresh of each dimension by then.

    The window runs over one row per calendar date.
    """
    refresh = F.struct("load_ts", "file_id")
    by_date = routed.groupBy(F.to_date("load_ts").alias("load_date")).agg(
        *[F.max(F.when(F.col("target") == t, refresh)).alias(t) for t in DIMENSION_TARGETS]
    )
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_date.select("load_date", *[F.max(t).over(so_far)["file_id"].alias(t) for t in DIMENSION_TARGETS])


def quarter_count_changes(clean: DataFrame, year: int) -> DataFrame:
    """By how much the hires of each department, job and quarter change on each load date."""
    days = clean.groupBy("id", F.to_date("load_timestamp").alias("load_date")).agg(
        F.min(F.struct("load_timestamp", "file_id", "datetime")).alias("first"),
        F.max(F.struct("load_timestamp", "file_id", "department_id", "job_id")).alias("last"),
    )
    in_order = Window.partitionBy("id").orderBy("load_date")
    states = days.select(
        "load_date",
        F.lead("load_date").over(in_order).alias("next_date"),
        F.first("first").over(in_order)["datetime"].alias("datetime"),
        "last.department_id",
        "last.job_id",
    ).where(in_hire_range(F.col("datetime"), *year_range(year)))
    steps = F.array(
        F.struct("load_date", F.lit(1).alias("step")), F.struct(F.col("next_date").alias("load_date"), F.lit(-1).alias("step"))
    )
    quarter = hire_quarter(F.col("datetime"))
    return (
        states.select("department_id", "job_id", quarter.alias("quarter"), F.inline(steps))
        .where(F.col("load_date").isNotNull())
        .groupBy("department_id", "job_id", "load_date")
        .agg(*[F.sum(F.when(F.col("quarter") == n, F.col("step")).otherwise(0)).alias(q) for n, q in enumerate(QUARTERS, 1)])
    )


def hires_by_quarter_by_load_date(h: Hiring, year: int = 2021) -> DataFrame:
    """The coded quarterly report as it stood at the end of every load date.

    Every date carries the whole report, with the departments and jobs of their
    last refresh by then.  Ordered by load date, department, job.
    """
    calendar = load_calendar(h.routed)
    pair = Window.partitionBy("department_id", "job_id").orderBy("load_date")
    totals = quarter_count_changes(h.clean, year).select(
        "department_id",
        "job_id",
        "load_date",
        F.lead("load_date").over(pair).alias("next_date"),
        *[F.sum(q).over(pair).alias(q) for q in QUARTERS],
    )
    last_date = h.routed.agg(F.to_date(F.max("load_ts"))).scalar()
    until = F.coalesce(F.date_sub("next_date", 1), last_date)
    daily = (
        totals.where(sum(F.col(q) for q in QUARTERS) > 0)
        .select("department_id", "job_id", *QUARTERS, F.explode(F.sequence("load_date", until)).alias("load_date"))
        .join(calendar, "load_date")
    )
    for target, key, name in (("departments", "department_id", "department"), ("jobs", "job_id", "job")):
        rows = h.dimension_history.where((F.col("target") == target) & F.col("id").isNotNull())
        names = dedup_by_key(rows.select(F.col("file_id").alias(target), F.col("id").alias(key), F.col("name_text").alias(name)), [target, key])
        daily = daily.join(names, [target, key])
    return merge_names(daily, ["load_date"])
