"""Hiring reports over the current table and the two dimensions.

Every report first counts the current table by the ids it needs
(``department_id``, ``job_id``, quarter); that aggregation combines map-side,
so only one small row per id pair reaches the joins with the dimensions and
the final grouping by name.  Nothing is collected: the mean a report compares
against is an uncorrelated scalar subquery inside the same plan.

The quarterly and the above-mean report each have two semantics:

* ``as_coded``, the default, keeps the long-standing report rules: the 2021 range ends at
  midnight on 31 December, the above-mean report counts hires of every year
  against a mean over department ids whose raw hire text starts with ``2021``
  (orphan ids and malformed times included).
* ``as_documented`` covers all of 2021 on both sides and averages over every
  department, zeros included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.functions.hire_time import (
    hire_quarter,
    hire_text_bound,
    hire_year,
    in_hire_range,
    is_valid_hire_time,
    parse_hire_time,
)
from talentlake.functions.names import name_key
from talentlake.sources.tables import ensure_checkpoint_dir

AS_CODED = "as_coded"
AS_DOCUMENTED = "as_documented"
MEAN_TYPE = "decimal(24,4)"


def _check_semantics(semantics: str) -> None:
    if semantics not in (AS_CODED, AS_DOCUMENTED):
        raise ValueError(f"semantics must be {AS_CODED!r} or {AS_DOCUMENTED!r}, not {semantics!r}")


def year_range(year: int, semantics: str = AS_CODED) -> tuple[str, str]:
    """Inclusive hire-time text bounds of a report year.

    ``as_coded`` ends at ``year-12-31 00:00:00``, as a ``BETWEEN`` with a bare
    date does, so later hires on 31 December are left out.
    """
    _check_semantics(semantics)
    end_clock = "00:00:00" if semantics == AS_CODED else "23:59:59"
    return hire_text_bound(year, 1, 1), hire_text_bound(year, 12, 31, end_clock)


def _quarter_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    q = hire_quarter(F.col("datetime"))
    return rows.groupBy(*keys).agg(
        *[F.count_if(q == n).alias(f"Q{n}") for n in (1, 2, 3, 4)]
    )


def _dims(departments: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    deps = departments.where(F.col("id").isNotNull()).select(
        F.col("id").alias("department_id"), "department"
    )
    jbs = jobs.where(F.col("id").isNotNull()).select(F.col("id").alias("job_id"), "job")
    return deps, jbs


def _by_names(counts: DataFrame, departments: DataFrame, jobs: DataFrame, extra: list[str]) -> DataFrame:
    """Join id-level quarter counts to both dimensions and merge ids that share a name."""
    deps, jbs = _dims(departments, jobs)
    return merge_names(counts.join(deps, "department_id").join(jbs, "job_id"), extra)


def merge_names(counts: DataFrame, extra: list[str]) -> DataFrame:
    """Add up quarter counts of names that are equal up to case and accents, in report order."""
    dep_key, job_key = name_key(F.col("department")), name_key(F.col("job"))
    grouped = counts.groupBy(*extra, dep_key.alias("_dk"), job_key.alias("_jk")).agg(
        F.min("department").alias("Department"),
        F.min("job").alias("Job"),
        *[F.sum(f"Q{n}").alias(f"Q{n}") for n in (1, 2, 3, 4)],
    )
    return grouped.orderBy(*extra, "_dk", "_jk").select(
        *extra, "Department", "Job", *[F.col(f"Q{n}").cast("bigint").alias(f"Q{n}") for n in (1, 2, 3, 4)]
    )


def hires_by_quarter(
    current: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = 2021,
    semantics: str = AS_CODED,
) -> DataFrame:
    """Hires of ``year`` per department and job name, split by calendar quarter.

    Rows need a valid hire time in the year's range and a match in both
    dimensions.  Names group and sort ignoring case and accents; the label is
    the binary-smallest spelling.  Empty quarters are 0; groups without hires
    do not appear.  Ordered by department, then job.
    """
    return named_counts(hire_counts(current, year, semantics), departments, jobs)


def hire_counts(current: DataFrame, year: int = 2021, semantics: str = AS_CODED) -> DataFrame:
    """Hires of ``year`` by quarter for each ``department_id`` and ``job_id``, known to the dimensions or not."""
    low, high = year_range(year, semantics)
    return _quarter_counts(current.where(in_hire_range(F.col("datetime"), low, high)), ["department_id", "job_id"])


def moved_counts(counts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``hire_counts`` brought up to date for changed employees, without counting the others again.

    ``before`` and ``after`` are ``hire_counts`` of the changed employees alone:
    they leave their old groups and join their new ones.  Emptied groups go.
    """
    quarters = ["Q1", "Q2", "Q3", "Q4"]
    left = before.select("department_id", "job_id", *[(-F.col(q)).alias(q) for q in quarters])
    sums = counts.union(left).union(after).groupBy("department_id", "job_id").agg(*[F.sum(q).alias(q) for q in quarters])
    return sums.where(" OR ".join(f"{q} <> 0" for q in quarters))


def named_counts(counts: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarterly report that ``hire_counts`` give with these dimensions."""
    return _by_names(counts, departments, jobs, [])


def hires_by_quarter_all_years(current: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarterly report for every calendar year with a valid hire, whole years."""
    rows = current.where(is_valid_hire_time(F.col("datetime"))).withColumn(
        "year", hire_year(F.col("datetime"))
    )
    counts = _quarter_counts(rows, ["year", "department_id", "job_id"])
    return _by_names(counts, departments, jobs, ["year"])


def hires_by_quarter_by_ids(
    current: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """Quarterly hires of a whole year per (department_id, job_id), names as stored."""
    low, high = year_range(year, AS_DOCUMENTED)
    rows = current.where(in_hire_range(F.col("datetime"), low, high))
    counts = _quarter_counts(rows, ["department_id", "job_id"])
    deps, jbs = _dims(departments, jobs)
    return counts.join(deps, "department_id").join(jbs, "job_id").select(
        "department_id", "job_id", "department", "job", "Q1", "Q2", "Q3", "Q4"
    )


def _starts_with_year(year: int) -> Column:
    return F.col("datetime").startswith(str(year))


def mean_contributors(current: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Per ``department_id`` among current rows whose raw hire text starts with the year.

    ``hired`` counts them, ``malformed`` those whose hire time is invalid,
    ``known`` whether the departments table has the id.
    """
    counts = current.where(_starts_with_year(year)).groupBy("department_id").agg(
        F.count("id").alias("hired"),
        F.count_if(~is_valid_hire_time(F.col("datetime"))).alias("malformed"),
    )
    ids = departments.where(F.col("id").isNotNull()).select(
        F.col("id").alias("department_id"), F.lit(True).alias("known")
    )
    return counts.join(ids, "department_id", "left").select(
        "department_id", "hired", "malformed", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def _avg_mean(counts: DataFrame, column: str) -> DataFrame:
    return counts.agg(F.avg(F.col(column).cast("decimal(20,0)")).cast(MEAN_TYPE).alias("mean"))


def _documented_counts(current: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Per non-NULL department id: valid hires in the whole ``year`` (0 if none)."""
    low, high = year_range(year, AS_DOCUMENTED)
    hired = (
        current.where(in_hire_range(F.col("datetime"), low, high))
        .groupBy("department_id")
        .agg(F.count("id").alias("hired"))
    )
    deps = departments.where(F.col("id").isNotNull()).select("id", "department")
    return deps.join(hired, deps["id"] == hired["department_id"], "left").select(
        "id", "department", F.coalesce(F.col("hired"), F.lit(0)).cast("bigint").alias("hired")
    )


def _per_department(current: DataFrame, year: int) -> DataFrame:
    """Per ``department_id``: all current rows, and those whose raw hire text starts with ``year``.

    The coded mean and the coded counts both derive from this one aggregate,
    so the plan computes the current table once and Spark reuses the shuffle
    for the scalar subquery.
    """
    return current.groupBy("department_id").agg(
        F.count("id").alias("hired"),
        F.count_if(_starts_with_year(year)).alias("hired_in_year"),
    )


def _coded_mean_counts(per_department: DataFrame) -> DataFrame:
    return per_department.where(F.col("hired_in_year") > 0).select(F.col("hired_in_year").alias("hired"))


def mean_hires(current: DataFrame, departments: DataFrame, year: int = 2021, semantics: str = AS_CODED) -> DataFrame:
    """The mean the above-mean report compares with: one row, or none when undefined.

    ``as_coded`` averages, over the ``department_id`` values of current rows
    whose raw hire text starts with the year, the number of such rows.
    ``as_documented`` averages valid hires in the year over every department
    id, zeros included.  Rounded half up to 4 places.
    """
    _check_semantics(semantics)
    if semantics == AS_CODED:
        counts = _coded_mean_counts(_per_department(current, year))
    else:
        counts = _documented_counts(current, departments, year)
    return _avg_mean(counts, "hired").where(F.col("mean").isNotNull())


def hires_per_department(current: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per department id over all years, whatever the hire time; largest first."""
    counts = current.groupBy("department_id").agg(F.count("id").alias("hired"))
    deps = departments.where(F.col("id").isNotNull()).select("id", "department")
    return (
        deps.join(counts, deps["id"] == counts["department_id"])
        .select("id", "department", "hired")
        .orderBy(F.desc("hired"), "id")
    )


def hires_per_job(current: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per job id over all years, for jobs with at least one current employee."""
    counts = current.groupBy("job_id").agg(F.count("id").alias("hired"))
    jbs = jobs.where(F.col("id").isNotNull()).select("id", "job")
    return jbs.join(counts, jbs["id"] == counts["job_id"]).select("id", "job", "hired")


def departments_above_mean(
    current: DataFrame, departments: DataFrame, year: int = 2021, semantics: str = AS_CODED
) -> DataFrame:
    """Departments hiring strictly more than the year's mean; largest first, then by id.

    ``as_coded`` counts hires of every year; ``as_documented`` only valid ones
    of the year.  Without a mean there is no row.

    The mean and the compared counts come from one small per-department
    table.  It is checkpointed (one row per department, written to the
    session's checkpoint folder) so the current table behind it is computed
    once, rather than once for the scalar subquery and once for the counts.
    """
    _check_semantics(semantics)
    ensure_checkpoint_dir(current.sparkSession)
    deps = departments.where(F.col("id").isNotNull()).select("id", "department")
    if semantics == AS_CODED:
        per_department = _per_department(current, year).checkpoint(eager=True)
        mean = _avg_mean(_coded_mean_counts(per_department), "hired")
        counts = deps.join(per_department, deps["id"] == per_department["department_id"])
    else:
        counts = _documented_counts(current, departments, year).checkpoint(eager=True)
        mean = _avg_mean(counts, "hired")
    threshold = mean.select("mean").scalar()
    return (
        counts.where(F.col("hired") > threshold)
        .select("id", "department", "hired")
        .orderBy(F.desc("hired"), "id")
    )


def departments_above_mean_by_year(current: DataFrame, departments: DataFrame) -> DataFrame:
    """Per calendar year with a valid hire: departments hiring more than that year's mean.

    The mean is over every non-NULL department id, zeros included, which is
    the year's total over known departments divided by their number; so no
    year-by-department grid is built.
    """
    deps = departments.where(F.col("id").isNotNull()).select(F.col("id").alias("department_id"), "department")
    n_departments = deps.agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("n")).select("n").scalar()
    valid = current.where(is_valid_hire_time(F.col("datetime"))).withColumn(
        "year", hire_year(F.col("datetime"))
    )
    counts = valid.groupBy("year", "department_id").agg(F.count("id").alias("hired"))
    known = counts.join(deps, "department_id")
    totals = known.groupBy("year").agg(F.sum("hired").cast("decimal(20,0)").alias("_total"))
    means = totals.select(
        "year", F.round(F.col("_total") / n_departments, 4).cast(MEAN_TYPE).alias("mean")
    )
    return (
        known.join(means, "year")
        .where(F.col("hired") > F.col("mean"))
        .select("year", F.col("department_id").alias("id"), "department", "hired", "mean")
    )


def quarter_report_diff(coded: DataFrame, documented: DataFrame) -> DataFrame:
    """(Department, Job) groups whose Q4 differs between two quarterly reports or that only one has; 0 if absent."""
    a = coded.select("Department", "Job", F.col("Q4").alias("coded_Q4"))
    b = documented.select(
        F.col("Department").alias("_d"), F.col("Job").alias("_j"), F.col("Q4").alias("documented_Q4")
    )
    cond = a["Department"].eqNullSafe(b["_d"]) & a["Job"].eqNullSafe(b["_j"])
    joined = a.join(b, cond, "full_outer")
    coded_q4, documented_q4 = F.col("coded_Q4"), F.col("documented_Q4")
    return joined.where(~coded_q4.eqNullSafe(documented_q4)).select(
        F.when(F.col("coded_Q4").isNotNull(), F.col("Department")).otherwise(F.col("_d")).alias("Department"),
        F.when(F.col("coded_Q4").isNotNull(), F.col("Job")).otherwise(F.col("_j")).alias("Job"),
        F.coalesce(F.col("coded_Q4"), F.lit(0)).cast("bigint").alias("coded_Q4"),
        F.coalesce(F.col("documented_Q4"), F.lit(0)).cast("bigint").alias("documented_Q4"),
    )


def report_semantics_diff(current: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Department ids listed above the mean under exactly one semantics, with both counts."""
    coded = departments_above_mean(current, departments, year, AS_CODED).select(
        "id", F.lit(True).alias("_c")
    )
    documented = departments_above_mean(current, departments, year, AS_DOCUMENTED).select(
        "id", F.lit(True).alias("_d")
    )
    either = coded.join(documented, "id", "full_outer").where(
        F.col("_c").isNull() | F.col("_d").isNull()
    )
    all_years = current.groupBy("department_id").agg(F.count("id").alias("coded_hired"))
    in_year = _documented_counts(current, departments, year).select(
        F.col("id").alias("department_id"), F.col("hired").alias("documented_hired")
    )
    return (
        either.join(all_years, either["id"] == all_years["department_id"], "left")
        .drop("department_id")
        .join(in_year, either["id"] == in_year["department_id"], "left")
        .select(
            "id",
            F.col("_c").isNotNull().alias("in_coded"),
            F.coalesce(F.col("coded_hired"), F.lit(0)).cast("bigint").alias("coded_hired"),
            F.coalesce(F.col("documented_hired"), F.lit(0)).cast("bigint").alias("documented_hired"),
        )
    )


def hires_by_month(current: DataFrame, departments: DataFrame) -> DataFrame:
    """Valid hires per calendar month and department, every year, for known departments.

    ``month`` is the first day of the month of the hire time as written.
    """
    valid = current.where(is_valid_hire_time(F.col("datetime")))
    counts = valid.groupBy(
        F.to_date(F.substring("datetime", 1, 7), "yyyy-MM").alias("month"), "department_id"
    ).agg(F.count("id").alias("hired"))
    deps = departments.where(F.col("id").isNotNull()).select(F.col("id").alias("department_id"), "department")
    return counts.join(deps, "department_id").select("month", "department_id", "department", "hired")


def employee_directory(current: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every current employee with department name, job name and hire time; unknown ones are NULL."""
    names = [
        table.where(F.col("id").isNotNull()).select(F.col("id").alias(key), name)
        for table, key, name in ((departments, "department_id", "department"), (jobs, "job_id", "job"))
    ]
    return (
        current.join(names[0], "department_id", "left").join(names[1], "job_id", "left")
        .select(
            "id", "name", "department_id", "department", "job_id", "job",
            parse_hire_time(F.col("datetime")).alias("hired_at"), "load_timestamp",
        )
    )
