"""Runnable jobs over a landing area.

Each function takes a SparkSession and the folder that holds the landing
tables (``upload_files``, ``upload_lines`` and ``load_log`` as Parquet) and
returns a DataFrame.  Jobs that write tables (refreshes, history, current
state, quarantine) write them into a fresh warehouse folder inside the
session's ``spark.checkpoint.dir`` and return the table read back, so the
result is what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.ordering import ordinal
from talentlake.plans import audits, report_history, reports, workforce
from talentlake.plans.loading import Hiring, clean_batches, employee_state, keyed_rows
from talentlake.plans.warehouse import Warehouse, employee_uploads
from talentlake.plans.warehouse import process_employee_uploads as load_all_employee_uploads
from talentlake.plans.warehouse import recover_refused_uploads as recover_refused
from talentlake.schemas import EMPLOYEE_TARGET
from talentlake.sources.landing import LOAD_ORDER, LandingTables, routes
from talentlake.sources.tables import new_work_dir

DEFAULT_AS_OF = "2024-07-01 00:00:00"


def hiring(spark: SparkSession, root: str) -> Hiring:
    return Hiring(LandingTables.read(spark, root))


def warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def first_employee_upload(h: Hiring) -> DataFrame:
    """``file_id`` of the first accepted employee upload in load order."""
    return h.routed.where(F.col("target") == EMPLOYEE_TARGET).orderBy(*LOAD_ORDER).limit(1).select("file_id")


# ---------------------------------------------------------------- routing and parsing


def route_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every upload with its target table or first refusal reason, and its rank in load order."""
    files = LandingTables.read(spark, root, with_log=False).files
    ranked = ordinal(routes(files), [F.col(c) for c in LOAD_ORDER], "load_order")
    return ranked.select("file_id", "file_name", "target", "reason", F.col("load_order").cast("bigint"))


def parse_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty line of every accepted upload, bound by position to its schema."""
    return hiring(spark, root).parsed.select(
        "file_id", "line_no", "target", "id", "name_text", "datetime", "department_id", "job_id"
    )


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines with a wrong field count or a non-empty field that is no integer."""
    return audits.malformed_lines(hiring(spark, root))


# ---------------------------------------------------------------- loads


def load_departments(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the departments table from its last accepted upload; return it as stored."""
    return warehouse(spark, "departments").refresh_dimension(hiring(spark, root), "departments")


def load_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the jobs table from its last accepted upload; return it as stored."""
    return warehouse(spark, "jobs").refresh_dimension(hiring(spark, root), "jobs")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Append every parsed employee row of every accepted upload to history; return it."""
    wh = warehouse(spark, "history")
    h = hiring(spark, root)
    wh.append_history(h.history, employee_uploads(h))
    return wh.history()


def clean_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each employee upload cleaned alone: keyed rows, one per employee id."""
    return clean_batches(hiring(spark, root).history)


def load_current(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every cleaned employee upload in load order into a new current table."""
    wh = warehouse(spark, "current")
    return wh.upsert_current(hiring(spark, root).history)


def process_employee_uploads(spark: SparkSession, root: str) -> DataFrame:
    """History first, then the upsert, for every accepted employee upload; the final current table."""
    return load_all_employee_uploads(hiring(spark, root), warehouse(spark, "load"))


def withdraw_uploads(spark: SparkSession, root: str, file_ids: Sequence[int] | None = None) -> DataFrame:
    """Load every employee upload, then undo some; the current table as if they had never been loaded.

    ``file_ids`` are the uploads to withdraw, by default the first in load order.
    """
    h, wh = hiring(spark, root), warehouse(spark, "withdraw")
    load_all_employee_uploads(h, wh)
    if file_ids is None:
        uploads = first_employee_upload(h)
    else:
        uploads = spark.createDataFrame([(i,) for i in file_ids], "file_id BIGINT")
    return wh.withdraw(uploads)


def erase_employees(spark: SparkSession, root: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Load every employee upload, then erase people from all stored tables; the rows removed for each.

    ``ids`` are the employees to erase, by default all in the cleaned first upload in load order.
    """
    h, wh = hiring(spark, root), warehouse(spark, "erase")
    load_all_employee_uploads(h, wh)
    if ids is None:
        return wh.erase(keyed_rows(wh.history(first_employee_upload(h))))
    return wh.erase(spark.createDataFrame([(i,) for i in ids], "id INT"))


def recover_refused_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Load every employee upload, then those refused only for their file name; the final current table."""
    h, wh = hiring(spark, root), warehouse(spark, "recover")
    load_all_employee_uploads(h, wh)
    return recover_refused(h, wh)


def best_known_employees(spark: SparkSession, root: str) -> DataFrame:
    """Every current employee with the newest usable name, hire time, department and job of any upload."""
    return workforce.best_known_employees(hiring(spark, root))


def duplicate_employees(spark: SparkSession, root: str) -> DataFrame:
    """People probably stored under several employee ids, with the same name and hire day."""
    return workforce.duplicate_employees(hiring(spark, root).current)


def headcount_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each department's employees at the start and end of every month, and who came and went."""
    return workforce.headcount_by_month(hiring(spark, root))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write every history row the current table does not take to a quarantine table; return it."""
    wh = warehouse(spark, "quarantine")
    h = hiring(spark, root)
    wh.append_history(h.history, employee_uploads(h), list_rejected=True)
    return wh.rejected()


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """History rows a keyed, length-limited table would refuse, one row per broken rule."""
    return audits.history_constraint_violations(hiring(spark, root).history)


def dimension_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the current dimension uploads with a NULL or repeated id or a too-long name."""
    return audits.dimension_constraint_violations(hiring(spark, root))


def batch_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per employee upload: lines, parsed, rejects per reason, kept, bad hire times."""
    return audits.batch_quality_summary(hiring(spark, root))


def history_by_load_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows and uploads per load date, read from the history table partitioned by that date."""
    wh = warehouse(spark, "history")
    h = hiring(spark, root)
    wh.append_history(h.history, employee_uploads(h))
    return audits.history_by_load_date(wh.history())


# ---------------------------------------------------------------- reports


def hires_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """2021 hires per department and job name by quarter, range ending at midnight on 31 December."""
    h = hiring(spark, root)
    return reports.hires_by_quarter(h.current, h.departments, h.jobs, 2021, reports.AS_CODED)


def hires_by_quarter_documented(spark: SparkSession, root: str) -> DataFrame:
    """2021 hires per department and job name by quarter over the whole year."""
    h = hiring(spark, root)
    return reports.hires_by_quarter(h.current, h.departments, h.jobs, 2021, reports.AS_DOCUMENTED)


def hires_by_quarter_all_years(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly report for every year with a valid hire time."""
    h = hiring(spark, root)
    return reports.hires_by_quarter_all_years(h.current, h.departments, h.jobs)


def hires_by_quarter_by_ids(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly 2021 hires per department id and job id, names as stored."""
    h = hiring(spark, root)
    return reports.hires_by_quarter_by_ids(h.current, h.departments, h.jobs)


def hires_by_quarter_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The coded quarterly report as it read after the loads up to ``as_of``."""
    h = hiring(spark, root)
    return reports.hires_by_quarter(
        audits.current_as_of(h, as_of),
        audits.dimensions_as_of(h, "departments", as_of),
        audits.dimensions_as_of(h, "jobs", as_of),
    )


def hires_by_quarter_by_load_date(spark: SparkSession, root: str) -> DataFrame:
    """The coded quarterly report as it read at the end of every day with a load."""
    return report_history.hires_by_quarter_by_load_date(hiring(spark, root))


def mean_hires_2021(spark: SparkSession, root: str) -> DataFrame:
    """The mean the coded above-mean report compares with."""
    h = hiring(spark, root)
    return reports.mean_hires(h.current, h.departments, 2021, reports.AS_CODED)


def mean_hires_2021_documented(spark: SparkSession, root: str) -> DataFrame:
    """Mean 2021 hires over every department, zeros included."""
    h = hiring(spark, root)
    return reports.mean_hires(h.current, h.departments, 2021, reports.AS_DOCUMENTED)


def departments_above_mean(spark: SparkSession, root: str) -> DataFrame:
    """Departments whose all-years hires exceed the coded 2021 mean."""
    h = hiring(spark, root)
    return reports.departments_above_mean(h.current, h.departments, 2021, reports.AS_CODED)


def departments_above_mean_documented(spark: SparkSession, root: str) -> DataFrame:
    """Departments whose 2021 hires exceed the 2021 mean over all departments."""
    h = hiring(spark, root)
    return reports.departments_above_mean(h.current, h.departments, 2021, reports.AS_DOCUMENTED)


def departments_above_mean_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per hire year, departments above that year's mean over all departments."""
    h = hiring(spark, root)
    return reports.departments_above_mean_by_year(h.current, h.departments)


def mean_contributors(spark: SparkSession, root: str) -> DataFrame:
    """The per-department counts behind the coded mean."""
    h = hiring(spark, root)
    return reports.mean_contributors(h.current, h.departments)


def hires_per_department(spark: SparkSession, root: str) -> DataFrame:
    """Hires per department over all years."""
    h = hiring(spark, root)
    return reports.hires_per_department(h.current, h.departments)


def hires_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Hires per job over all years."""
    h = hiring(spark, root)
    return reports.hires_per_job(h.current, h.jobs)


def quarter_report_diff(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose Q4 differs between the coded and the whole-year 2021 report."""
    h = hiring(spark, root)
    current = h.current_once()
    coded = reports.hires_by_quarter(current, h.departments, h.jobs, 2021, reports.AS_CODED)
    documented = reports.hires_by_quarter(current, h.departments, h.jobs, 2021, reports.AS_DOCUMENTED)
    return reports.quarter_report_diff(coded, documented)


def report_semantics_diff(spark: SparkSession, root: str) -> DataFrame:
    """Departments above the mean under exactly one of the two semantics."""
    h = hiring(spark, root)
    return reports.report_semantics_diff(h.current_once(), h.departments)


# ---------------------------------------------------------------- current-table audits


def unparseable_hire_times(spark: SparkSession, root: str) -> DataFrame:
    """Current ids whose hire time is missing or invalid."""
    return audits.unparseable_hire_times(hiring(spark, root).current)


def orphan_hires(spark: SparkSession, root: str) -> DataFrame:
    """Current ids whose department or job is unknown."""
    h = hiring(spark, root)
    return audits.orphan_hires(h.current, h.departments, h.jobs)


def parsed_hire_times(spark: SparkSession, root: str) -> DataFrame:
    """Each current id's hire time parsed strictly, with year and quarter."""
    return audits.parsed_hire_times(hiring(spark, root).current)


def current_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current table after only the uploads loaded up to ``as_of``."""
    return audits.current_as_of(hiring(spark, root), as_of)


def upsert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update or touch, per upload and id."""
    return audits.upsert_changes(hiring(spark, root).clean)


def employee_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each stored name, department and job of every employee, from when until when."""
    return audits.employee_versions(hiring(spark, root).clean)


def department_moves(spark: SparkSession, root: str) -> DataFrame:
    """Department changes between consecutive uploads of an id."""
    return audits.department_moves(hiring(spark, root).clean)


def current_row_provenance(spark: SparkSession, root: str) -> DataFrame:
    """First and last upload of each id and how many uploads held it."""
    return audits.current_row_provenance(hiring(spark, root).clean)


def stale_hire_times(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose stored hire time differs from the one their last upload sent."""
    return audits.stale_hire_times(employee_state(keyed_rows(hiring(spark, root).history)))


def names_lost_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose name an incoming NULL overwrote."""
    return audits.names_lost_to_null(hiring(spark, root).clean)


def duplicate_lines_within_upload(spark: SparkSession, root: str) -> DataFrame:
    """Lines that an employee upload holds more than once."""
    return audits.duplicate_lines_within_upload(hiring(spark, root))


def reloaded_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Employee uploads that repeat an earlier upload line for line."""
    return audits.reloaded_uploads(hiring(spark, root))


# ---------------------------------------------------------------- dimensions


def dimension_refresh_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids added, removed or renamed by each dimension refresh."""
    return audits.dimension_refresh_diff(hiring(spark, root))


def department_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Department ids whose names the reports merge."""
    return audits.name_collisions(hiring(spark, root).departments, "department")


def job_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Job ids whose names the reports merge."""
    return audits.name_collisions(hiring(spark, root).jobs, "job")


# ---------------------------------------------------------------- operations


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    """All current employees with readable department, job and hire time."""
    h = hiring(spark, root)
    return reports.employee_directory(h.current, h.departments, h.jobs)


def hires_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Valid hires per calendar month and known department, every year."""
    h = hiring(spark, root)
    return reports.hires_by_month(h.current, h.departments)


def upload_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from arrival to load and line count of every accepted upload."""
    return audits.upload_latency(hiring(spark, root))
