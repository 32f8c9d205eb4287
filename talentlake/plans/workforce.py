"""What all uploads together tell about employees: their best known values, people stored twice, headcounts by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.hire_time import is_valid_hire_time, parse_hire_time
from talentlake.functions.names import name_key
from talentlake.plans.loading import Hiring
from talentlake.sources.tables import stored


def _last(value: Column, usable: Column) -> Column:
    """The last usable value in load order, with the upload that gave it."""
    return F.max(F.when(usable, F.struct("load_timestamp", "file_id", value.alias("value"))))


def best_known_employees(h: Hiring) -> DataFrame:
    """One row per current employee with the newest usable value of each kind from any upload.

    The current table loses names to blanks and never updates hire times.  Here
    each value is taken on its own from the last upload with a usable one: a name
    that is not NULL, a valid hire time, a department and a job that exist.
    Without a usable department or job the current one stays.  ``name_file_id``
    and ``hired_at_file_id`` tell which uploads gave name and hire time.

    All values of an employee come from one aggregation, combined before the
    shuffle.
    """
    known = {
        key: table.where(F.col("id").isNotNull()).select(F.col("id").alias(key), F.lit(True).alias(f"known_{key}"))
        for key, table in (("department_id", h.departments), ("job_id", h.jobs))
    }
    rows = h.clean.join(known["department_id"], "department_id", "left").join(known["job_id"], "job_id", "left")
    hired_at = parse_hire_time(F.col("datetime"))
    always = F.lit(True)
    found = rows.groupBy("id").agg(
        _last(F.col("name"), F.col("name").isNotNull()).alias("name"),
        _last(hired_at, hired_at.isNotNull()).alias("hired"),
        *(_last(F.col(key), F.col(f"known_{key}")).alias(f"best_{key}") for key in known),
        *(_last(F.col(key), always).alias(f"last_{key}") for key in known),
    )
    return found.select(
        "id",
        F.col("name.value").alias("name"), F.col("name.file_id").alias("name_file_id"),
        F.col("hired.value").alias("hired_at"), F.col("hired.file_id").alias("hired_at_file_id"),
        *(F.coalesce(f"best_{key}.value", f"last_{key}.value").alias(key) for key in known),
    )


def headcount_by_month(h: Hiring) -> DataFrame:
    """Employees of each department at the start and end of every month, and who came and went, by load time.

    An employee is ``added`` where an upload first stores them and moves whenever a
    later one stores another department.  Every department has a row for each
    month from its first employee to the last month with an upload.  Changes are
    summed by department and month before running totals turn them into counts.
    """
    in_order = Window.partitionBy("id").orderBy("load_timestamp", "file_id")
    states = h.clean.select(
        F.trunc(F.col("load_timestamp").cast("date"), "month").alias("month"), "department_id", F.lag("department_id").over(in_order).alias("before")
    )
    new, moved = F.col("before").isNull(), F.col("before") != F.col("department_id")

    def change(department: str, kind: str) -> Column:
        return F.struct(F.col(department).alias("department_id"), *(F.lit(int(k == kind)).alias(k) for k in ("added", "moved_in", "moved_out")))

    changes = F.when(new, F.array(change("department_id", "added"))).when(moved, F.array(change("department_id", "moved_in"), change("before", "moved_out")))
    # Months without a change still count towards the last month.
    last = states.agg(F.max("month")).scalar()
    sums = states.select("month", F.inline(changes)).groupBy("month", "department_id").agg(*(F.sum(k).alias(k) for k in ("added", "moved_in", "moved_out")))
    months = sums.groupBy("department_id").agg(F.min("month").alias("first")).select(
        "department_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    so_far = Window.partitionBy("department_id").orderBy("month")
    net = F.col("added") + F.col("moved_in") - F.col("moved_out")
    return (
        months.join(sums, ["department_id", "month"], "left").fillna(0)
        .withColumn("closing", F.sum(net).over(so_far)).withColumn("opening", F.col("closing") - net)
        .select("month", "department_id", "opening", "added", "moved_in", "moved_out", "closing")
    )


def duplicate_employees(current: DataFrame) -> DataFrame:
    """Employees of ``current`` who share name and hire day with another: probably one person under several ids.

    Names are compared without regard to case, accents and the amount of white
    space.  Rows without a name or a valid hire time match nobody.  ``person_id``
    is the smallest of the group's ids, ``ids`` their number.  Groups are sized
    first and joined back, so a common name does not gather its rows in a window.
    They are stored, so Spark knows their number; as long as they are few, the
    employees are not shuffled to find theirs.  Days stand before names in all
    keys: comparing names is dear, and so only those of one day are compared.
    """
    tidy = F.trim(F.regexp_replace("name", r"\s+", " "))
    people = current.where(is_valid_hire_time(F.col("datetime")) & (tidy != "")).select(
        "id", "name", F.to_date(F.substring("datetime", 1, 10)).alias("hire_day"), "department_id", "job_id"
    )
    # Read twice below; hire times are dear to check.
    people = stored(people, "people").withColumn("_key", name_key(tidy))
    groups = people.groupBy("hire_day", "_key").agg(F.min("id").alias("person_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return people.join(stored(groups, "shared-names"), ["hire_day", "_key"]).select("id", "person_id", "ids", "name", "hire_day", "department_id", "job_id")
