"""Fixed schemas of the hiring tables.

Every file is bound to one of these schemas by position; nothing is ever
inferred.  Dimension files carry ``id,name``; employee files carry five
fields, and the loader adds ``load_timestamp`` to make the stored row.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

JOBS = StructType(
    [
        StructField("id", IntegerType(), True),
        StructField("job", StringType(), True),
    ]
)

DEPARTMENTS = StructType(
    [
        StructField("id", IntegerType(), True),
        StructField("department", StringType(), True),
    ]
)

EMPLOYEE_FILE = StructType(
    [
        StructField("id", IntegerType(), True),
        StructField("name", StringType(), True),
        StructField("datetime", StringType(), True),
        StructField("department_id", IntegerType(), True),
        StructField("job_id", IntegerType(), True),
    ]
)

EMPLOYEES = StructType(
    EMPLOYEE_FILE.fields + [StructField("load_timestamp", TimestampType(), True)]
)

# File name of an accepted upload -> table it loads into.
TARGET_SCHEMAS = {
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "hired_employees": EMPLOYEE_FILE,
}

# The only upload names that load; anything else is refused (case-sensitive).
ALLOWED_FILES = ("departments.csv", "jobs.csv", "hired_employees.csv")

DIMENSION_TARGETS = ("departments", "jobs")
EMPLOYEE_TARGET = "hired_employees"

# Column limits the stored tables declare: names VARCHAR(255), hire text VARCHAR(50).
NAME_MAX_CHARS = 255
DATETIME_MAX_CHARS = 50
EMPLOYEE_LENGTHS = {"name": NAME_MAX_CHARS, "datetime": DATETIME_MAX_CHARS}

# Employee columns the upsert overwrites on an existing id; ``datetime`` is not among them.
UPSERT_UPDATE_COLUMNS = ("name", "department_id", "job_id", "load_timestamp")
