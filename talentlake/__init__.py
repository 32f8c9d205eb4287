"""talentlake: hiring-data loading and reporting on Spark DataFrames.

Uploaded CSV files (department and job lists, employee hire batches) land as
text lines in a landing area.  The library validates and parses them against
fixed schemas, refreshes the dimension tables, keeps an append-only history of
every employee load, cleans and upserts each load into a current-state table,
and reports hires per department and job by quarter and the departments that
hire above the mean.  Every step is a DataFrame plan that Spark optimises and
runs; nothing is collected to the driver.
"""

__version__ = "0.1.0"
