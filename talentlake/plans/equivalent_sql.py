"""The jobs restated as plain SQL, for checking them with an independent engine.

Each constant is one DuckDB query over the landing tables registered as
views (``upload_files``, ``upload_lines``, ``load_log``).  They share one
chain of common table expressions that restates routing, parsing, history,
per-upload cleaning, the ordered upsert and the dimension refreshes the
straightforward way (window functions over whole partitions), which is
fine for checking on small tables and independent of the Spark plans.
"""

from __future__ import annotations

# Accepted upload names and the hire-time layout: exactly yyyy-MM-ddTHH:mm:ssZ.
_ROUTED_NAMES = "('departments.csv', 'jobs.csv', 'hired_employees.csv')"
_HIRE_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def _valid(col: str) -> str:
    return (
        f"(coalesce(regexp_full_match({col}, '{_HIRE_TIME_PATTERN}'), false) "
        f"AND try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)"
    )


def _unquote(field: str) -> str:
    inner = (
        f"CASE WHEN length({field}) >= 2 AND starts_with({field}, '\"') AND ends_with({field}, '\"') "
        f"THEN replace(substring({field}, 2, length({field}) - 2), '\"\"', '\"') ELSE {field} END"
    )
    return f"nullif({inner}, '')"


def _int(field: str) -> str:
    value = _unquote(field)
    return f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN try_cast({value} AS INTEGER) END"


def _quarter(col: str) -> str:
    return f"(CAST(substring({col}, 6, 2) AS INTEGER) - 1) // 3 + 1"


def _name_key(col: str) -> str:
    return f"lower(strip_accents({col}))"


LANDING_CTES = f"""
routed AS (
    SELECT file_id, file_name, load_ts, split_part(file_name, '.', 1) AS target
    FROM upload_files WHERE file_name IN {_ROUTED_NAMES}
),
texts AS (
    SELECT l.file_id, l.line_no, r.target, r.load_ts,
           CASE WHEN ends_with(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS t
    FROM upload_lines l JOIN routed r USING (file_id)
),
split_lines AS (
    SELECT file_id, line_no, target, load_ts,
           CASE WHEN contains(t, '"')
                THEN regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1)
                ELSE string_split(t, ',') END AS f
    FROM texts WHERE t <> ''
),
parsed AS (
    SELECT file_id, line_no, target, load_ts,
           {_int('f[1]')} AS id,
           {_unquote('f[2]')} AS name_text,
           CASE WHEN target = 'hired_employees' THEN {_unquote('f[3]')} END AS datetime,
           CASE WHEN target = 'hired_employees' THEN {_int('f[4]')} END AS department_id,
           CASE WHEN target = 'hired_employees' THEN {_int('f[5]')} END AS job_id
    FROM split_lines
),
history AS (
    SELECT file_id, line_no, id, name_text AS name, datetime, department_id, job_id, load_ts AS load_timestamp
    FROM parsed WHERE target = 'hired_employees'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_id, id
        ORDER BY name ASC NULLS LAST, datetime ASC NULLS LAST, department_id ASC NULLS LAST,
                 job_id ASC NULLS LAST, line_no) AS rn
    FROM history
    WHERE id IS NOT NULL AND department_id IS NOT NULL AND job_id IS NOT NULL
),
clean AS (
    SELECT file_id, id, line_no, name, datetime, department_id, job_id, load_timestamp FROM ranked WHERE rn = 1
),
clean_ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY load_timestamp, file_id) AS first_rank,
           row_number() OVER (PARTITION BY id ORDER BY load_timestamp DESC, file_id DESC) AS last_rank
    FROM clean
),
current_state AS (
    SELECT l.id, l.name, f.datetime, l.department_id, l.job_id, l.load_timestamp
    FROM clean_ordered l JOIN clean_ordered f ON f.id = l.id AND f.first_rank = 1
    WHERE l.last_rank = 1
),
last_dimension AS (
    SELECT target, arg_max(file_id, (load_ts, file_id)) AS file_id
    FROM routed WHERE target IN ('departments', 'jobs') GROUP BY target
),
dimension_ranked AS (
    SELECT p.target, p.id, p.name_text,
           row_number() OVER (PARTITION BY p.target, p.id ORDER BY p.name_text ASC NULLS LAST) AS rn
    FROM parsed p JOIN last_dimension d USING (target, file_id)
),
departments AS (SELECT id, name_text AS department FROM dimension_ranked WHERE target = 'departments' AND rn = 1),
jobs AS (SELECT id, name_text AS job FROM dimension_ranked WHERE target = 'jobs' AND rn = 1),
rejects AS (
    SELECT h.*,
           CASE WHEN h.id IS NULL THEN 'null_id'
                WHEN h.department_id IS NULL THEN 'null_department_id'
                WHEN h.job_id IS NULL THEN 'null_job_id'
                WHEN c.line_no IS NULL THEN 'duplicate_id' END AS reason
    FROM history h LEFT JOIN clean c USING (file_id, line_no)
)
"""


def _with(body: str) -> str:
    return f"WITH {LANDING_CTES.strip()}\n{body.strip()}\n"


def _quarter_body(range_filter: str, extra_keys: str = "", extra_select: str = "") -> str:
    return f"""
SELECT {extra_select} min(d.department) AS "Department", min(j.job) AS "Job",
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 1) AS "Q1",
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 2) AS "Q2",
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 3) AS "Q3",
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 4) AS "Q4"
FROM current_state c
JOIN departments d ON c.department_id = d.id
JOIN jobs j ON c.job_id = j.id
WHERE {_valid('c.datetime')} AND {range_filter}
GROUP BY {extra_keys} {_name_key('d.department')}, {_name_key('j.job')}
"""


def _quarter_report(range_filter: str, extra_keys: str = "", extra_select: str = "") -> str:
    return _with(_quarter_body(range_filter, extra_keys, extra_select))


_CODED_RANGE = "c.datetime BETWEEN '2021-01-01T00:00:00Z' AND '2021-12-31T00:00:00Z'"
_WHOLE_2021 = "substring(c.datetime, 1, 4) = '2021'"


def _coded_mean() -> str:
    return """
coded_counts AS (
    SELECT department_id, count(*) AS n FROM current_state WHERE starts_with(datetime, '2021') GROUP BY department_id
),
coded_mean AS (
    SELECT CAST(CAST((sum(n) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(28, 0)) * 0.0001 AS DECIMAL(24, 4)) AS mean
    FROM coded_counts HAVING count(*) > 0
)"""


def _documented_counts() -> str:
    return f"""
documented_counts AS (
    SELECT d.id, d.department, count(c.id) AS hired
    FROM departments d LEFT JOIN current_state c
      ON c.department_id = d.id AND {_valid('c.datetime')} AND substring(c.datetime, 1, 4) = '2021'
    WHERE d.id IS NOT NULL
    GROUP BY d.id, d.department
),
documented_mean AS (
    SELECT CAST(CAST((sum(hired) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(28, 0)) * 0.0001 AS DECIMAL(24, 4)) AS mean
    FROM documented_counts HAVING count(*) > 0
)"""


def _with_extra(extra: str, body: str) -> str:
    return f"WITH {LANDING_CTES.strip()},\n{extra.strip()}\n{body.strip()}\n"


ROUTE_UPLOADS_SQL = f"""
SELECT file_id, file_name,
       CASE WHEN file_name IN {_ROUTED_NAMES} THEN split_part(file_name, '.', 1) END AS target,
       CASE WHEN file_name IN {_ROUTED_NAMES} THEN NULL
            WHEN file_name IS NULL THEN 'missing'
            WHEN file_name = '' THEN 'empty'
            WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            ELSE 'not_allowed' END AS reason,
       row_number() OVER (ORDER BY load_ts, file_id) AS load_order
FROM upload_files
"""

PARSE_UPLOAD_LINES_SQL = _with(
    "SELECT file_id, line_no, target, id, name_text, datetime, department_id, job_id FROM parsed"
)
LOAD_DEPARTMENTS_SQL = _with("SELECT id, department FROM departments")
LOAD_JOBS_SQL = _with("SELECT id, job FROM jobs")
LOAD_HISTORY_SQL = _with("SELECT * FROM history")
CLEAN_BATCH_SQL = _with(
    "SELECT file_id, id, name, datetime, department_id, job_id, load_timestamp FROM clean"
)
LOAD_CURRENT_SQL = _with("SELECT * FROM current_state")
REJECTED_ROWS_SQL = _with(
    "SELECT file_id, line_no, reason, id, name, datetime, department_id, job_id FROM rejects WHERE reason IS NOT NULL"
)

HIRES_BY_QUARTER_SQL = _quarter_report(_CODED_RANGE)
HIRES_BY_QUARTER_DOCUMENTED_SQL = _quarter_report(_WHOLE_2021)
HIRES_BY_QUARTER_ALL_YEARS_SQL = _quarter_report(
    "true", "CAST(substring(c.datetime, 1, 4) AS INTEGER),", 'CAST(substring(c.datetime, 1, 4) AS INTEGER) AS "year",'
)

HIRES_BY_QUARTER_BY_IDS_SQL = _with(
    f"""
SELECT c.department_id, c.job_id, min(d.department) AS department, min(j.job) AS job,
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 1) AS "Q1",
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 2) AS "Q2",
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 3) AS "Q3",
       count(*) FILTER (WHERE {_quarter('c.datetime')} = 4) AS "Q4"
FROM current_state c JOIN departments d ON c.department_id = d.id JOIN jobs j ON c.job_id = j.id
WHERE {_valid('c.datetime')} AND substring(c.datetime, 1, 4) = '2021'
GROUP BY c.department_id, c.job_id
"""
)

MEAN_HIRES_2021_SQL = _with_extra(_coded_mean(), "SELECT mean FROM coded_mean")
MEAN_HIRES_2021_DOCUMENTED_SQL = _with_extra(_documented_counts(), "SELECT mean FROM documented_mean")

HIRES_PER_DEPARTMENT_SQL = _with(
    """
SELECT d.id, d.department, count(*) AS hired
FROM departments d JOIN current_state c ON c.department_id = d.id
GROUP BY d.id, d.department
"""
)

HIRES_PER_JOB_SQL = _with(
    """
SELECT j.id, j.job, count(*) AS hired
FROM jobs j JOIN current_state c ON c.job_id = j.id
GROUP BY j.id, j.job
"""
)

DEPARTMENTS_ABOVE_MEAN_SQL = _with_extra(
    _coded_mean()
    + """,
all_years AS (
    SELECT d.id, d.department, count(*) AS hired
    FROM departments d JOIN current_state c ON c.department_id = d.id
    GROUP BY d.id, d.department
)""",
    "SELECT id, department, hired FROM all_years WHERE hired > (SELECT mean FROM coded_mean)",
)

DEPARTMENTS_ABOVE_MEAN_DOCUMENTED_SQL = _with_extra(
    _documented_counts(),
    "SELECT id, department, hired FROM documented_counts WHERE hired > (SELECT mean FROM documented_mean)",
)

MEAN_CONTRIBUTORS_SQL = _with(
    f"""
SELECT c.department_id, count(*) AS hired,
       count(*) FILTER (WHERE NOT {_valid('c.datetime')}) AS malformed,
       bool_or(d.id IS NOT NULL) AS known
FROM current_state c LEFT JOIN (SELECT DISTINCT id FROM departments WHERE id IS NOT NULL) d ON d.id = c.department_id
WHERE starts_with(c.datetime, '2021')
GROUP BY c.department_id
"""
)

UNPARSEABLE_HIRE_TIMES_SQL = _with(
    f"""
SELECT id, datetime, datetime IS NULL AS missing, coalesce(starts_with(datetime, '2021'), false) AS starts_2021
FROM current_state WHERE NOT coalesce({_valid('datetime')}, false)
"""
)

ORPHAN_HIRES_SQL = _with(
    """
SELECT c.id, c.department_id, c.job_id,
       c.department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL) AS department_missing,
       c.job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL) AS job_missing
FROM current_state c
WHERE c.department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
   OR c.job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
"""
)

CONSTRAINT_VIOLATIONS_SQL = _with(
    """
SELECT file_id, line_no, 'null_id' AS rule, id FROM history WHERE id IS NULL
UNION ALL SELECT file_id, line_no, 'name_too_long', id FROM history WHERE length(name) > 255
UNION ALL SELECT file_id, line_no, 'datetime_too_long', id FROM history WHERE length(datetime) > 50
"""
)

MALFORMED_LINES_SQL = _with(
    f"""
SELECT file_id, line_no, fields, fields < expected AS short, fields > expected AS long, bad_int
FROM (
    SELECT file_id, line_no, CAST(len(f) AS INTEGER) AS fields,
           CASE WHEN target = 'hired_employees' THEN 5 ELSE 2 END AS expected,
           coalesce({_unquote('f[1]')} IS NOT NULL AND {_int('f[1]')} IS NULL, false)
           OR (target = 'hired_employees' AND (
               coalesce({_unquote('f[4]')} IS NOT NULL AND {_int('f[4]')} IS NULL, false)
               OR coalesce({_unquote('f[5]')} IS NOT NULL AND {_int('f[5]')} IS NULL, false))) AS bad_int
    FROM split_lines
) x
WHERE fields <> expected OR bad_int
"""
)

BATCH_QUALITY_SUMMARY_SQL = _with(
    f"""
SELECT r.file_id,
       (SELECT count(*) FROM upload_lines l WHERE l.file_id = r.file_id) AS lines,
       count(x.line_no) AS parsed,
       count(*) FILTER (WHERE x.reason = 'null_id') AS null_id,
       count(*) FILTER (WHERE x.reason = 'null_department_id') AS null_department_id,
       count(*) FILTER (WHERE x.reason = 'null_job_id') AS null_job_id,
       count(*) FILTER (WHERE x.reason = 'duplicate_id') AS duplicate_id,
       count(*) FILTER (WHERE x.line_no IS NOT NULL AND x.reason IS NULL) AS kept,
       count(*) FILTER (WHERE x.line_no IS NOT NULL AND x.reason IS NULL
                        AND NOT coalesce({_valid('x.datetime')}, false)) AS bad_datetime
FROM routed r LEFT JOIN rejects x USING (file_id)
WHERE r.target = 'hired_employees'
GROUP BY r.file_id
"""
)

CURRENT_ROW_PROVENANCE_SQL = _with(
    """
SELECT id,
       max(file_id) FILTER (WHERE first_rank = 1) AS first_file_id,
       max(file_id) FILTER (WHERE last_rank = 1) AS last_file_id,
       count(*) AS versions
FROM clean_ordered GROUP BY id
"""
)

UPSERT_CHANGES_SQL = _with(
    """
SELECT file_id, id,
       CASE WHEN prev_file IS NULL THEN 'insert'
            WHEN name IS DISTINCT FROM prev_name OR department_id IS DISTINCT FROM prev_dep
                 OR job_id IS DISTINCT FROM prev_job THEN 'update'
            ELSE 'touch' END AS change
FROM (
    SELECT *, lag(file_id) OVER w AS prev_file, lag(name) OVER w AS prev_name,
           lag(department_id) OVER w AS prev_dep, lag(job_id) OVER w AS prev_job
    FROM clean WINDOW w AS (PARTITION BY id ORDER BY load_timestamp, file_id)
) x
"""
)

DEPARTMENT_MOVES_SQL = _with(
    """
SELECT id, file_id, prev_dep AS from_department_id, department_id AS to_department_id
FROM (
    SELECT *, lag(file_id) OVER w AS prev_file, lag(department_id) OVER w AS prev_dep
    FROM clean WINDOW w AS (PARTITION BY id ORDER BY load_timestamp, file_id)
) x
WHERE prev_file IS NOT NULL AND department_id IS DISTINCT FROM prev_dep
"""
)

STALE_HIRE_TIMES_SQL = _with(
    """
SELECT c.id, c.datetime AS stored_datetime, o.datetime AS latest_datetime
FROM current_state c JOIN clean_ordered o ON o.id = c.id AND o.last_rank = 1
WHERE c.datetime IS DISTINCT FROM o.datetime
"""
)

NAMES_LOST_TO_NULL_SQL = _with(
    """
SELECT c.id, n.name AS last_name, n.file_id AS last_file_id
FROM current_state c
JOIN (
    SELECT id, name, file_id,
           row_number() OVER (PARTITION BY id ORDER BY load_timestamp DESC, file_id DESC) AS rn
    FROM clean WHERE name IS NOT NULL
) n ON n.id = c.id AND n.rn = 1
WHERE c.name IS NULL
"""
)

HISTORY_BY_LOAD_DATE_SQL = _with(
    """
SELECT CAST(load_timestamp AS DATE) AS load_date, count(*) AS "rows", count(DISTINCT file_id) AS uploads
FROM history GROUP BY 1
"""
)

CURRENT_AS_OF_SQL = _with(
    """
SELECT l.id, l.name, f.datetime, l.department_id, l.job_id, l.load_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_timestamp, file_id) AS fr,
              row_number() OVER (PARTITION BY id ORDER BY load_timestamp DESC, file_id DESC) AS lr
    FROM clean WHERE load_timestamp <= TIMESTAMP '2024-07-01 00:00:00'
) l
JOIN (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_timestamp, file_id) AS fr
    FROM clean WHERE load_timestamp <= TIMESTAMP '2024-07-01 00:00:00'
) f ON f.id = l.id AND f.fr = 1
WHERE l.lr = 1
"""
)

HIRES_BY_MONTH_SQL = _with(
    f"""
SELECT CAST(substring(c.datetime, 1, 7) || '-01' AS DATE) AS month, c.department_id, d.department, count(*) AS hired
FROM current_state c JOIN departments d ON c.department_id = d.id
WHERE {_valid('c.datetime')}
GROUP BY 1, 2, 3
"""
)

UPLOAD_LATENCY_SQL = _with(
    """
SELECT f.file_id, r.target, f.uploaded_at, f.load_ts,
       CAST(epoch_us(f.load_ts) - epoch_us(f.uploaded_at) AS DOUBLE) / 1000000 AS latency_seconds,
       (SELECT count(*) FROM upload_lines l WHERE l.file_id = f.file_id) AS lines
FROM upload_files f JOIN routed r USING (file_id)
"""
)

PARSED_HIRE_TIMES_SQL = _with(
    f"""
SELECT id, ts AS hired_at, CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter
FROM (
    SELECT id, CASE WHEN {_valid('datetime')} THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM current_state
) x
"""
)

DIMENSION_CONSTRAINT_VIOLATIONS_SQL = _with_extra(
    """
dim_rows AS (
    SELECT p.target, p.file_id, p.line_no, p.id, p.name_text FROM parsed p JOIN last_dimension d USING (target, file_id)
)""",
    """
SELECT target, file_id, line_no, 'null_id' AS rule, id, name_text FROM dim_rows WHERE id IS NULL
UNION ALL
SELECT target, file_id, line_no, 'repeated_id', id, name_text FROM dim_rows r
WHERE id IS NOT NULL AND (SELECT count(*) FROM dim_rows x WHERE x.file_id = r.file_id AND x.id = r.id) > 1
UNION ALL
SELECT target, file_id, line_no, 'name_too_long', id, name_text FROM dim_rows WHERE length(name_text) > 255
""",
)

DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL = _with_extra(
    f"""
years AS (
    SELECT DISTINCT CAST(substring(datetime, 1, 4) AS INTEGER) AS year FROM current_state WHERE {_valid('datetime')}
),
grid AS (
    SELECT y.year, d.id, d.department,
           (SELECT count(*) FROM current_state c
            WHERE c.department_id = d.id AND {_valid('c.datetime')}
              AND CAST(substring(c.datetime, 1, 4) AS INTEGER) = y.year) AS hired
    FROM years y CROSS JOIN (SELECT id, department FROM departments WHERE id IS NOT NULL) d
),
means AS (
    SELECT year,
           CAST(CAST((sum(hired) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(28, 0)) * 0.0001 AS DECIMAL(24, 4)) AS mean
    FROM grid GROUP BY year
)""",
    "SELECT g.year, g.id, g.department, g.hired, m.mean FROM grid g JOIN means m USING (year) WHERE g.hired > m.mean",
)

QUARTER_REPORT_DIFF_SQL = _with_extra(
    f"coded AS ({_quarter_body(_CODED_RANGE)}),\ndocumented AS ({_quarter_body(_WHOLE_2021)})",
    """
SELECT coalesce(c."Department", d."Department") AS "Department", coalesce(c."Job", d."Job") AS "Job",
       coalesce(c."Q4", 0) AS coded_Q4, coalesce(d."Q4", 0) AS documented_Q4
FROM coded c FULL JOIN documented d
  ON c."Department" IS NOT DISTINCT FROM d."Department" AND c."Job" IS NOT DISTINCT FROM d."Job"
WHERE c."Q4" IS DISTINCT FROM d."Q4"
""",
)

REPORT_SEMANTICS_DIFF_SQL = _with_extra(
    _coded_mean()
    + ","
    + _documented_counts()
    + """,
coded_list AS (
    SELECT d.id FROM departments d JOIN current_state c ON c.department_id = d.id
    GROUP BY d.id HAVING count(*) > (SELECT mean FROM coded_mean)
),
documented_list AS (SELECT id FROM documented_counts WHERE hired > (SELECT mean FROM documented_mean)),
either AS (
    SELECT coalesce(c.id, d.id) AS id, c.id IS NOT NULL AS in_coded
    FROM coded_list c FULL JOIN documented_list d ON c.id = d.id
    WHERE c.id IS NULL OR d.id IS NULL
)""",
    """
SELECT e.id, e.in_coded,
       (SELECT count(*) FROM current_state x WHERE x.department_id = e.id) AS coded_hired,
       coalesce((SELECT hired FROM documented_counts dc WHERE dc.id = e.id), 0) AS documented_hired
FROM either e
""",
)

RELOADED_UPLOADS_SQL = _with_extra(
    """
content AS (
    SELECT r.file_id, r.load_ts,
           coalesce(list(l.line ORDER BY l.line_no) FILTER (WHERE l.line_no IS NOT NULL), []) AS body
    FROM routed r LEFT JOIN upload_lines l USING (file_id)
    WHERE r.target = 'hired_employees'
    GROUP BY r.file_id, r.load_ts
),
originals AS (
    SELECT a.file_id,
           (SELECT b.file_id FROM content b
            WHERE b.body = a.body AND (b.load_ts < a.load_ts OR (b.load_ts = a.load_ts AND b.file_id < a.file_id))
            ORDER BY b.load_ts, b.file_id LIMIT 1) AS original_file_id
    FROM content a
)""",
    "SELECT file_id, original_file_id FROM originals WHERE original_file_id IS NOT NULL",
)

DIMENSION_REFRESH_DIFF_SQL = _with_extra(
    """
dim_uploads AS (
    SELECT target, file_id, lag(file_id) OVER (PARTITION BY target ORDER BY load_ts, file_id) AS prev_file_id
    FROM routed WHERE target IN ('departments', 'jobs')
),
per_upload AS (
    SELECT file_id, id, name_text FROM (
        SELECT file_id, id, name_text,
               row_number() OVER (PARTITION BY file_id, id ORDER BY name_text ASC NULLS LAST) AS rn
        FROM parsed WHERE target IN ('departments', 'jobs')
    ) x WHERE rn = 1
),
new_t AS (
    SELECT p.target, p.file_id, t.id, t.name_text FROM dim_uploads p JOIN per_upload t ON t.file_id = p.file_id
    WHERE p.prev_file_id IS NOT NULL
),
old_t AS (
    SELECT p.target, p.file_id, t.id, t.name_text FROM dim_uploads p JOIN per_upload t ON t.file_id = p.prev_file_id
    WHERE p.prev_file_id IS NOT NULL
)""",
    """
SELECT coalesce(n.target, o.target) AS target, coalesce(n.file_id, o.file_id) AS file_id,
       CASE WHEN n.file_id IS NOT NULL THEN n.id ELSE o.id END AS id,
       CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       o.name_text AS old_name, n.name_text AS new_name
FROM new_t n FULL JOIN old_t o ON n.file_id = o.file_id AND n.id IS NOT DISTINCT FROM o.id
WHERE o.file_id IS NULL OR n.file_id IS NULL OR n.name_text IS DISTINCT FROM o.name_text
""",
)


def _collisions(table: str, column: str) -> str:
    return _with(
        f"""
SELECT t.id, t.{column}, g.label, g.group_size
FROM {table} t
JOIN (
    SELECT {_name_key(column)} AS k, min({column}) AS label, count(*) AS group_size
    FROM {table} WHERE id IS NOT NULL AND {column} IS NOT NULL
    GROUP BY k HAVING count(*) > 1
) g ON {_name_key('t.' + column)} = g.k
WHERE t.id IS NOT NULL
"""
    )


DEPARTMENT_NAME_COLLISIONS_SQL = _collisions("departments", "department")
JOB_NAME_COLLISIONS_SQL = _collisions("jobs", "job")

def _as_of(sql: str, as_of: str) -> str:
    """The same query over only the uploads loaded at or before ``as_of``."""
    routed = f"FROM upload_files WHERE file_name IN {_ROUTED_NAMES}"
    return sql.replace(routed, f"{routed} AND load_ts <= TIMESTAMP '{as_of}'", 1)


HIRES_BY_QUARTER_AS_OF_SQL = _as_of(HIRES_BY_QUARTER_SQL, "2024-07-01 00:00:00")

def _last_usable(value: str, usable: str) -> str:
    return f"arg_max({value}, (load_timestamp, file_id)) FILTER (WHERE {usable})"


BEST_KNOWN_EMPLOYEES_SQL = _with(
    f"""
SELECT id,
       {_last_usable('name', 'name IS NOT NULL')} AS name,
       {_last_usable('file_id', 'name IS NOT NULL')} AS name_file_id,
       {_last_usable("try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ')", _valid('datetime'))} AS hired_at,
       {_last_usable('file_id', _valid('datetime'))} AS hired_at_file_id,
       coalesce({_last_usable('department_id', 'department_id IN (SELECT id FROM departments WHERE id IS NOT NULL)')},
                arg_max(department_id, (load_timestamp, file_id))) AS department_id,
       coalesce({_last_usable('job_id', 'job_id IN (SELECT id FROM jobs WHERE id IS NOT NULL)')},
                arg_max(job_id, (load_timestamp, file_id))) AS job_id
FROM clean GROUP BY id
"""
)

HEADCOUNT_BY_MONTH_SQL = _with(
    """
, stays AS (
    SELECT id, department_id, load_timestamp AS since,
           lag(department_id) OVER w AS before, lead(load_timestamp) OVER w AS until
    FROM clean WINDOW w AS (PARTITION BY id ORDER BY load_timestamp, file_id)
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(since)), date_trunc('month', max(since)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM stays
),
held AS (SELECT department_id, date_trunc('month', min(since)) AS first FROM stays GROUP BY department_id)
SELECT m.month, h.department_id,
       (SELECT count(*) FROM stays s WHERE s.department_id = h.department_id AND s.since < m.month AND (s.until IS NULL OR s.until >= m.month)) AS opening,
       (SELECT count(*) FROM stays s WHERE s.department_id = h.department_id AND date_trunc('month', s.since) = m.month AND s.before IS NULL) AS added,
       (SELECT count(*) FROM stays s WHERE s.department_id = h.department_id AND date_trunc('month', s.since) = m.month AND s.before <> s.department_id) AS moved_in,
       (SELECT count(*) FROM stays s WHERE s.before = h.department_id AND date_trunc('month', s.since) = m.month AND s.before <> s.department_id) AS moved_out,
       (SELECT count(*) FROM stays s WHERE s.department_id = h.department_id AND s.since < m.month + INTERVAL 1 MONTH
           AND (s.until IS NULL OR s.until >= m.month + INTERVAL 1 MONTH)) AS closing
FROM months m JOIN held h ON h.first <= m.month
"""
)

DUPLICATE_EMPLOYEES_SQL = _with(
    f"""
, people AS (
    SELECT id, name, CAST(left(datetime, 10) AS DATE) AS hire_day, department_id, job_id,
           {_name_key("trim(regexp_replace(name, '[[:space:]]+', ' ', 'g'))")} AS k
    FROM current_state WHERE {_valid('datetime')} AND trim(name) <> ''
)
SELECT p.id, g.person_id, g.ids, p.name, p.hire_day, p.department_id, p.job_id
FROM people p JOIN (SELECT k, hire_day, min(id) AS person_id, count(*) AS ids FROM people GROUP BY ALL HAVING count(*) > 1) g USING (k, hire_day)
"""
)

# The current table over accepted employee uploads and those refused ones in which most rows have all keys.
RECOVER_REFUSED_UPLOADS_SQL = LOAD_CURRENT_SQL.replace(
    f"FROM upload_files WHERE file_name IN {_ROUTED_NAMES}",
    f"FROM upload_files WHERE file_name IN {_ROUTED_NAMES}\n"
    "    UNION ALL SELECT file_id, file_name, load_ts, 'hired_employees' FROM upload_files "
    f"WHERE file_name IS NULL OR file_name NOT IN {_ROUTED_NAMES}",
    1,
).replace(
    "FROM parsed WHERE target = 'hired_employees'",
    "FROM parsed WHERE target = 'hired_employees' AND file_id IN (\n"
    "        SELECT p.file_id FROM parsed p JOIN upload_files u USING (file_id) GROUP BY p.file_id, u.file_name\n"
    "        HAVING u.file_name = 'hired_employees.csv' OR 2 * count(*) FILTER (\n"
    "            WHERE p.id IS NOT NULL AND p.department_id IS NOT NULL AND p.job_id IS NOT NULL) > count(*))",
    1,
)

# What erasing everybody in the cleaned first employee upload removes from each table.
ERASE_EMPLOYEES_SQL = _with(
    """
SELECT e.id,
       (SELECT count(*) FROM history h WHERE h.id = e.id) AS history_rows,
       (SELECT count(*) FROM rejects r WHERE r.id = e.id AND r.reason IS NOT NULL) AS quarantine_rows,
       (SELECT count(*) FROM current_state c WHERE c.id = e.id) AS current_rows
FROM clean e
WHERE e.file_id = (SELECT file_id FROM routed WHERE target = 'hired_employees' ORDER BY load_ts, file_id LIMIT 1)
"""
)

QUERIES = {
    "erase_employees": ERASE_EMPLOYEES_SQL,
    "best_known_employees": BEST_KNOWN_EMPLOYEES_SQL,
    "duplicate_employees": DUPLICATE_EMPLOYEES_SQL,
    "headcount_by_month": HEADCOUNT_BY_MONTH_SQL,
    "recover_refused_uploads": RECOVER_REFUSED_UPLOADS_SQL,
    "route_uploads": ROUTE_UPLOADS_SQL,
    "parse_upload_lines": PARSE_UPLOAD_LINES_SQL,
    "load_departments": LOAD_DEPARTMENTS_SQL,
    "load_jobs": LOAD_JOBS_SQL,
    "load_history": LOAD_HISTORY_SQL,
    "clean_batch": CLEAN_BATCH_SQL,
    "load_current": LOAD_CURRENT_SQL,
    "process_employee_uploads": LOAD_CURRENT_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "hires_by_quarter": HIRES_BY_QUARTER_SQL,
    "hires_by_quarter_documented": HIRES_BY_QUARTER_DOCUMENTED_SQL,
    "hires_by_quarter_all_years": HIRES_BY_QUARTER_ALL_YEARS_SQL,
    "hires_by_quarter_by_ids": HIRES_BY_QUARTER_BY_IDS_SQL,
    "mean_hires_2021": MEAN_HIRES_2021_SQL,
    "mean_hires_2021_documented": MEAN_HIRES_2021_DOCUMENTED_SQL,
    "departments_above_mean": DEPARTMENTS_ABOVE_MEAN_SQL,
    "departments_above_mean_documented": DEPARTMENTS_ABOVE_MEAN_DOCUMENTED_SQL,
    "hires_per_department": HIRES_PER_DEPARTMENT_SQL,
    "hires_per_job": HIRES_PER_JOB_SQL,
    "mean_contributors": MEAN_CONTRIBUTORS_SQL,
    "unparseable_hire_times": UNPARSEABLE_HIRE_TIMES_SQL,
    "orphan_hires": ORPHAN_HIRES_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "malformed_lines": MALFORMED_LINES_SQL,
    "batch_quality_summary": BATCH_QUALITY_SUMMARY_SQL,
    "current_row_provenance": CURRENT_ROW_PROVENANCE_SQL,
    "upsert_changes": UPSERT_CHANGES_SQL,
    "department_moves": DEPARTMENT_MOVES_SQL,
    "stale_hire_times": STALE_HIRE_TIMES_SQL,
    "names_lost_to_null": NAMES_LOST_TO_NULL_SQL,
    "history_by_load_date": HISTORY_BY_LOAD_DATE_SQL,
    "current_as_of": CURRENT_AS_OF_SQL,
    "hires_by_month": HIRES_BY_MONTH_SQL,
    "upload_latency": UPLOAD_LATENCY_SQL,
    "parsed_hire_times": PARSED_HIRE_TIMES_SQL,
    "dimension_constraint_violations": DIMENSION_CONSTRAINT_VIOLATIONS_SQL,
    "departments_above_mean_by_year": DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL,
    "quarter_report_diff": QUARTER_REPORT_DIFF_SQL,
    "report_semantics_diff": REPORT_SEMANTICS_DIFF_SQL,
    "reloaded_uploads": RELOADED_UPLOADS_SQL,
    "dimension_refresh_diff": DIMENSION_REFRESH_DIFF_SQL,
    "department_name_collisions": DEPARTMENT_NAME_COLLISIONS_SQL,
    "job_name_collisions": JOB_NAME_COLLISIONS_SQL,
    "hires_by_quarter_as_of": HIRES_BY_QUARTER_AS_OF_SQL,
}
