"""Reference SQL (DuckDB dialect) for the analyses.

Self-contained queries over the raw tables registered as views under their
own names; tests compare them with the Spark jobs. Several are written the
direct way (a calendar joined to every version, a recursive walk, a
correlated search for later-loaded newer rows), which is the point: they
check the scalable Spark formulations against plain definitions.
"""

from __future__ import annotations

from vaultline.plans import checks_sql as CS
from vaultline.plans import recruiting_sql as R

_TS = "make_timestamp(CAST({} AS BIGINT))"
_LOAD = "make_timestamp(CAST(regexp_extract(_file, '_(\\d+)\\.[A-Za-z0-9]+$', 1) AS BIGINT))"
_KEYS = (
    ("candidates", "candidate_id"), ("employees", "employee_id"), ("interviews", "id"),
    ("job_functions", "job_function_id"), ("skills", "id"),
)

CANDIDATES_AS_OF_SQL = f"""
SELECT * FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) h
WHERE row_valid_from <= TIMESTAMP '2025-06-30 12:00:00'
  AND (row_valid_to IS NULL OR TIMESTAMP '2025-06-30 12:00:00' < row_valid_to)"""

CANDIDATE_STATUS_TIME_SQL = f"""
SELECT candidate_id, staffing_status, CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(date_diff('microsecond', row_valid_from, coalesce(row_valid_to, TIMESTAMP '2026-01-01 00:00:00')))
            AS BIGINT) AS total_micros
FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) h WHERE row_valid_from IS NOT NULL
GROUP BY candidate_id, staffing_status"""

_DAYS_2024_2025 = (
    "(SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d))"
)

EMPLOYEE_HEADCOUNT_DAILY_SQL = f"""
SELECT d.day, h.org_category, CAST(count(DISTINCT h.employee_id) AS BIGINT) AS headcount
FROM {_DAYS_2024_2025} d
JOIN ({R.STG_EMPLOYEES_HISTORICAL_SQL}) h
  ON h.is_active AND h.row_valid_from <= CAST(d.day AS TIMESTAMP)
 AND (h.row_valid_to IS NULL OR CAST(d.day AS TIMESTAMP) < h.row_valid_to)
GROUP BY d.day, h.org_category"""

INTERVIEW_FUNNEL_DAILY_SQL = f"""
WITH f AS ({R.FCT_INTERVIEW_SQL}),
daily AS (
  SELECT created_date AS date, count(*) AS created, count(scheduled_datetime) AS scheduled,
         count(started_datetime) AS started, count(finished_datetime) AS finished,
         count(feedback_provided_datetime) AS feedback_provided, count(cancelled_datetime) AS cancelled
  FROM f GROUP BY created_date
)
SELECT c.date, c.year, c.week, c.day_name,
       CAST(coalesce(created, 0) AS BIGINT) AS created, CAST(coalesce(scheduled, 0) AS BIGINT) AS scheduled,
       CAST(coalesce(started, 0) AS BIGINT) AS started, CAST(coalesce(finished, 0) AS BIGINT) AS finished,
       CAST(coalesce(feedback_provided, 0) AS BIGINT) AS feedback_provided,
       CAST(coalesce(cancelled, 0) AS BIGINT) AS cancelled
FROM ({R.DIM_DATE_SQL}) c LEFT JOIN daily ON daily.date = c.date"""

INTERVIEWER_WORKLOAD_MONTHLY_SQL = f"""
WITH f AS ({R.FCT_INTERVIEW_SQL}),
e AS (SELECT DISTINCT _offset, id FROM ({R.DIM_EMPLOYEE_SQL}) d)
SELECT CAST(date_trunc('month', f.created_date) AS DATE) AS month, e.id AS interviewer_id,
       CAST(count(*) AS BIGINT) AS interviews, CAST(count(f.feedback_provided_datetime) AS BIGINT) AS completed,
       CAST(count(f.cancelled_datetime) AS BIGINT) AS cancelled, avg(f.interview_duration) AS mean_duration
FROM f LEFT JOIN e ON e._offset = f.interviewer_offset
GROUP BY 1, 2"""

INTERVIEWER_PROFILE_AT_INTERVIEW_SQL = f"""
SELECT f.id, f.interviewer_offset, e.id AS interviewer_id, e.org_category, e.employment_status, e.job_function_id,
       j.base_name, j.seniority_level
FROM ({R.FCT_INTERVIEW_SQL}) f
LEFT JOIN ({R.DIM_EMPLOYEE_SQL}) e ON e._offset = f.interviewer_offset
LEFT JOIN ({R.DIM_JOB_FUNCTION_SQL}) j ON j.id = e.job_function_id"""

CANDIDATE_PROFILE_AT_INTERVIEW_SQL = f"""
SELECT f.id, f.candidate_offset, c.id AS candidate_id, c.staffing_status, c.english_level, s.name AS skill_name,
       s.type AS skill_type, j.base_name
FROM ({R.FCT_INTERVIEW_SQL}) f
LEFT JOIN ({R.DIM_CANDIDATE_SQL}) c ON c._offset = f.candidate_offset
LEFT JOIN ({R.DIM_PRIMARY_SKILL_SQL}) s ON s.id = c.primary_skill_id
LEFT JOIN ({R.DIM_JOB_FUNCTION_SQL}) j ON j.id = c.job_function_id"""


def _gap(side: str, offset: str, key: str, history_sql: str, history_key: str) -> str:
    created = _TS.format("r._created_micros")
    return f"""
SELECT f.id, '{side}' AS side, r.{key} AS entity_key,
  CASE WHEN r.{key} IS NULL THEN 'no_key'
       WHEN NOT EXISTS (SELECT 1 FROM ({history_sql}) h WHERE h.{history_key} = r.{key}) THEN 'unknown_key'
       WHEN r._created_micros IS NULL THEN 'no_created_at'
       WHEN {created} < (SELECT min(row_valid_from) FROM ({history_sql}) h WHERE h.{history_key} = r.{key})
            THEN 'before_first_version'
       ELSE 'gap' END AS reason
FROM ({R.FCT_INTERVIEW_SQL}) f JOIN ({R.RAW_FIRST_INTERVIEW_SQL}) r ON r.id = f.id
WHERE f.{offset} IS NULL"""


INTERVIEW_AS_OF_GAPS_SQL = (
    _gap("candidate", "candidate_offset", "candidate_id", R.STG_CANDIDATES_HISTORICAL_SQL, "candidate_id")
    + "\nUNION ALL\n"
    + _gap("interviewer", "interviewer_offset", "interviewer_id", R.STG_EMPLOYEES_HISTORICAL_SQL, "employee_id")
)

INTERVIEW_HOURS_DAYS_SQL = f"""
WITH a AS (
  SELECT interview_id AS id, min(created_at) AS created_datetime,
         max(CASE WHEN upper(status) = 'SCHEDULED' THEN updated_at END) AS scheduled_datetime,
         max(CASE WHEN upper(status) = 'PENDING_FEEDBACK' THEN updated_at END) AS finished_datetime,
         max(CASE WHEN upper(status) = 'COMPLETED' THEN updated_at END) AS feedback_provided_datetime
  FROM ({R.STG_INTERVIEWS_HISTORICAL_SQL}) h GROUP BY interview_id
)
SELECT id, created_datetime, scheduled_datetime, date_diff('hour', created_datetime, scheduled_datetime) AS hours_to_schedule,
       finished_datetime, feedback_provided_datetime,
       date_diff('day', finished_datetime, feedback_provided_datetime) AS days_to_feedback
FROM a"""

INTERVIEW_STATUS_TRANSITION_COUNTS_SQL = f"""
SELECT previous_status, status, CAST(count(*) AS BIGINT) AS transitions FROM ({CS.INTERVIEW_PREVIOUS_SQL}) p
GROUP BY previous_status, status"""

INTERVIEW_VERSIONS_WITH_INTERVIEWER_SQL = f"""
SELECT CAST(i._offset AS BIGINT) AS interview_offset, i.id AS interview_id, i.interviewer_id,
       {_TS.format('i._updated_micros')} AS updated_at, CAST(e."offset" AS BIGINT) AS interviewer_offset
FROM interviews i
LEFT JOIN ({R.STG_EMPLOYEES_HISTORICAL_SQL}) e
  ON e.employee_id = i.interviewer_id AND e.row_valid_from <= {_TS.format('i._updated_micros')}
 AND (e.row_valid_to IS NULL OR {_TS.format('i._updated_micros')} < e.row_valid_to)
WHERE i.id IS NOT NULL"""

INTERVIEW_VOLUME_ANOMALIES_SQL = f"""
WITH counts AS (
  SELECT CAST({_TS.format('_updated_micros')} AS DATE) AS day, count(*) AS c FROM interviews
  WHERE _updated_micros IS NOT NULL GROUP BY 1
),
series AS (SELECT d.day, CAST(coalesce(c, 0) AS BIGINT) AS row_count FROM {_DAYS_2024_2025} d LEFT JOIN counts USING (day)),
w AS (
  SELECT day, row_count, avg(row_count) OVER b AS baseline_mean, stddev_samp(row_count) OVER b AS baseline_stddev
  FROM series WINDOW b AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT day, row_count, baseline_mean, baseline_stddev,
       CASE WHEN baseline_stddev IS NOT NULL AND baseline_stddev <> 0
            THEN (row_count - baseline_mean) / baseline_stddev END AS z_score,
       coalesce(abs(CASE WHEN baseline_stddev IS NOT NULL AND baseline_stddev <> 0
            THEN (row_count - baseline_mean) / baseline_stddev END) > 3, false) AS is_anomaly
FROM w"""

SKILL_HIERARCHY_PATHS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT id, min(parent_id) AS parent_id FROM ({R.DIM_PRIMARY_SKILL_SQL}) d GROUP BY id),
walk(start_id, cur, depth, visited) AS (
  SELECT id, id, 0, [id] FROM nodes
  UNION ALL
  SELECT w.start_id, n.parent_id, w.depth + 1, list_append(w.visited, n.parent_id)
  FROM walk w JOIN nodes n ON n.id = w.cur JOIN nodes p ON p.id = n.parent_id
  WHERE NOT list_contains(w.visited, n.parent_id)
),
last AS (SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(visited, depth) AS visited
         FROM walk GROUP BY start_id)
SELECT l.start_id AS id,
       CASE WHEN n.parent_id IS NULL OR p.id IS NULL THEN l.cur END AS root_id,
       CASE WHEN n.parent_id IS NULL OR p.id IS NULL THEN CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN n.parent_id IS NULL THEN 'ok' WHEN p.id IS NULL THEN 'missing_parent' ELSE 'cycle' END AS path_status
FROM last l JOIN nodes n ON n.id = l.cur LEFT JOIN nodes p ON p.id = n.parent_id"""

BATCH_LOAD_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, _file AS file_name, {_LOAD} AS load_time, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT {k}) AS BIGINT) AS keys, {_TS.format('min(CAST(_updated_micros AS BIGINT))')} AS min_updated_at, "
    f"{_TS.format('max(CAST(_updated_micros AS BIGINT))')} AS max_updated_at FROM {t} GROUP BY _file"
    for t, k in _KEYS
)


def _late(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, a.{key} AS entity_key, a._offset AS \"offset\", "
        f"{_TS.format('a._updated_micros')} AS updated_at, a._file AS file_name FROM {table} a "
        f"WHERE a.{key} IS NOT NULL AND a._updated_micros IS NOT NULL AND EXISTS (SELECT 1 FROM {table} b "
        f"WHERE b.{key} = a.{key} AND CAST(b._updated_micros AS BIGINT) > CAST(a._updated_micros AS BIGINT) "
        f"AND CAST(regexp_extract(b._file, '_(\\d+)\\.[A-Za-z0-9]+$', 1) AS DECIMAL(38,0)) "
        f"< CAST(regexp_extract(a._file, '_(\\d+)\\.[A-Za-z0-9]+$', 1) AS DECIMAL(38,0)))"
    )


LATE_ARRIVING_ROWS_SQL = "\nUNION ALL\n".join(_late(t, k) for t, k in _KEYS)

_NEWEST_CANDIDATE_FILE = (
    "(SELECT arg_max(_file, CAST(regexp_extract(_file, '_(\\d+)\\.[A-Za-z0-9]+$', 1) AS DECIMAL(38,0))) "
    "FROM candidates)"
)
_CANDIDATE_COLUMNS = '"offset", candidate_id, primary_skill_id, staffing_status, english_level, job_function_id'
_BEFORE = R.history_sql("candidates", f"(SELECT * FROM candidates WHERE _file IS DISTINCT FROM {_NEWEST_CANDIDATE_FILE}) c")

LATEST_CANDIDATES_CHANGES_SQL = f"""
WITH before AS (SELECT {_CANDIDATE_COLUMNS} FROM ({_BEFORE}) h WHERE row_valid_to IS NULL),
after AS (SELECT {_CANDIDATE_COLUMNS} FROM ({R.STG_CANDIDATES_LATEST_SQL}) h)
SELECT 'added' AS change, * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before) a
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after) r"""

_DEDUP_OTHERS = [c for c in CS.INTERVIEW_COLUMNS if c != "_updated_micros"]
DEDUP_BY_OFFSET_SQL = f"""
SELECT {', '.join(CS.INTERVIEW_COLUMNS)}, _file FROM (
  SELECT *, row_number() OVER (PARTITION BY _offset ORDER BY TRY_CAST(_updated_micros AS DECIMAL(38,0)) DESC NULLS LAST,
      _file DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in _DEDUP_OTHERS)}) AS rn
  FROM interviews
) x WHERE rn = 1"""

STAGING_COLUMN_MAPPING_SQL = """
SELECT upper(trim(raw_table_name)) AS table_name, CAST(target_order_num AS INTEGER) AS position, raw_column_name,
       target_column_name, target_data_type
FROM staging_config"""

SCD2_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {key} AS entity_key, \"offset\", row_valid_from, row_valid_to, row_is_active "
    f"FROM ({sql}) h"
    for t, key, sql in (
        ("candidates", "candidate_id", R.STG_CANDIDATES_HISTORICAL_SQL),
        ("employees", "employee_id", R.STG_EMPLOYEES_HISTORICAL_SQL),
        ("interviews", "interview_id", R.STG_INTERVIEWS_HISTORICAL_SQL),
        ("job_functions", "job_function_id", R.STG_JOB_FUNCTIONS_HISTORICAL_SQL),
        ("skills", "skill_id", R.STG_SKILLS_HISTORICAL_SQL),
    )
)

POINT_IN_TIME_JOIN_SQL = f"""
SELECT CAST(i._offset AS BIGINT) AS interview_offset, i.id AS interview_id, i.candidate_id,
       {_TS.format('i._updated_micros')} AS updated_at, CAST(c."offset" AS BIGINT) AS candidate_offset
FROM interviews i
LEFT JOIN ({R.STG_CANDIDATES_HISTORICAL_SQL}) c
  ON c.candidate_id = i.candidate_id AND c.row_valid_from <= {_TS.format('i._updated_micros')}
 AND (c.row_valid_to IS NULL OR {_TS.format('i._updated_micros')} < c.row_valid_to)
WHERE i.id IS NOT NULL"""

_NEWEST_PER_CANDIDATE = f"""
SELECT _offset AS "offset", candidate_id, primary_skill_id, staffing_status, english_level, job_function_id FROM (
  SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY TRY_CAST(_updated_micros AS DECIMAL(38,0)) DESC NULLS LAST,
      TRY_CAST(_offset AS DECIMAL(38,0)) DESC NULLS LAST, _file DESC NULLS LAST,
      {', '.join(f'{c} DESC NULLS LAST' for c in ['candidate_id', 'primary_skill_id', 'staffing_status', 'english_level',
                                                    'job_function_id', '_created_micros'])}) AS rn
  FROM candidates WHERE candidate_id IS NOT NULL
) x WHERE rn = 1"""

EXPECTED_ROWS_DIFF_SQL = f"""
WITH actual AS (SELECT {_CANDIDATE_COLUMNS} FROM ({R.STG_CANDIDATES_LATEST_SQL}) h),
expected AS ({_NEWEST_PER_CANDIDATE})
SELECT 'unexpected' AS side, * FROM (SELECT * FROM actual EXCEPT ALL SELECT * FROM expected) a
UNION ALL
SELECT 'missing', * FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM actual) m"""

INTERVIEW_TIME_TO_FILL_SQL = f"""
WITH f AS ({R.FCT_INTERVIEW_SQL}), e AS (SELECT DISTINCT _offset, job_function_id FROM ({R.DIM_EMPLOYEE_SQL}))
SELECT CAST(date_trunc('month', f.created_date) AS DATE) AS month, e.job_function_id, count(*) AS interviews,
       CAST(median(date_diff('minute', f.created_datetime, f.feedback_provided_datetime)) AS DOUBLE) AS median_minutes
FROM f LEFT JOIN e ON e._offset = f.interviewer_offset
WHERE f.created_datetime IS NOT NULL AND f.feedback_provided_datetime IS NOT NULL
GROUP BY ALL"""

_DEFECTS = []
for _table, _key in _KEYS:
    _DEFECTS.append(f"SELECT '{_table}' AS table_name, _file AS file_name, 'missing_id' AS defect FROM {_table} WHERE {_key} IS NULL")
    _DEFECTS.append(f"""
SELECT '{_table}', a._file, 'duplicated_offset' FROM (SELECT *, {_LOAD} AS load, row_number() OVER () AS n FROM {_table}) a
WHERE EXISTS (SELECT 1 FROM (SELECT *, {_LOAD} AS load, row_number() OVER () AS n FROM {_table}) b
              WHERE b._offset = a._offset AND b.n <> a.n AND (b._file = a._file OR b.load < a.load))""")
for _table in ("candidates", "employees"):
    for _column, _parent, _key, _defect in (("job_function_id", "job_functions", "job_function_id", "unknown_job_function"),
                                            ("primary_skill_id", "skills", "id", "unknown_skill")):
        _DEFECTS.append(f"""
SELECT '{_table}', _file, '{_defect}' FROM {_table} c
WHERE {_column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_parent} p WHERE p.{_key} = c.{_column})""")
_DEFECTS.append("""
SELECT 'interviews', _file, 'wrong_status' FROM interviews
WHERE status NOT IN ('DRAFT', 'REQUESTED', 'SCHEDULED', 'IN_PROGRESS', 'PENDING_FEEDBACK', 'COMPLETED', 'CANCELLED')""")

BATCH_DEFECTS_SQL = f"""
SELECT table_name, file_name, defect, count(*) AS record_count FROM ({' UNION ALL '.join(_DEFECTS)}) GROUP BY ALL"""

SKILL_INTERVIEW_ROLLUP_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT id, parent_id FROM ({R.DIM_PRIMARY_SKILL_SQL})),
above(id, up) AS (
  SELECT id, id FROM s
  UNION
  SELECT a.id, s.parent_id FROM above a JOIN s ON s.id = a.up WHERE s.parent_id IN (SELECT id FROM s)
),
i AS (SELECT DISTINCT f.id, f.feedback_provided_datetime IS NOT NULL AS completed, c.primary_skill_id AS skill
      FROM ({R.FCT_INTERVIEW_SQL}) f JOIN ({R.DIM_CANDIDATE_SQL}) c ON c._offset = f.candidate_offset)
SELECT a.up AS skill_id, count(DISTINCT i.id) FILTER (WHERE a.id = a.up) AS direct_interviews,
       count(DISTINCT i.id) AS total_interviews, count(DISTINCT i.id) FILTER (WHERE i.completed) AS completed_interviews
FROM above a LEFT JOIN i ON i.skill = a.id GROUP BY a.up"""

_FIRST_RECORD = """
SELECT id, candidate_id, interviewer_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(_updated_micros AS BIGINT) NULLS LAST, TRY_CAST(_offset AS DECIMAL(38,0)) NULLS FIRST,
      _file NULLS FIRST) AS rn FROM interviews WHERE id IS NOT NULL) x WHERE rn = 1"""

INTERVIEWER_DOUBLE_BOOKINGS_SQL = f"""
WITH i AS (SELECT f.id, k.interviewer_id, f.started_datetime AS s, f.finished_datetime AS e
           FROM ({R.FCT_INTERVIEW_SQL}) f JOIN ({_FIRST_RECORD}) k ON k.id = f.id WHERE f.started_datetime < f.finished_datetime)
SELECT a.interviewer_id, a.id AS first_id, b.id AS second_id, b.s AS overlap_from, least(a.e, b.e) AS overlap_to
FROM i a JOIN i b ON a.interviewer_id = b.interviewer_id AND (a.s < b.s OR (a.s = b.s AND a.id < b.id)) AND b.s < a.e"""

INTERVIEW_TO_STAFFING_SQL = f"""
WITH h AS (SELECT *, lag(staffing_status) OVER (PARTITION BY candidate_id
             ORDER BY row_valid_from NULLS LAST, TRY_CAST("offset" AS DECIMAL(38,0)) NULLS FIRST) AS status_before
           FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) x)
SELECT f.id, k.candidate_id, f.feedback_provided_datetime AS completed_at,
  (SELECT max(h.staffing_status) FROM h WHERE h.candidate_id = k.candidate_id AND h.row_valid_from <= f.feedback_provided_datetime
     AND (h.row_valid_to IS NULL OR f.feedback_provided_datetime < h.row_valid_to)) AS status_at_completion,
  (SELECT min(h.row_valid_from) FROM h WHERE h.candidate_id = k.candidate_id AND h.row_valid_from > f.feedback_provided_datetime
     AND h.staffing_status = 'Staffed' AND h.status_before IS DISTINCT FROM 'Staffed') AS staffed_at
FROM ({R.FCT_INTERVIEW_SQL}) f JOIN ({_FIRST_RECORD}) k ON k.id = f.id WHERE f.feedback_provided_datetime IS NOT NULL"""

_LAST_TIMES = ", ".join(
    f"max(CASE WHEN upper(status) = '{status}' THEN {_TS.format('_updated_micros')} END) AS {name}"
    for status, name in (("IN_PROGRESS", "started"), ("PENDING_FEEDBACK", "finished"), ("COMPLETED", "completed"), ("CANCELLED", "cancelled"))
)

INTERVIEW_FIGURES_BY_LOAD_SQL = f"""
WITH loads AS (SELECT DISTINCT CAST({_LOAD} AS DATE) AS load_date FROM interviews),
f AS (SELECT l.load_date, i.id, min({_TS.format('_created_micros')}) AS created, {_LAST_TIMES}
      FROM loads l JOIN interviews i ON CAST({_LOAD} AS DATE) <= l.load_date WHERE i.id IS NOT NULL GROUP BY l.load_date, i.id)
SELECT load_date, CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS interviews, count(completed) AS completed,
       count(cancelled) AS cancelled, avg(date_diff('minute', started, finished)) AS mean_interview_duration,
       avg(date_diff('minute', finished, completed)) AS mean_feedback_delay
FROM f GROUP BY ALL"""

_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CAST({_LOAD} AS DATE) AS load_date, c.column_name, c.value
FROM {table} t, LATERAL (SELECT unnest(json_keys(to_json(t))) AS column_name, unnest(json_extract_string(to_json(t), '$.*')) AS value) c
WHERE c.column_name <> '_file'"""
    for table, _ in _KEYS
)

COLUMN_PROFILE_BY_BATCH_SQL = f"""
WITH cells AS ({_CELLS}),
seen AS (SELECT table_name, column_name, value, min(load_date) AS first_date FROM cells GROUP BY ALL)
SELECT c.table_name, c.load_date, c.column_name, count(*) AS row_count, count(*) - count(c.value) AS null_count,
       count(DISTINCT c.value) AS distinct_count, count(DISTINCT c.value) FILTER (WHERE s.first_date = c.load_date) AS new_count,
       min(length(c.value)) AS min_length, max(length(c.value)) AS max_length
FROM cells c LEFT JOIN seen s ON s.table_name = c.table_name AND s.column_name = c.column_name AND s.value = c.value
GROUP BY c.table_name, c.load_date, c.column_name"""
