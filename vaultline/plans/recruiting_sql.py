"""Reference SQL (DuckDB dialect) for the recruiting models.

Each constant is a self-contained query over the raw tables registered as
views under their own names. Tests run these next to the Spark jobs and
compare results; the mapping of the shipped ``staging_config`` is written
out here, as the warehouse would compile it.
"""

from __future__ import annotations


def _ts(c: str) -> str:
    return f"make_timestamp(CAST({c} AS BIGINT))"


def _bool(c: str) -> str:
    return f"CASE WHEN lower({c}) IN ('true','1') THEN true WHEN lower({c}) IN ('false','0') THEN false END"


def _history(table: str, raw_key: str, key: str, cols: list[tuple[str, str]], raw_order: list[str]) -> str:
    select = ",\n    ".join(f'{expr} AS "{name}"' for name, expr in cols)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in raw_order)
    names = ", ".join(f'"{name}"' for name, _ in cols)
    return f"""
WITH ordered AS (
  SELECT
    {select},
    ROW_NUMBER() OVER w AS _rn,
    LEAD({_ts('_updated_micros')}) OVER w AS row_valid_to
  FROM {table}
  WHERE {raw_key} IS NOT NULL
  WINDOW w AS (PARTITION BY {raw_key} ORDER BY {_ts('_updated_micros')} ASC NULLS LAST,
               TRY_CAST(_offset AS DECIMAL(38,0)) ASC NULLS FIRST, _file ASC NULLS FIRST, {order})
)
SELECT {names}, updated_at AS row_valid_from, row_valid_to,
       CAST(CASE WHEN row_valid_to IS NULL THEN 1 ELSE 0 END AS INTEGER) AS row_is_active
FROM ordered"""


STG_CANDIDATES_HISTORICAL_SQL = _history(
    "candidates",
    "candidate_id",
    "candidate_id",
    [
        ("offset", "_offset"),
        ("candidate_id", "candidate_id"),
        ("primary_skill_id", "primary_skill_id"),
        ("staffing_status", "staffing_status"),
        ("english_level", "english_level"),
        ("job_function_id", "job_function_id"),
        ("created_at", _ts("_created_micros")),
        ("updated_at", _ts("_updated_micros")),
    ],
    ["_offset", "candidate_id", "primary_skill_id", "staffing_status", "english_level", "job_function_id",
     "_created_micros", "_updated_micros"],
)

STG_EMPLOYEES_HISTORICAL_SQL = _history(
    "employees",
    "employee_id",
    "employee_id",
    [
        ("offset", "_offset"),
        ("employee_id", "employee_id"),
        ("job_function_id", "job_function_id"),
        ("primary_skill_id", "primary_skill_id"),
        ("production_category", "production_category"),
        ("employment_status", "employment_status"),
        ("org_category", "org_category"),
        ("org_category_type", "org_category_type"),
        ("work_start_date", _ts("work_start_micros")),
        ("work_end_date", _ts("work_end_micros")),
        ("is_active", _bool("is_active")),
        ("created_at", _ts("_created_micros")),
        ("updated_at", _ts("_updated_micros")),
    ],
    ["_offset", "employee_id", "job_function_id", "primary_skill_id", "production_category", "employment_status",
     "org_category", "org_category_type", "work_start_micros", "work_end_micros", "is_active", "_created_micros",
     "_updated_micros"],
)

STG_INTERVIEWS_HISTORICAL_SQL = _history(
    "interviews",
    "id",
    "interview_id",
    [
        ("offset", "_offset"),
        ("interview_id", "id"),
        ("candidate_type", "candidate_type"),
        ("candidate_id", "candidate_id"),
        ("status", "status"),
        ("interviewer_id", "interviewer_id"),
        ("location", "location"),
        ("logged", _bool("logged")),
        ("media_available", _bool("media_available")),
        ("run_type", "run_type"),
        ("interview_type", "type"),
        ("media_status", "media_status"),
        ("invite_answer_status", "invite_answer_status"),
        ("created_at", _ts("_created_micros")),
        ("updated_at", _ts("_updated_micros")),
    ],
    ["_offset", "id", "candidate_type", "candidate_id", "status", "interviewer_id", "location", "logged",
     "media_available", "run_type", "type", "media_status", "invite_answer_status", "_created_micros",
     "_updated_micros"],
)

STG_JOB_FUNCTIONS_HISTORICAL_SQL = _history(
    "job_functions",
    "job_function_id",
    "job_function_id",
    [
        ("offset", "_offset"),
        ("job_function_id", "job_function_id"),
        ("base_name", "base_name"),
        ("category", "category"),
        ("is_active", _bool("is_active")),
        ("level", "level"),
        ("track", "track"),
        ("seniority_level", "seniority_level"),
        ("seniority_index", "CAST(seniority_index AS INTEGER)"),
        ("created_at", _ts("_created_micros")),
        ("updated_at", _ts("_updated_micros")),
    ],
    ["_offset", "job_function_id", "base_name", "category", "is_active", "level", "track", "seniority_level",
     "seniority_index", "_created_micros", "_updated_micros"],
)

STG_SKILLS_HISTORICAL_SQL = _history(
    "skills",
    "id",
    "skill_id",
    [
        ("offset", "_offset"),
        ("skill_id", "id"),
        ("is_active", _bool("is_active")),
        ("is_primary", _bool("is_primary")),
        ("is_key", _bool("is_key")),
        ("is_key_reason", "is_key_reason"),
        ("skill_type", "type"),
        ("skill_name", "name"),
        ("url", "url"),
        ("parent_skill_id", "parent_id"),
        ("created_at", _ts("_created_micros")),
        ("updated_at", _ts("_updated_micros")),
    ],
    ["_offset", "id", "is_active", "is_primary", "is_key", "is_key_reason", "type", "name", "url", "parent_id",
     "_created_micros", "_updated_micros"],
)


def _latest(history_sql: str) -> str:
    return f"SELECT * FROM ({history_sql}) h WHERE row_valid_to IS NULL"


STG_CANDIDATES_LATEST_SQL = _latest(STG_CANDIDATES_HISTORICAL_SQL)
STG_EMPLOYEES_LATEST_SQL = _latest(STG_EMPLOYEES_HISTORICAL_SQL)
STG_INTERVIEWS_LATEST_SQL = _latest(STG_INTERVIEWS_HISTORICAL_SQL)
STG_JOB_FUNCTIONS_LATEST_SQL = _latest(STG_JOB_FUNCTIONS_HISTORICAL_SQL)
STG_SKILLS_LATEST_SQL = _latest(STG_SKILLS_HISTORICAL_SQL)

DIM_CANDIDATE_SQL = f"""
SELECT CAST("offset" AS BIGINT) AS _offset, candidate_id AS id, primary_skill_id, staffing_status, english_level,
       job_function_id, row_valid_from AS valid_from_datetime, row_valid_to AS valid_to_datetime
FROM ({STG_CANDIDATES_HISTORICAL_SQL}) h"""

DIM_EMPLOYEE_SQL = f"""
SELECT CAST("offset" AS BIGINT) AS _offset, employee_id AS id, job_function_id, primary_skill_id, production_category,
       employment_status, org_category, org_category_type, work_start_date, work_end_date, is_active,
       row_valid_from AS valid_from_datetime, row_valid_to AS valid_to_datetime
FROM ({STG_EMPLOYEES_HISTORICAL_SQL}) h"""

DIM_JOB_FUNCTION_SQL = f"""
SELECT job_function_id AS id, base_name, category, is_active, CAST(level AS INTEGER) AS level, track,
       seniority_level, seniority_index
FROM ({STG_JOB_FUNCTIONS_LATEST_SQL}) l"""

DIM_PRIMARY_SKILL_SQL = f"""
SELECT skill_id AS id, is_active, skill_type AS type, skill_name AS name, url, parent_skill_id AS parent_id
FROM ({STG_SKILLS_LATEST_SQL}) l"""

DIM_DATE_SQL = """
SELECT d AS date, false AS is_holiday, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name, strftime(d, '%b') AS month_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(DATE '2024-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(1461) t(i)) s"""


def _minutes(a: str, b: str) -> str:
    return f"date_diff('minute', {a}, {b})"


RAW_FIRST_INTERVIEW_SQL = """  SELECT * FROM (
    SELECT i.*, ROW_NUMBER() OVER (PARTITION BY id ORDER BY make_timestamp(CAST(_updated_micros AS BIGINT)) ASC NULLS LAST,
        TRY_CAST(_offset AS DECIMAL(38,0)) ASC NULLS FIRST, _file ASC NULLS FIRST, _offset ASC NULLS FIRST,
        id ASC NULLS FIRST, candidate_type ASC NULLS FIRST, candidate_id ASC NULLS FIRST, status ASC NULLS FIRST,
        interviewer_id ASC NULLS FIRST, location ASC NULLS FIRST, logged ASC NULLS FIRST,
        media_available ASC NULLS FIRST, run_type ASC NULLS FIRST, type ASC NULLS FIRST,
        media_status ASC NULLS FIRST, invite_answer_status ASC NULLS FIRST, _created_micros ASC NULLS FIRST,
        _updated_micros ASC NULLS FIRST) AS rn
    FROM interviews i WHERE id IS NOT NULL) x WHERE rn = 1
"""


def history_sql(table: str, source: str) -> str:
    """History of ``table`` (candidates only for now) over a source relation."""
    return STG_CANDIDATES_HISTORICAL_SQL.replace("FROM candidates\n", f"FROM {source}\n")


FCT_INTERVIEW_SQL = f"""
WITH iv AS ({STG_INTERVIEWS_HISTORICAL_SQL}),
raw_first AS ({RAW_FIRST_INTERVIEW_SQL}),
agg AS (
  SELECT interview_id, MIN(created_at) AS created_datetime,
    MAX(CASE WHEN upper(status) = 'DRAFT' THEN updated_at END) AS draft_datetime,
    MAX(CASE WHEN upper(status) = 'REQUESTED' THEN updated_at END) AS requested_datetime,
    MAX(CASE WHEN upper(status) = 'SCHEDULED' THEN updated_at END) AS scheduled_datetime,
    MAX(CASE WHEN upper(status) = 'IN_PROGRESS' THEN updated_at END) AS started_datetime,
    MAX(CASE WHEN upper(status) = 'PENDING_FEEDBACK' THEN updated_at END) AS finished_datetime,
    MAX(CASE WHEN upper(status) = 'COMPLETED' THEN updated_at END) AS feedback_provided_datetime,
    MAX(CASE WHEN upper(status) = 'CANCELLED' THEN updated_at END) AS cancelled_datetime
  FROM iv GROUP BY interview_id
),
cand AS ({STG_CANDIDATES_HISTORICAL_SQL}),
emp AS ({STG_EMPLOYEES_HISTORICAL_SQL})
SELECT f.id, f.candidate_type, CAST(c."offset" AS BIGINT) AS candidate_offset, f.status,
       CAST(e."offset" AS BIGINT) AS interviewer_offset, f.location, {_bool('f.logged')} AS is_logged,
       {_bool('f.media_available')} AS is_media_available, f.run_type, f.type, f.media_status,
       f.invite_answer_status, CAST(a.created_datetime AS DATE) AS created_date, a.created_datetime,
       a.draft_datetime, a.requested_datetime, a.scheduled_datetime, a.started_datetime, a.finished_datetime,
       a.feedback_provided_datetime, a.cancelled_datetime,
       {_minutes('a.started_datetime', 'a.finished_datetime')} AS interview_duration,
       {_minutes('a.finished_datetime', 'a.feedback_provided_datetime')} AS feedback_delay
FROM raw_first f
JOIN agg a ON a.interview_id = f.id
LEFT JOIN cand c ON c.candidate_id = f.candidate_id
  AND c.row_valid_from <= {_ts('f._created_micros')}
  AND (c.row_valid_to IS NULL OR {_ts('f._created_micros')} < c.row_valid_to)
LEFT JOIN emp e ON e.employee_id = f.interviewer_id
  AND e.row_valid_from <= {_ts('f._created_micros')}
  AND (e.row_valid_to IS NULL OR {_ts('f._created_micros')} < e.row_valid_to)"""
