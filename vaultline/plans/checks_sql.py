"""Reference SQL (DuckDB dialect) for the data-quality jobs.

Self-contained queries over the raw tables registered as views under their
own names; tests compare them with the Spark jobs. Pairwise checks are
written as plain self joins here, which is fine for test-sized tables.
"""

from __future__ import annotations

from vaultline.plans import recruiting_sql as R


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures "
        f"FROM {t}"
        for t, key in (
            ("candidates", "candidate_id"), ("employees", "employee_id"), ("interviews", "id"),
            ("job_functions", "job_function_id"), ("skills", "id"),
        )
        for c in ("_offset", key, "_updated_micros")
    ]
)

CHECK_NOT_NULL_WHERE_SQL = f"""
SELECT "offset", candidate_id, staffing_status FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) h
WHERE primary_skill_id IS NULL AND staffing_status IS NOT NULL AND staffing_status <> 'Inactive'"""

CHECK_REGEX_SQL = f"""
SELECT 'stg_candidates_historical' AS model, "offset", candidate_id AS value
FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) h WHERE NOT regexp_full_match(candidate_id, '[A-Za-z0-9_-]+')
UNION ALL
SELECT 'stg_employees_historical', "offset", employee_id
FROM ({R.STG_EMPLOYEES_HISTORICAL_SQL}) h WHERE NOT regexp_full_match(employee_id, '[A-Za-z0-9_-]+')"""

CHECK_BETWEEN_SQL = f"""
SELECT 'stg_employees_historical' AS model, 'work_start_date' AS column_name, "offset", employee_id AS entity_key
FROM ({R.STG_EMPLOYEES_HISTORICAL_SQL}) h
WHERE NOT (work_start_date BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2026-01-15 00:00:00')
UNION ALL
SELECT 'stg_job_functions_historical', 'seniority_index', "offset", job_function_id
FROM ({R.STG_JOB_FUNCTIONS_HISTORICAL_SQL}) h WHERE NOT (seniority_index BETWEEN 0 AND 100)"""

CHECK_LENGTH_BETWEEN_SQL = f"""
SELECT 'stg_job_functions_historical' AS model, 'base_name' AS column_name, "offset", base_name AS value,
       CAST(length(base_name) AS INTEGER) AS length
FROM ({R.STG_JOB_FUNCTIONS_HISTORICAL_SQL}) h WHERE NOT (length(base_name) BETWEEN 2 AND 200)
UNION ALL
SELECT 'stg_skills_historical', 'skill_name', "offset", skill_name, CAST(length(skill_name) AS INTEGER)
FROM ({R.STG_SKILLS_HISTORICAL_SQL}) h WHERE NOT (length(skill_name) BETWEEN 1 AND 200)"""


def _accepted(model: str, history_sql: str, column: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS record_count FROM ({history_sql}) h "
        f"WHERE {column} IS NOT NULL AND CAST({column} AS VARCHAR) NOT IN ({listed}) GROUP BY 1, 2, 3"
    )


CHECK_ACCEPTED_VALUES_SQL = _union(
    [
        _accepted("stg_candidates_historical", R.STG_CANDIDATES_HISTORICAL_SQL, "staffing_status",
                  ["Available", "Staffed", "Inactive", "On Leave"]),
        _accepted("stg_candidates_historical", R.STG_CANDIDATES_HISTORICAL_SQL, "english_level",
                  ["A1", "A2", "B1", "B2", "C1", "C2", "Native"]),
        _accepted("stg_candidates_historical", R.STG_CANDIDATES_HISTORICAL_SQL, "row_is_active", ["0", "1"]),
        _accepted("stg_employees_historical", R.STG_EMPLOYEES_HISTORICAL_SQL, "employment_status",
                  ["Full-time employee", "Part-time employee", "Contractor", "Terminated"]),
        _accepted("stg_employees_historical", R.STG_EMPLOYEES_HISTORICAL_SQL, "is_active", ["true", "false"]),
        _accepted("stg_interviews_historical", R.STG_INTERVIEWS_HISTORICAL_SQL, "location",
                  ["MS_TEAMS", "ZOOM", "IN_PERSON", "PHONE", "GOOGLE_MEET"]),
        _accepted("stg_interviews_historical", R.STG_INTERVIEWS_HISTORICAL_SQL, "logged", ["true", "false"]),
        _accepted("stg_job_functions_historical", R.STG_JOB_FUNCTIONS_HISTORICAL_SQL, "category",
                  ["Delivery", "Sales", "Support", "Other", "Management"]),
        _accepted("stg_job_functions_historical", R.STG_JOB_FUNCTIONS_HISTORICAL_SQL, "is_active", ["true", "false"]),
        _accepted("stg_skills_historical", R.STG_SKILLS_HISTORICAL_SQL, "is_active", ["true", "false"]),
        _accepted("stg_skills_historical", R.STG_SKILLS_HISTORICAL_SQL, "is_primary", ["true", "false"]),
    ]
)


def _orphans(child_name: str, child_sql: str, column: str, parent_sql: str, parent_column: str) -> str:
    return (
        f"SELECT '{child_name}' AS child, '{column}' AS column_name, CAST(c.{column} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS record_count FROM {child_sql} c "
        f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent_sql} p WHERE p.{parent_column} = c.{column}) "
        f"GROUP BY 1, 2, 3"
    )


CHECK_RELATIONSHIPS_RAW_SQL = _union(
    [
        _orphans("candidates", "candidates", "primary_skill_id", "skills", "id"),
        _orphans("candidates", "candidates", "job_function_id", "job_functions", "job_function_id"),
        _orphans("employees", "employees", "job_function_id", "job_functions", "job_function_id"),
        _orphans("employees", "employees", "primary_skill_id", "skills", "id"),
        _orphans("interviews", "interviews", "candidate_id", "candidates", "candidate_id"),
        _orphans("interviews", "interviews", "interviewer_id", "employees", "employee_id"),
        _orphans("skills", "skills", "parent_id", "skills", "id"),
    ]
)


def _sub(sql: str) -> str:
    return f"({sql})"


CHECK_RELATIONSHIPS_MARTS_SQL = _union(
    [
        _orphans("stg_skills_historical", _sub(R.STG_SKILLS_HISTORICAL_SQL), "parent_skill_id",
                 _sub(R.STG_SKILLS_HISTORICAL_SQL), "skill_id"),
        _orphans("dim_candidate", _sub(R.DIM_CANDIDATE_SQL), "primary_skill_id", _sub(R.DIM_PRIMARY_SKILL_SQL), "id"),
        _orphans("dim_employee", _sub(R.DIM_EMPLOYEE_SQL), "primary_skill_id", _sub(R.DIM_PRIMARY_SKILL_SQL), "id"),
        _orphans("dim_candidate", _sub(R.DIM_CANDIDATE_SQL), "job_function_id", _sub(R.DIM_JOB_FUNCTION_SQL), "id"),
        _orphans("dim_employee", _sub(R.DIM_EMPLOYEE_SQL), "job_function_id", _sub(R.DIM_JOB_FUNCTION_SQL), "id"),
        _orphans("fct_interview", _sub(R.FCT_INTERVIEW_SQL), "candidate_offset", _sub(R.DIM_CANDIDATE_SQL), "_offset"),
        _orphans("fct_interview", _sub(R.FCT_INTERVIEW_SQL), "interviewer_offset", _sub(R.DIM_EMPLOYEE_SQL), "_offset"),
        _orphans("fct_interview", _sub(R.FCT_INTERVIEW_SQL), "created_date", _sub(R.DIM_DATE_SQL), "date"),
    ]
)


def _repeated(model: str, sql: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS record_count FROM ({sql}) m WHERE {column} IS NOT NULL "
        f"GROUP BY 1, 2, 3 HAVING count(*) > 1"
    )


CHECK_UNIQUE_SQL = _union(
    [
        _repeated("stg_candidates_latest", R.STG_CANDIDATES_LATEST_SQL, "candidate_id"),
        _repeated("stg_employees_latest", R.STG_EMPLOYEES_LATEST_SQL, "employee_id"),
        _repeated("stg_interviews_latest", R.STG_INTERVIEWS_LATEST_SQL, "interview_id"),
        _repeated("stg_job_functions_latest", R.STG_JOB_FUNCTIONS_LATEST_SQL, "job_function_id"),
        _repeated("stg_skills_latest", R.STG_SKILLS_LATEST_SQL, "skill_id"),
        _repeated("dim_job_function", R.DIM_JOB_FUNCTION_SQL, "id"),
        _repeated("dim_primary_skill", R.DIM_PRIMARY_SKILL_SQL, "id"),
        _repeated("dim_date", R.DIM_DATE_SQL, "date"),
        _repeated("fct_interview", R.FCT_INTERVIEW_SQL, "id"),
    ]
)

CHECK_EXPRESSION_SQL = f"""
SELECT 'stg_candidates_historical' AS model, 'offset_non_negative' AS rule, "offset", candidate_id AS entity_key
FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) h WHERE NOT (TRY_CAST("offset" AS DECIMAL(38,0)) >= 0)
UNION ALL
SELECT 'stg_candidates_historical', 'updated_after_created', "offset", candidate_id
FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) h WHERE NOT (updated_at >= created_at)
UNION ALL
SELECT 'stg_candidates_latest', 'latest_is_active', "offset", candidate_id
FROM ({R.STG_CANDIDATES_LATEST_SQL}) h WHERE NOT (row_is_active = 1)
UNION ALL
SELECT 'stg_candidates_latest', 'latest_open_end', "offset", candidate_id
FROM ({R.STG_CANDIDATES_LATEST_SQL}) h WHERE NOT (row_valid_to IS NULL)
UNION ALL
SELECT 'stg_employees_historical', 'work_end_after_start', "offset", employee_id
FROM ({R.STG_EMPLOYEES_HISTORICAL_SQL}) h WHERE work_end_date IS NOT NULL AND NOT (work_end_date >= work_start_date)
UNION ALL
SELECT 'stg_employees_historical', 'updated_after_created', "offset", employee_id
FROM ({R.STG_EMPLOYEES_HISTORICAL_SQL}) h WHERE NOT (updated_at >= created_at)"""

CHECK_LATEST_DUPLICATES_SQL = f"""
SELECT candidate_id, CAST(count(*) AS BIGINT) AS record_count FROM ({R.STG_CANDIDATES_LATEST_SQL}) l
GROUP BY candidate_id HAVING count(*) > 1"""

INTERVIEW_COLUMNS = ["_offset", "id", "candidate_type", "candidate_id", "status", "interviewer_id", "location", "logged",
                     "media_available", "run_type", "type", "media_status", "invite_answer_status", "_created_micros",
                     "_updated_micros"]
INTERVIEW_ORDER = (
    "make_timestamp(CAST(_updated_micros AS BIGINT)) ASC NULLS LAST, TRY_CAST(_offset AS DECIMAL(38,0)) ASC NULLS FIRST, "
    "_file ASC NULLS FIRST, " + ", ".join(f"{c} ASC NULLS FIRST" for c in INTERVIEW_COLUMNS)
)
INTERVIEW_PREVIOUS_SQL = f"""
SELECT id AS interview_id, LAG(status) OVER (PARTITION BY id ORDER BY {INTERVIEW_ORDER}) AS previous_status, status,
       make_timestamp(CAST(_updated_micros AS BIGINT)) AS updated_at
FROM interviews WHERE id IS NOT NULL"""

CHECK_STATUS_TRANSITIONS_SQL = f"""
SELECT interview_id, previous_status, status, updated_at FROM ({INTERVIEW_PREVIOUS_SQL}) p
WHERE (previous_status = 'COMPLETED' AND status IN ('DRAFT', 'REQUESTED', 'SCHEDULED', 'IN_PROGRESS'))
   OR (previous_status = 'CANCELLED' AND status <> 'CANCELLED')"""

CHECK_DUPLICATE_OFFSETS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, _offset AS \"offset\", CAST(count(*) AS BIGINT) AS record_count, "
        f"CAST(count(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in cols)})) AS BIGINT) AS variants "
        f"FROM {t} GROUP BY _offset HAVING count(*) > 1"
        for t, cols in (
            ("candidates", ["_offset", "candidate_id", "primary_skill_id", "staffing_status", "english_level",
                            "job_function_id", "_created_micros", "_updated_micros"]),
            ("employees", ["_offset", "employee_id", "job_function_id", "primary_skill_id", "production_category",
                           "employment_status", "org_category", "org_category_type", "work_start_micros",
                           "work_end_micros", "is_active", "_created_micros", "_updated_micros"]),
            ("interviews", ["_offset", "id", "candidate_type", "candidate_id", "status", "interviewer_id", "location",
                            "logged", "media_available", "run_type", "type", "media_status", "invite_answer_status",
                            "_created_micros", "_updated_micros"]),
            ("job_functions", ["_offset", "job_function_id", "base_name", "category", "is_active", "level", "track",
                               "seniority_level", "seniority_index", "_created_micros", "_updated_micros"]),
            ("skills", ["_offset", "id", "is_active", "is_primary", "is_key", "is_key_reason", "type", "name", "url",
                        "parent_id", "_created_micros", "_updated_micros"]),
        )
    ]
)


def _pairs(table: str, sql: str, key: str, empty_overlaps: bool) -> str:
    end = "coalesce({}.row_valid_to, TIMESTAMP '9999-12-31 00:00:00')"
    cond = ""
    if not empty_overlaps:
        cond = f" AND a.row_valid_from < {end.format('a')} AND b.row_valid_from < {end.format('b')}"
    return (
        f"SELECT '{table}' AS table_name, a.{key} AS entity_key, a.\"offset\" AS offset_a, b.\"offset\" AS offset_b "
        f"FROM (SELECT * FROM ({sql}) s) a JOIN (SELECT * FROM ({sql}) s) b ON a.{key} = b.{key} "
        f"AND a.\"offset\" <> b.\"offset\" AND a.row_valid_from < {end.format('b')} "
        f"AND {end.format('a')} > b.row_valid_from{cond}"
    )


CHECK_SCD2_INTEGRITY_SQL = f"""
SELECT 'overlapping' AS error_type, entity_key AS candidate_id
FROM ({_pairs('candidates', R.STG_CANDIDATES_HISTORICAL_SQL, 'candidate_id', True)}) p
UNION ALL
SELECT 'invalid_flag', candidate_id FROM ({R.STG_CANDIDATES_HISTORICAL_SQL}) h
WHERE (row_valid_to IS NULL AND row_is_active IS DISTINCT FROM 1)
   OR (row_valid_to IS NOT NULL AND row_is_active IS DISTINCT FROM 0)"""

HISTORY_OVERLAPS_ALL_TABLES_SQL = _union(
    [
        _pairs("candidates", R.STG_CANDIDATES_HISTORICAL_SQL, "candidate_id", False),
        _pairs("employees", R.STG_EMPLOYEES_HISTORICAL_SQL, "employee_id", False),
        _pairs("interviews", R.STG_INTERVIEWS_HISTORICAL_SQL, "interview_id", False),
        _pairs("job_functions", R.STG_JOB_FUNCTIONS_HISTORICAL_SQL, "job_function_id", False),
        _pairs("skills", R.STG_SKILLS_HISTORICAL_SQL, "skill_id", False),
    ]
)


def _fresh(table: str, warn: int, error: int) -> str:
    newest = "max(make_timestamp(CAST(_updated_micros AS BIGINT)))"
    age = f"date_diff('microsecond', {newest}, TIMESTAMP '2026-01-15 00:00:00')"
    return (
        f"SELECT '{table}' AS table_name, {newest} AS max_loaded_at, {warn} AS warn_after_hours, "
        f"{error} AS error_after_hours, CASE WHEN {newest} IS NULL OR {age} > {error} * 3600000000 THEN 'error' "
        f"WHEN {age} > {warn} * 3600000000 THEN 'warn' ELSE 'pass' END AS status FROM {table}"
    )


SOURCE_FRESHNESS_SQL = _union(
    [
        _fresh("candidates", 12000, 14400),
        _fresh("employees", 12000, 14400),
        _fresh("interviews", 500, 600),
        _fresh("job_functions", 12000, 14400),
        _fresh("skills", 5760, 11520),
    ]
)


def _nulls(model: str, sql: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{model}' AS model, '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) "
        f"AS failures FROM ({sql}) m"
        for c in columns
    )


_STAGED = {
    "candidates": ("candidate_id", R.STG_CANDIDATES_HISTORICAL_SQL, R.STG_CANDIDATES_LATEST_SQL,
                   ["offset", "candidate_id", "created_at", "updated_at", "row_valid_from"]),
    "employees": ("employee_id", R.STG_EMPLOYEES_HISTORICAL_SQL, R.STG_EMPLOYEES_LATEST_SQL,
                  ["offset", "employee_id", "created_at", "updated_at", "is_active"]),
    "interviews": ("interview_id", R.STG_INTERVIEWS_HISTORICAL_SQL, R.STG_INTERVIEWS_LATEST_SQL,
                   ["offset", "interview_id", "created_at", "updated_at", "candidate_id"]),
    "job_functions": ("job_function_id", R.STG_JOB_FUNCTIONS_HISTORICAL_SQL, R.STG_JOB_FUNCTIONS_LATEST_SQL,
                      ["offset", "job_function_id", "base_name", "is_active"]),
    "skills": ("skill_id", R.STG_SKILLS_HISTORICAL_SQL, R.STG_SKILLS_LATEST_SQL,
               ["offset", "skill_id", "is_active", "skill_name"]),
}

CHECK_NOT_NULL_STAGED_SQL = "\nUNION ALL\n".join(
    [
        part
        for t, (key, hist, latest, cols) in _STAGED.items()
        for part in (_nulls(f"stg_{t}_historical", hist, cols), _nulls(f"stg_{t}_latest", latest, [key]))
    ]
    + [
        _nulls("dim_candidate", R.DIM_CANDIDATE_SQL, ["id"]),
        _nulls("dim_employee", R.DIM_EMPLOYEE_SQL, ["id"]),
        _nulls("dim_job_function", R.DIM_JOB_FUNCTION_SQL, ["id"]),
        _nulls("dim_primary_skill", R.DIM_PRIMARY_SKILL_SQL, ["id"]),
        _nulls("fct_interview", R.FCT_INTERVIEW_SQL, ["id"]),
        _nulls("dim_date", R.DIM_DATE_SQL, ["date"]),
        _nulls("staging_config", "SELECT * FROM staging_config",
               ["raw_table_name", "raw_column_name", "target_column_name", "target_data_type", "target_order_num"]),
    ]
)
