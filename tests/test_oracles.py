"""Spark models against reference SQL run by DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same, duck
from vaultline.plans import recruiting_sql as S
from vaultline.plans.recruiting import Recruiting

MODELS = [
    ("history:candidates", "STG_CANDIDATES_HISTORICAL_SQL"),
    ("history:employees", "STG_EMPLOYEES_HISTORICAL_SQL"),
    ("history:interviews", "STG_INTERVIEWS_HISTORICAL_SQL"),
    ("history:job_functions", "STG_JOB_FUNCTIONS_HISTORICAL_SQL"),
    ("history:skills", "STG_SKILLS_HISTORICAL_SQL"),
    ("latest:candidates", "STG_CANDIDATES_LATEST_SQL"),
    ("latest:interviews", "STG_INTERVIEWS_LATEST_SQL"),
    ("dim_candidate", "DIM_CANDIDATE_SQL"),
    ("dim_employee", "DIM_EMPLOYEE_SQL"),
    ("dim_job_function", "DIM_JOB_FUNCTION_SQL"),
    ("dim_primary_skill", "DIM_PRIMARY_SKILL_SQL"),
    ("dim_date", "DIM_DATE_SQL"),
    ("fct_interview", "FCT_INTERVIEW_SQL"),
]


def _build(r: Recruiting, name: str):
    if ":" in name:
        kind, table = name.split(":")
        return getattr(r, kind)(table)
    return getattr(r, name)()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", MODELS)
def test_model_matches_reference_sql(spark, data_dir, scale, name, sql):
    if scale == "odd":
        # The small copy with odd rows lives beside the scale folders.
        folder = f"{data_dir}/odd"
    else:
        folder = f"{data_dir}/{scale}"
    r = Recruiting.at(spark, folder, hot_key_rows=50)
    assert_same(_build(r, name), duck(folder), getattr(S, sql), name)


def _sql_constants():
    from vaultline.plans import analytics_sql, checks_sql, snapshots_sql

    out = []
    for module in (checks_sql, analytics_sql, snapshots_sql):
        for name in dir(module):
            if name.endswith("_SQL") and name.isupper() and not name.startswith("INTERVIEW_PREVIOUS"):
                out.append((name[:-4].lower(), getattr(module, name)))
    return out


@pytest.mark.parametrize("job,sql", _sql_constants(), ids=[n for n, _ in _sql_constants()])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    from vaultline.plans import jobs

    folder = f"{data_dir}/sf0.001"
    assert_same(getattr(jobs, job)(spark, folder), duck(folder), sql, job)
