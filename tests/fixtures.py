"""Small raw logs built by the tests, in the shape of the landed logs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vaultline.plans.recruiting import Recruiting

# Column mapping of the recruiting logs: table, raw column, target column, type.
MAPPING = {
    "CANDIDATES": [
        ("_offset", "offset", "VARCHAR(100)"), ("candidate_id", "candidate_id", "VARCHAR(100)"),
        ("primary_skill_id", "primary_skill_id", "VARCHAR(100)"), ("staffing_status", "staffing_status", "VARCHAR(100)"),
        ("english_level", "english_level", "VARCHAR(50)"), ("job_function_id", "job_function_id", "VARCHAR(100)"),
        ("_created_micros", "created_at", "TIMESTAMP_NTZ"), ("_updated_micros", "updated_at", "TIMESTAMP_NTZ"),
    ],
    "EMPLOYEES": [
        ("_offset", "offset", "VARCHAR(100)"), ("employee_id", "employee_id", "VARCHAR(100)"),
        ("job_function_id", "job_function_id", "VARCHAR(100)"), ("primary_skill_id", "primary_skill_id", "VARCHAR(100)"),
        ("production_category", "production_category", "VARCHAR(100)"),
        ("employment_status", "employment_status", "VARCHAR(100)"), ("org_category", "org_category", "VARCHAR(100)"),
        ("org_category_type", "org_category_type", "VARCHAR(100)"), ("work_start_micros", "work_start_date", "TIMESTAMP_NTZ"),
        ("work_end_micros", "work_end_date", "TIMESTAMP_NTZ"), ("is_active", "is_active", "BOOLEAN"),
        ("_created_micros", "created_at", "TIMESTAMP_NTZ"), ("_updated_micros", "updated_at", "TIMESTAMP_NTZ"),
    ],
    "INTERVIEWS": [
        ("_offset", "offset", "VARCHAR(100)"), ("id", "interview_id", "VARCHAR(100)"),
        ("candidate_type", "candidate_type", "VARCHAR(100)"), ("candidate_id", "candidate_id", "VARCHAR(100)"),
        ("status", "status", "VARCHAR(100)"), ("interviewer_id", "interviewer_id", "VARCHAR(100)"),
        ("location", "location", "VARCHAR(100)"), ("logged", "logged", "BOOLEAN"),
        ("media_available", "media_available", "BOOLEAN"), ("run_type", "run_type", "VARCHAR(100)"),
        ("type", "interview_type", "VARCHAR(100)"), ("media_status", "media_status", "VARCHAR(100)"),
        ("invite_answer_status", "invite_answer_status", "VARCHAR(100)"),
        ("_created_micros", "created_at", "TIMESTAMP_NTZ"), ("_updated_micros", "updated_at", "TIMESTAMP_NTZ"),
    ],
}

RAW_COLUMNS = {t.lower(): [raw for raw, _, _ in cols] + ["_file"] for t, cols in MAPPING.items()}


def mapping_df(spark: SparkSession) -> DataFrame:
    rows = []
    for table, cols in MAPPING.items():
        # Table names deliberately in mixed case: matching ignores case.
        name = table if table != "EMPLOYEES" else "Employees "
        for i, (raw, target, typ) in enumerate(cols, start=1):
            rows.append((name, raw, target, typ, Decimal(i)))
    return spark.createDataFrame(
        rows, "raw_table_name string, raw_column_name string, target_column_name string, target_data_type string, "
        "target_order_num decimal(10,0)"
    )


def micros(text: str | None) -> str | None:
    """Epoch microseconds of an ISO instant, as text."""
    if text is None:
        return None
    t = dt.datetime.fromisoformat(text)
    return str((t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))


def raw_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    cols = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def models(spark: SparkSession, **tables: list[dict]) -> Recruiting:
    frames = {"staging_config": mapping_df(spark)}
    for t in ("candidates", "employees", "interviews"):
        frames[t] = raw_df(spark, t, tables.get(t, []))
    return Recruiting(spark, frames.__getitem__)


def interview(offset, iid, status, updated, created="2024-01-01 08:00:00", cand="c1", emp="e1", **extra) -> dict:
    row = {
        "_offset": str(offset), "id": iid, "candidate_type": "EXTERNAL", "candidate_id": cand, "status": status,
        "interviewer_id": emp, "location": "ZOOM", "logged": "true", "media_available": "FALSE", "run_type": "ONLINE",
        "type": "TECHNICAL", "media_status": "NONE", "invite_answer_status": "ACCEPTED",
        "_created_micros": micros(created), "_updated_micros": micros(updated), "_file": "interviews_1.csv",
    }
    row.update(extra)
    return row


def candidate(offset, cid, updated, created="2023-12-01 00:00:00", **extra) -> dict:
    row = {
        "_offset": str(offset), "candidate_id": cid, "primary_skill_id": "s1", "staffing_status": "Available",
        "english_level": "B2", "job_function_id": "j1", "_created_micros": micros(created),
        "_updated_micros": micros(updated), "_file": "candidates_1.csv",
    }
    row.update(extra)
    return row


def employee(offset, eid, updated, created="2023-12-01 00:00:00", **extra) -> dict:
    row = {
        "_offset": str(offset), "employee_id": eid, "job_function_id": "j1", "primary_skill_id": "s1",
        "production_category": "Billable", "employment_status": "Contractor", "org_category": "Delivery",
        "org_category_type": "Engineering", "work_start_micros": micros("2020-01-01 00:00:00"), "work_end_micros": None,
        "is_active": "true", "_created_micros": micros(created), "_updated_micros": micros(updated),
        "_file": "employees_1.csv",
    }
    row.update(extra)
    return row
