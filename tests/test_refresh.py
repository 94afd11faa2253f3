"""The whole-warehouse refresh writes every table."""

from vaultline.plans import jobs


def test_refresh_writes_every_table(spark, data_dir):
    out = {r["table_name"]: r["rows"] for r in jobs.warehouse_refresh(spark, f"{data_dir}/sf0.001").collect()}
    for t in ("candidates", "employees", "interviews", "job_functions", "skills"):
        assert out[f"stg_{t}_historical"] >= out[f"stg_{t}_latest"] > 0
    for name in ("dim_candidate", "dim_employee", "dim_job_function", "dim_primary_skill", "fct_interview",
                 "snap_interviews", "quality_report"):
        assert out[name] > 0
    assert out["dim_date"] == 1461 and out["source_freshness"] == 5
    # Landed rows join the logs: the history holds more rows than the raw log alone.
    raw_only = jobs.models(spark, f"{data_dir}/sf0.001").history("interviews").count()
    assert out["stg_interviews_historical"] > raw_only
