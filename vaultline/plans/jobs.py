"""Runnable jobs of the recruiting warehouse, one per published result.

Every job takes the Spark session and the folder holding the raw logs
(``<name>.parquet`` per table) and returns a DataFrame. Jobs whose result
is a table write it below a fresh folder in the shared checkpoint folder
(``spark.checkpoint.dir``) and return the written table; history models
are published as temporary views over the whole raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.quality import union_all
from vaultline.plans import analytics as A
from vaultline.plans import checks as C
from vaultline.plans import loads as L
from vaultline.plans import published, refresh
from vaultline.plans import schedule_analyses as I
from vaultline.plans import snapshots as S
from vaultline.plans.recruiting import ENTITIES, Recruiting
from vaultline.plans.refresh import landed_rows
from vaultline.sources.landing import read_raw_table
from vaultline.sources.storage import new_run_dir
from vaultline.sources.tables import TableSource

LANDING_TABLE = "landing_lines"


def models(spark: SparkSession, source_dir: str) -> Recruiting:
    return Recruiting.at(spark, source_dir)


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in ``folder`` (fully rebuilt) and
    return the written table, also registered as a temporary view."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out


def _table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return publish(df, new_run_dir(spark, "warehouse"), name)


def _view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


# ----- staging --------------------------------------------------------------
def stg_candidates_historical(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view("stg_candidates_historical", models(spark, source_dir).history("candidates"))


def stg_employees_historical(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view("stg_employees_historical", models(spark, source_dir).history("employees"))


def stg_interviews_historical(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view("stg_interviews_historical", models(spark, source_dir).history("interviews"))


def stg_job_functions_historical(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view("stg_job_functions_historical", models(spark, source_dir).history("job_functions"))


def stg_skills_historical(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view("stg_skills_historical", models(spark, source_dir).history("skills"))


def stg_candidates_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "stg_candidates_latest", models(spark, source_dir).latest("candidates"))


def stg_employees_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "stg_employees_latest", models(spark, source_dir).latest("employees"))


def stg_interviews_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "stg_interviews_latest", models(spark, source_dir).latest("interviews"))


def stg_job_functions_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "stg_job_functions_latest", models(spark, source_dir).latest("job_functions"))


def stg_skills_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "stg_skills_latest", models(spark, source_dir).latest("skills"))


def staging_column_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.staging_column_mapping(models(spark, source_dir))


# ----- marts ----------------------------------------------------------------
def dim_candidate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "dim_candidate", models(spark, source_dir).dim_candidate())


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "dim_employee", models(spark, source_dir).dim_employee())


def dim_job_function(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "dim_job_function", models(spark, source_dir).dim_job_function())


def dim_primary_skill(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "dim_primary_skill", models(spark, source_dir).dim_primary_skill())


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "dim_date", models(spark, source_dir).dim_date())


def fct_interview(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "fct_interview", models(spark, source_dir).fct_interview())


# ----- checks ---------------------------------------------------------------
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_not_null(models(spark, source_dir))


def check_not_null_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_not_null_staged(models(spark, source_dir))


def check_not_null_where(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_not_null_where(models(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_unique(models(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_accepted_values(models(spark, source_dir))


def check_relationships_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_relationships_raw(models(spark, source_dir))


def check_relationships_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_relationships_marts(models(spark, source_dir))


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_expression(models(spark, source_dir))


def check_regex(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_regex(models(spark, source_dir))


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_between(models(spark, source_dir))


def check_length_between(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_length_between(models(spark, source_dir))


def check_column_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_column_type(models(spark, source_dir))


def check_latest_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_latest_duplicates(models(spark, source_dir))


def check_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_status_transitions(models(spark, source_dir))


def check_scd2_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_scd2_integrity(models(spark, source_dir))


def check_duplicate_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_duplicate_offsets(models(spark, source_dir))


def history_overlaps_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.history_overlaps_all_tables(models(spark, source_dir))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.source_freshness(models(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "quality_report", C.quality_report(models(spark, source_dir)))


# ----- analyses -------------------------------------------------------------
def candidates_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.candidates_as_of(models(spark, source_dir))


def candidate_status_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.candidate_status_time(models(spark, source_dir))


def employee_headcount_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.employee_headcount_daily(models(spark, source_dir))


def interview_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interview_funnel_daily(models(spark, source_dir))


def interviewer_workload_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interviewer_workload_monthly(models(spark, source_dir))


def interviewer_profile_at_interview(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interviewer_profile_at_interview(models(spark, source_dir))


def candidate_profile_at_interview(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.candidate_profile_at_interview(models(spark, source_dir))


def interview_as_of_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interview_as_of_gaps(models(spark, source_dir))


def interview_hours_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interview_hours_days(models(spark, source_dir))


def interview_status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interview_status_transition_counts(models(spark, source_dir))


def interview_versions_with_interviewer(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interview_versions_with_interviewer(models(spark, source_dir))


def interview_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interview_volume_anomalies(models(spark, source_dir))


def skill_hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.skill_hierarchy_paths(models(spark, source_dir))


def skill_interview_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.skill_interview_rollup(models(spark, source_dir))


def batch_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.batch_load_summary(models(spark, source_dir))


def late_arriving_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.late_arriving_rows(models(spark, source_dir))


def latest_candidates_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.latest_candidates_changes(models(spark, source_dir))


def dedup_by_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dedup_by_offset(models(spark, source_dir))


def scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.scd2_history(models(spark, source_dir))


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.point_in_time_join(models(spark, source_dir))


def expected_rows_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.expected_rows_diff(models(spark, source_dir))


def attribute_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.attribute_change_log(models(spark, source_dir))


def batch_defects(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.batch_defects(models(spark, source_dir))


def interview_time_to_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.interview_time_to_fill(models(spark, source_dir))


def interviewer_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.interviewer_double_bookings(models(spark, source_dir))


def interview_to_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.interview_to_staffing(models(spark, source_dir))


def interview_figures_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.interview_figures_by_load(models(spark, source_dir))


def column_profile_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.column_profile_by_batch(models(spark, source_dir))


# ----- loads and snapshots ---------------------------------------------------
def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableSource(spark, source_dir).table(LANDING_TABLE)


def csv_header_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.csv_header_schema(_landing(spark, source_dir))


def quarantine_malformed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.quarantine_malformed_rows(spark, _landing(spark, source_dir), new_run_dir(spark, "warehouse"))


def ingest_landing_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.ingest_landing_folders(spark, _landing(spark, source_dir), new_run_dir(spark, "warehouse"))


def snap_interviews(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Interview snapshot. With the ``store`` of an earlier call, only batch
    files that it has not applied are run."""
    return S.snap_interviews(models(spark, source_dir), store or new_run_dir(spark, "snapshots"))


def rebuild_snap_interviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, "snap_interviews", S.rebuild_snap_interviews(models(spark, source_dir)))


def snapshot_candidates(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    return S.snapshot_candidates(models(spark, source_dir), store or new_run_dir(spark, "snapshots"))


def snapshot_hard_deletes(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    return S.snapshot_hard_deletes(models(spark, source_dir), store or new_run_dir(spark, "snapshots"))


def resume_interview_snapshot(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Continue the interview snapshot with landed files, and list what each
    of them changed. With the ``warehouse`` of an earlier call, only new
    files are applied."""
    r = models(spark, source_dir)
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    L.ingest_landing_folders(spark, _landing(spark, source_dir), warehouse)
    return S.resume_interview_snapshot(r, landed_rows(r, warehouse, "interviews"), f"{warehouse}/snapshots/interviews")


def candidate_pipeline_snapshot_diff(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    return S.candidate_pipeline_snapshot_diff(models(spark, source_dir), store or new_run_dir(spark, "snapshots"))


# ----- the whole warehouse ---------------------------------------------------
def publish_models(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every model under its lasting name, and list them as another
    session sees them."""
    return published.publish_models(models(spark, source_dir), warehouse or new_run_dir(spark, "warehouse"))


def refresh_from_landing(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Carry the warehouse forward with landed files, and list each entity
    whose current version changed. Files that ``warehouse`` has loaded before
    are not loaded again."""
    return refresh.refresh_from_landing(models(spark, source_dir), _landing(spark, source_dir), warehouse or new_run_dir(spark, "warehouse"))


def warehouse_refresh(spark: SparkSession, source_dir: str, as_of: str = C.TODAY + " 00:00:00") -> DataFrame:
    """Load landed files, then rebuild and check the whole warehouse.

    Landed rows are appended to the raw logs they belong to; histories,
    latest tables, dimensions, the fact and one snapshot run are rebuilt
    from the combined logs and written as tables; the quality report and
    freshness grades are written last. Returns one row per written table
    with its row count.
    """
    run = new_run_dir(spark, "refresh")
    base = models(spark, source_dir)
    summary = L.ingest_landing_folders(spark, _landing(spark, source_dir), run)
    landed = {}
    loaded = {row["table_name"] for row in summary.select("table_name").distinct().collect()}  # one per landing folder
    for t in sorted(loaded & set(ENTITIES)):
        raw = base.raw(t)
        new = read_raw_table(spark, L.raw_root(run), t)
        cols = [F.col(c) if c in new.columns else F.lit(None).cast("string").alias(c) for c in raw.columns]
        landed[t] = raw.unionByName(new.select(*cols))
    r = base.with_raw(landed).persisted()
    marts = f"{run}/marts"
    written = {"ingest_summary": summary}
    for t in ("candidates", "employees", "interviews", "job_functions", "skills"):
        written[f"stg_{t}_historical"] = publish(r.history(t), marts, f"stg_{t}_historical")
        written[f"stg_{t}_latest"] = publish(r.latest(t), marts, f"stg_{t}_latest")
    for name in ("dim_candidate", "dim_employee", "dim_job_function", "dim_primary_skill", "dim_date", "fct_interview"):
        written[name] = publish(getattr(r, name)(), marts, name)
    written["snap_interviews"] = S.run_snapshot(
        spark, f"{run}/snapshots/snap_interviews", "000000", S.interview_rows_by_offset(r.raw("interviews")),
        "_offset", "updated_at", as_of, True,
    )
    written["quality_report"] = publish(C.quality_report(r), marts, "quality_report")
    written["source_freshness"] = publish(C.source_freshness(r, as_of), marts, "source_freshness")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in written.items()]
    return union_all(counts)
