"""Publishing models, refreshing from landed files, and change-only snapshots.

All candidates and interviews in the tests are made up.
"""

from pyspark.sql import functions as F

from tests.fixtures import employee, interview, micros, models
from vaultline.plans import jobs
from vaultline.plans.analytics import attribute_change_log
from vaultline.plans.recruiting import ENTITIES


def test_models_are_read_by_name_and_replaced(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = {(r["layer"], r["model"]): (r["column_count"], r["row_count"]) for r in jobs.publish_models(spark, root, scratch).collect()}
    assert len(first) == 17 and first["marts", "dim_date"] == (11, 1461)
    reader = spark.newSession().table("marts.fct_interview")  # still on the first version
    second = {(r["layer"], r["model"]): (r["column_count"], r["row_count"]) for r in jobs.publish_models(spark, root, scratch).collect()}
    assert second == first and reader.count() == first["marts", "fct_interview"][1]
    fact = jobs.models(spark, root).fct_interview()
    assert spark.newSession().table("marts.fct_interview").exceptAll(fact).isEmpty()


def _last_versions(spark, root, landed):
    """Per entity its newest row, by plain Python over base and landed rows."""
    out = {}
    for table, entity in ENTITIES.items():
        rows = [r.asDict() for r in spark.read.parquet(f"{root}/{table}.parquet").collect()] + landed.get(table, [])
        for r in sorted(rows, key=lambda r: (r["_updated_micros"] is None, int(r["_updated_micros"] or 0), int(r["_offset"]), r["_file"])):
            if r[entity.source_key] is not None:
                out[table, r[entity.source_key]] = {k: v for k, v in r.items() if k != "_file"}
    return out


def test_refresh_lists_entities_with_a_new_current_version(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    got = {(r["table_name"], r["entity_key"]): (r["change"], r["old_offset"], r["new_offset"])
           for r in jobs.refresh_from_landing(spark, root, scratch).collect()}
    landed = {t: [r.asDict() for r in jobs.landed_rows(jobs.models(spark, root), scratch, t).collect()] for t in ENTITIES}
    before, after = _last_versions(spark, root, {}), _last_versions(spark, root, landed)
    want = {k: ("replaced" if k in before else "added", before.get(k, {}).get("_offset"), v["_offset"]) for k, v in after.items() if before.get(k) != v}
    assert got == want and got
    assert spark.newSession().table("staging.stg_candidates_latest").where(F.col("offset").startswith("9000")).count() > 0
    assert spark.table("staging.staging_config").where("fault is not null").count() == 0
    assert jobs.refresh_from_landing(spark, root, scratch).count() == 0


def _in(day, rows):
    return [r | {"_file": f"candidates_{day}.csv"} for r in rows]


def test_change_log_lists_each_differing_attribute(spark):
    rows = [
        interview(1, "i1", "DRAFT", "2024-01-01"), interview(2, "i1", "DRAFT", "2024-01-02"), interview(4, "i2", "DRAFT", "2024-01-01"),
        interview(3, "i1", "draft", "2024-01-03", logged="0", location=None), interview(5, None, "COMPLETED", "2024-01-04"),
    ]
    people = [employee(1, "e1", "2024-01-01"), employee(2, "e1", "2024-01-02", work_end_micros=micros("2024-03-10 02:30:00.5"))]
    r = models(spark, interviews=rows, employees=people)
    got = sorted(tuple(x) for x in attribute_change_log(r, ["interviews", "employees"]).drop("changed_at").collect())
    assert got == [
        ("employees", "e1", "2", "work_end_date", None, "2024-03-10 02:30:00.500000"),
        ("interviews", "i1", "3", "location", "ZOOM", None),
        ("interviews", "i1", "3", "logged", "true", "false"),
        ("interviews", "i1", "3", "status", "DRAFT", "draft"),
    ]
