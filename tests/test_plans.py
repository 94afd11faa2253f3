"""Properties of the physical plans and of results across partitionings."""

import pytest

from vaultline.plans import analytics as A
from vaultline.plans import checks as C
from vaultline.plans.recruiting import Recruiting

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda r: r.history("interviews"),
        lambda r: r.fct_interview(),
        lambda r: C.check_scd2_integrity(r),
        lambda r: A.interview_versions_with_interviewer(r),
        lambda r: A.employee_headcount_daily(r),
        lambda r: A.late_arriving_rows(r),
    ],
    ids=["history", "fact", "scd2_integrity", "as_of_join", "headcount", "late_rows"],
)
def test_no_python_and_no_pairwise_joins(spark, data_dir, build):
    plan = _plan(build(Recruiting.at(spark, f"{data_dir}/sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan


def test_scan_prunes_columns(spark, data_dir):
    r = Recruiting.at(spark, f"{data_dir}/sf0.001")
    plan = _plan(A.interview_hours_days(r))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("candidate_type" not in line for line in scan)


def _canon(df):
    return sorted(tuple(repr(v) for v in row) for row in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base_hist = _canon(Recruiting.at(spark, folder).history("interviews"))
    base_fact = _canon(Recruiting.at(spark, folder).fct_interview())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        r = Recruiting.at(spark, folder, hot_key_rows=20)
        assert _canon(r.history("interviews")) == base_hist
        assert _canon(r.fct_interview()) == base_fact
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
