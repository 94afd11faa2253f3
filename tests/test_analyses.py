"""Analyses on small made-up rows with expected results written by hand."""

import datetime as dt
from types import SimpleNamespace

import pytest

from tests.fixtures import employee, mapping_df, micros, models
from vaultline.plans import analytics as A
from vaultline.plans.checks import RAW_TABLES
from vaultline.plans.recruiting import ENTITIES
from vaultline.sources.mapping import mapping_table


@pytest.mark.parametrize("change", [
    ("CANDIDATES", "extra", None, "VARCHAR(10)", 99),          # a NULL
    ("candidates ", "extra", "extra", "VARCHAR(10)", 1),       # a repeated position
    ("CANDIDATES", "extra", "candidate_id", "VARCHAR(10)", 99),  # a repeated target
])
def test_bad_mapping_fails(spark, change):
    good = mapping_df(spark)
    assert len(mapping_table(good).collect()) == good.count()
    bad = good.unionAll(spark.createDataFrame([change], "a string, b string, c string, d string, e int"))
    with pytest.raises(Exception, match="mapping|repeated"):
        mapping_table(bad).collect()


def test_headcount_counts_versions_valid_at_midnight(spark):
    rows = [
        employee(1, "e1", "2024-01-02 00:00:00"),                          # counts from the 2nd
        employee(2, "e1", "2024-01-04 09:00:00", org_category="Sales"),    # moves during the 4th
        employee(3, "e2", "2024-01-02 10:00:00"),                          # counts from the 3rd
        employee(4, "e2", "2024-01-03 10:00:00", is_active="false"),
        employee(5, "e3", "2024-01-03 08:00:00"),                          # gone before the next midnight
        employee(6, "e3", "2024-01-03 20:00:00", is_active="false"),
    ]
    out = A.employee_headcount_daily(models(spark, employees=rows), "2024-01-01", "2024-01-05").collect()
    day = lambda d: dt.date(2024, 1, d)
    assert sorted(tuple(r) for r in out) == [
        (day(2), "Delivery", 1), (day(3), "Delivery", 2), (day(4), "Delivery", 1), (day(5), "Sales", 1),
    ]


def test_late_rows_are_older_than_what_earlier_files_loaded(spark):
    log = [
        ("1", "a", "2024-01-05 00:00:00", "log_100.csv"),
        ("2", "a", "2024-01-04 00:00:00", "log_100.csv"),  # same file: not late
        ("3", "a", "2024-01-03 00:00:00", "log_200.csv"),  # late
        ("4", "a", "2024-01-05 00:00:00", "log_200.csv"),  # as new as the newest: not late
        ("5", "b", "2024-01-01 00:00:00", "log_200.csv"),  # another key
        ("6", None, "2020-01-01 00:00:00", "log_300.csv"),
        ("7", "a", None, "log_300.csv"),
    ]

    def raw(table):
        rows = log if table == "skills" else []
        key = ENTITIES[table].source_key
        return spark.createDataFrame(
            [(o, k, micros(t), f) for o, k, t, f in rows], f"_offset string, {key} string, _updated_micros string, _file string"
        )

    frames = {t: raw(t) for t in RAW_TABLES}
    out = A.late_arriving_rows(SimpleNamespace(raw=frames.__getitem__)).collect()
    assert [tuple(r) for r in out] == [("skills", "a", "3", dt.datetime(2024, 1, 3), "log_200.csv")]


def test_skill_chains_end_at_a_root_a_gap_or_a_cycle(spark):
    rows = [("root", None), ("a", "root"), ("b", "a"), ("c", "b"), ("lost", "gone"), ("under", "lost"),
            ("x", "y"), ("y", "x"), ("into", "x"), ("self", "self")]
    skills = spark.createDataFrame(rows, "id string, parent_id string")
    out = A.skill_hierarchy_paths(SimpleNamespace(spark=spark, dim_primary_skill=lambda: skills)).collect()
    assert {r["id"]: tuple(r)[1:] for r in out} == {
        "root": ("root", 0, "ok"), "a": ("root", 1, "ok"), "b": ("root", 2, "ok"), "c": ("root", 3, "ok"),
        "lost": ("lost", 0, "missing_parent"), "under": ("lost", 1, "missing_parent"),
        "x": (None, None, "cycle"), "y": (None, None, "cycle"), "into": (None, None, "cycle"), "self": (None, None, "cycle"),
    }


def test_interviews_count_once_for_every_skill_above(spark):
    links = [("root", None), ("a", "root"), ("b", "a"), ("c", "b"), ("lost", "gone"), ("x", "y"), ("y", "x"), ("into", "x"), ("self", "self")]
    versions = [(1, "c"), (2, "a"), (3, "b"), (3, "root"), (4, "x"), (5, "into"), (6, "gone"), (7, None), (8, "lost"), (9, "self")]
    interviews = [(i, i % 10, "done" if i % 3 else None) for i in range(40)] + [(40, None, "done")]
    frames = {
        "dim_primary_skill": spark.createDataFrame(links, "id string, parent_id string"),
        "dim_candidate": spark.createDataFrame(versions, "_offset long, primary_skill_id string"),
        "fct_interview": spark.createDataFrame(interviews, "id long, candidate_offset long, feedback_provided_datetime string"),
    }
    parent, want = dict(links), {s: (set(), set(), set()) for s, _ in links}
    for i, offset, done in interviews:
        for skill in [s for o, s in versions if o == offset and s in parent]:
            want[skill][0].add(i)
            seen = set()
            while skill in parent and skill not in seen:
                seen.add(skill)
                want[skill][1].add(i)
                if done:
                    want[skill][2].add(i)
                skill = parent[skill]
    out = A.skill_interview_rollup(SimpleNamespace(**{name: lambda df=df: df for name, df in frames.items()})).collect()
    assert sorted(map(tuple, out)) == sorted((s, *map(len, sets)) for s, sets in want.items())
