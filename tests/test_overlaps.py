import datetime as dt
import random

from vaultline.operators.temporal import overlapping_pairs

END = dt.datetime(9999, 12, 31)


def _brute(rows, empty_overlaps):
    out = []
    for a in rows:
        for b in rows:
            if a is b or a[0] != b[0] or a[1] == b[1] or a[2] is None or b[2] is None:
                continue
            ae, be = a[3] or END, b[3] or END
            if not empty_overlaps and (a[2] >= ae or b[2] >= be):
                continue
            if a[2] < be and ae > b[2]:
                out.append((a[0], a[1], b[1]))
    return sorted(out)


def test_overlaps_match_all_pairs(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for k in range(30):
        n = 200 if k == 0 else rnd.randint(1, 5)
        for i in range(n):
            s = None if rnd.random() < 0.03 else base + dt.timedelta(hours=rnd.randint(0, 400))
            e = None if rnd.random() < 0.1 else (s or base) + dt.timedelta(hours=rnd.choice([0, 0, 1, 3, 30]))
            rows.append((f"k{k}", str(rnd.randint(0, 3 * n)), s, e))
    df = spark.createDataFrame(rows, "k string, off string, s timestamp_ntz, e timestamp_ntz")
    for empty in (True, False):
        for hot in (5, 10**9):
            got = overlapping_pairs(df, key="k", offset="off", start="s", end="e", empty_overlaps=empty, hot_key_rows=hot)
            assert sorted(tuple(r) for r in got.collect()) == _brute(rows, empty), (empty, hot)


def test_correct_history_has_no_suspects(spark):
    rows = [("k", str(i), dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), dt.datetime(2024, 1, 1) + dt.timedelta(hours=i + 1))
            for i in range(500)]
    df = spark.createDataFrame(rows, "k string, off string, s timestamp_ntz, e timestamp_ntz")
    assert overlapping_pairs(df, key="k", offset="off", start="s", end="e").count() == 0
    plan = overlapping_pairs(df, key="k", offset="off", start="s", end="e")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
