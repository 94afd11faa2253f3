import random
import re

from pyspark.sql import functions as F

from tests.fixtures import candidate, models
from vaultline.operators.history import as_of, with_validity
from vaultline.operators.ordered import Asc, ordered_scan


def _hist(spark, rows, **kw):
    r = models(spark, candidates=rows)
    r.hot_key_rows = kw.get("hot_key_rows")
    return {(x["offset"], x["candidate_id"]): x for x in r.history("candidates").collect()}, r


def test_tied_versions_order_by_numeric_offset(spark):
    rows = [candidate(9, "k", "2024-02-01 00:00:00"), candidate(10, "k", "2024-02-01 00:00:00")]
    h, _ = _hist(spark, rows)
    nine, ten = h[("9", "k")], h[("10", "k")]
    assert ten["row_is_active"] == 1 and ten["row_valid_to"] is None
    assert nine["row_is_active"] == 0 and nine["row_valid_from"] == nine["row_valid_to"]


def test_null_update_time_leaves_two_current_rows(spark):
    rows = [
        candidate(1, "k", "2024-01-01 00:00:00"),
        candidate(2, "k", "2024-02-01 00:00:00"),
        candidate(3, "k", None),
        candidate(4, None, "2024-03-01 00:00:00"),
    ]
    h, r = _hist(spark, rows)
    assert len(h) == 3
    assert [h[(o, "k")]["row_is_active"] for o in ("1", "2", "3")] == [0, 1, 1]
    assert r.latest("candidates").count() == 2


def test_late_row_splits_interval(spark):
    rows = [
        candidate(1, "k", "2024-01-01 00:00:00", _file="candidates_1.csv"),
        candidate(3, "k", "2024-03-01 00:00:00", _file="candidates_1.csv"),
        candidate(2, "k", "2024-02-01 00:00:00", _file="candidates_2.csv"),
    ]
    h, _ = _hist(spark, rows)
    assert h[("1", "k")]["row_valid_to"].month == 2
    assert h[("2", "k")]["row_valid_to"].month == 3


def test_as_of_is_half_open(spark):
    rows = [candidate(1, "k", "2024-01-01 00:00:00"), candidate(2, "k", "2024-02-01 00:00:00")]
    _, r = _hist(spark, rows)
    at_change = as_of(r.history("candidates"), "2024-02-01 00:00:00").collect()
    assert [x["offset"] for x in at_change] == ["2"]
    assert as_of(r.history("candidates"), "2023-12-31 00:00:00").count() == 0


def _brute_next(rows):
    """Next row's time per key under (time NULL last, seq)."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        for i, r in enumerate(rs):
            out[r[2]] = rs[i + 1][1] if i + 1 < len(rs) else None
    return out


def test_hot_key_split_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    seq = 0
    for k in range(40):
        n = 400 if k == 0 else rnd.randint(1, 6)
        for _ in range(n):
            t = None if rnd.random() < 0.02 else rnd.randint(0, 50) * 3_600_000_000 + rnd.randint(0, 3)
            rows.append((f"k{k}", t, seq))
            seq += 1
    df = spark.createDataFrame(rows, "k string, t long, seq long")
    df = df.withColumn("ts", F.timestamp_add("MICROSECOND", F.col("t"), F.lit("1970-01-01").cast("timestamp_ntz")))
    order = [Asc(F.col("ts"), nulls_last=True), Asc(F.col("seq"))]
    want = _brute_next(rows)
    for threshold in (10, 1_000_000):
        out = ordered_scan(df, "k", order, "ts", carry=["t"], next_row=True, prev_row=True, prefix_max="t",
                           hot_key_rows=threshold)
        got = {r["seq"]: (r["_next"]["t"] if r["_next"] else None) for r in out.collect()}
        assert got == want, threshold


def test_with_validity_on_hot_key_equals_plain(spark):
    rows = [candidate(i, "hot", f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00:00") for i in range(300)]
    rows += [candidate(1000 + i, f"c{i}", "2024-05-01 00:00:00") for i in range(20)]
    r = models(spark, candidates=rows)
    typed, order = r.staged("candidates")
    plain = with_validity(typed, "candidate_id", order, hot_key_rows=10**9).select("offset", "row_valid_to")
    split = with_validity(typed, "candidate_id", order, hot_key_rows=5).select("offset", "row_valid_to")
    assert sorted(plain.collect()) == sorted(split.collect())


def test_versions_carry_each_text_once_through_the_shuffle(spark):
    history = models(spark, candidates=[candidate(1, "c1", "2024-01-01 00:00:00")]).history("candidates")
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    # Only the offset's number is computed for the sort; all other terms are columns of the row.
    assert len(set(re.findall(r"AS (_w\d+)#", plan))) == 1
