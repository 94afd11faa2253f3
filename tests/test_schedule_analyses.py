"""Double bookings, staffing after interviews, revised figures and load profiles."""

import datetime as dt
import random
from types import SimpleNamespace

from tests.fixtures import candidate, interview, models
from vaultline.operators.temporal import intersecting_pairs
from vaultline.plans import schedule_analyses as S
from vaultline.plans.recruiting import ENTITIES

DAY = dt.datetime(2024, 1, 1)


def _at(hour: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour)


def test_one_long_interval_meets_only_what_it_contains(spark):
    rnd = random.Random(3)
    rows = [("k", "long", _at(0), _at(300)), ("k", "open", None, _at(5)), (None, "lost", _at(0), _at(9)), ("k", "empty", _at(7), _at(7))]
    for i in range(300):
        start = rnd.randint(0, 900)
        rows.append((rnd.choice(["k", "other"]), str(i), _at(start), _at(start + rnd.choice([0.001, 1, 7, 50]))))
    df = spark.createDataFrame(rows, "k string, i string, s timestamp_ntz, e timestamp_ntz")
    got = intersecting_pairs(df, key="k", row_id="i", start="s", end="e").collect()
    whole = [r for r in rows if None not in r]
    want = [(a[0], a[1], b[1]) for a in whole for b in whole
            if a[0] == b[0] and (a[2], a[1]) < (b[2], b[1]) and b[2] < a[3] and a[2] < b[3]]
    assert sorted((r["k"], r["first"]["id"], r["second"]["id"]) for r in got) == sorted(want)
    assert intersecting_pairs(df.limit(0), key="k", row_id="i", start="s", end="e").count() == 0


def _held(offset, iid, start, end, emp):
    return [interview(offset, iid, "IN_PROGRESS", f"2024-01-01 {start}", emp=emp), interview(offset + 1, iid, "PENDING_FEEDBACK", f"2024-01-01 {end}", emp=emp)]


def test_double_bookings_share_time_with_one_interviewer(spark):
    rows = [*_held(1, "a", "09:00:00", "12:00:00", "e1"), *_held(3, "b", "10:00:00", "11:00:00", "e1"),
            *_held(5, "c", "11:00:00", "11:30:00", "e1"), *_held(7, "d", "09:00:00", "12:00:00", "e2"),
            *_held(9, "e", "09:00:00", "12:00:00", None), *_held(11, "f", "09:00:00", "12:00:00", None),
            *_held(13, "g", "12:00:00", "13:00:00", "e1"), *_held(15, "h", "10:30:00", "10:00:00", "e1")]
    out = S.interviewer_double_bookings(models(spark, interviews=rows)).collect()
    assert sorted(map(tuple, out)) == [("e1", "a", "b", _at(10), _at(11)), ("e1", "a", "c", _at(11), _at(11.5))]


def test_next_staffing_follows_completion(spark):
    versions = [("c1", "Available", "01"), ("c1", "Staffed", "03"), ("c1", "Staffed", "05"), ("c1", None, "07"), ("c1", "Staffed", "09"), ("c2", "Staffed", "02")]
    cands = [candidate(i, c, f"2024-01-{d} 00:00:00", staffing_status=s) for i, (c, s, d) in enumerate(versions)]
    done = {"i1": ("c1", "02"), "i2": ("c1", "03"), "i3": ("c1", "04"), "i4": ("c1", "10"), "i5": ("c2", "01"), "i6": (None, "01"), "i7": ("gone", "01")}
    rows = [interview(i, k, "COMPLETED", f"2024-01-{d} 00:00:00", cand=c) for i, (k, (c, d)) in enumerate(done.items())]
    rows.append(interview(99, "i8", "DRAFT", "2024-01-01 00:00:00"))
    out = S.interview_to_staffing(models(spark, interviews=rows, candidates=cands)).collect()
    day = lambda d: dt.datetime(2024, 1, d)
    assert {r["id"]: (r["status_at_completion"], r["staffed_at"]) for r in out} == {
        "i1": ("Available", day(3)), "i2": ("Staffed", day(9)), "i3": ("Staffed", day(9)), "i4": ("Staffed", None),
        "i5": (None, day(2)), "i6": (None, None), "i7": (None, None)}


def _file(day: int) -> str:
    return f"interviews_{(dt.datetime(2024, 3, day) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)}.csv"


def test_late_row_moves_an_interview_to_another_month(spark):
    rows = [
        interview(1, "a", "IN_PROGRESS", "2024-02-01 09:00:00", created="2024-02-01 08:00:00", _file=_file(1)),
        interview(2, "b", "CANCELLED", "2024-02-01 09:00:00", created="2024-02-01 08:00:00", _file=_file(1)),
        interview(3, "a", "PENDING_FEEDBACK", "2024-02-01 09:40:00", created="2024-02-01 08:00:00", _file=_file(2)),
        interview(4, "a", "DRAFT", "2024-01-31 08:00:00", created="2024-01-31 08:00:00", _file=_file(3)),
        interview(5, None, "DRAFT", "2024-01-31 08:00:00", _file=_file(4)),
    ]
    out = S.interview_figures_by_load(models(spark, interviews=rows)).collect()
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    load = lambda d: dt.date(2024, 3, d)
    assert sorted(map(tuple, out)) == [
        (load(1), feb, 2, 0, 1, None, None), (load(2), feb, 2, 0, 1, 40.0, None),
        (load(3), jan, 1, 0, 0, 40.0, None), (load(3), feb, 1, 0, 1, None, None),
        (load(4), jan, 1, 0, 0, 40.0, None), (load(4), feb, 1, 0, 1, None, None)]


def test_profile_counts_values_new_to_a_log(spark):
    rows = [("x", _file(1)), ("x", _file(1)), (None, _file(1)), ("x", _file(2)), ("", _file(2)), ("é\U0001F600", _file(2)), (None, _file(3))]
    full, empty = (spark.createDataFrame(data, "v string, _file string") for data in (rows, []))
    logs = {t: full if t == "skills" else empty for t in ENTITIES}
    out = S.column_profile_by_batch(SimpleNamespace(raw=logs.__getitem__)).collect()
    assert sorted(tuple(r)[1:] for r in out) == [
        (dt.date(2024, 3, 1), "v", 3, 1, 1, 1, 1, 1), (dt.date(2024, 3, 2), "v", 3, 0, 3, 2, 0, 2), (dt.date(2024, 3, 3), "v", 1, 1, 0, 0, None, None)]
