"""The interview fact on small made-up histories, including the four
example cases of the fact's specification."""

import datetime as dt

from tests.fixtures import candidate, employee, interview, models


def _fact(spark, **tables):
    return {r["id"]: r for r in models(spark, **tables).fct_interview().collect()}


def test_duration_from_started_to_finished(spark):
    rows = [
        interview(1, "i1", "DRAFT", "2024-01-01 09:00:00"),
        interview(2, "i1", "IN_PROGRESS", "2024-01-01 10:00:00"),
        interview(3, "i1", "PENDING_FEEDBACK", "2024-01-01 11:30:00"),
    ]
    f = _fact(spark, interviews=rows)["i1"]
    assert f["interview_duration"] == 90 and f["feedback_delay"] is None


def test_feedback_delay(spark):
    rows = [
        interview(1, "i1", "PENDING_FEEDBACK", "2024-01-01 16:00:00"),
        interview(2, "i1", "COMPLETED", "2024-01-01 17:30:00"),
    ]
    assert _fact(spark, interviews=rows)["i1"]["feedback_delay"] == 90


def test_candidate_version_as_of_creation(spark):
    cands = [candidate(102, "c1", "2024-01-01 00:00:00"), candidate(103, "c1", "2024-02-10 00:00:00")]
    rows = [interview(1, "i1", "DRAFT", "2024-02-15 00:00:00", created="2024-02-15 00:00:00")]
    assert _fact(spark, interviews=rows, candidates=cands)["i1"]["candidate_offset"] == 103


def test_pivot_sets_seen_statuses_only(spark):
    rows = [
        interview(1, "i1", "DRAFT", "2024-01-01 09:00:00"),
        interview(2, "i1", "SCHEDULED", "2024-01-01 09:30:00"),
        interview(3, "i1", "CANCELLED", "2024-01-01 10:00:00"),
    ]
    f = _fact(spark, interviews=rows)["i1"]
    assert f["draft_datetime"] == dt.datetime(2024, 1, 1, 9)
    assert f["scheduled_datetime"] == dt.datetime(2024, 1, 1, 9, 30)
    assert f["cancelled_datetime"] == dt.datetime(2024, 1, 1, 10)
    assert f["started_datetime"] is None and f["finished_datetime"] is None and f["feedback_provided_datetime"] is None


def test_creation_exactly_at_version_change_takes_newer(spark):
    emps = [employee(7, "e1", "2024-01-01 00:00:00"), employee(8, "e1", "2024-01-10 12:00:00")]
    rows = [interview(1, "i1", "DRAFT", "2024-01-11 00:00:00", created="2024-01-10 12:00:00")]
    assert _fact(spark, interviews=rows, employees=emps)["i1"]["interviewer_offset"] == 8


def test_missing_versions_keep_the_row(spark):
    cands = [candidate(5, "c1", "2024-06-01 00:00:00")]
    rows = [
        interview(1, "i1", "DRAFT", "2024-01-02 00:00:00", created="2024-01-01 00:00:00"),
        interview(2, "i2", "DRAFT", "2024-01-02 00:00:00", cand=None, emp="nobody"),
    ]
    f = _fact(spark, interviews=rows, candidates=cands)
    assert f["i1"]["candidate_offset"] is None and f["i2"]["candidate_offset"] is None
    assert f["i2"]["interviewer_offset"] is None


def test_last_occurrence_and_case_insensitive_status(spark):
    rows = [
        interview(1, "i1", "DRAFT", "2024-01-01 08:00:00"),
        interview(2, "i1", "in_progress", "2024-01-01 09:00:00"),
        interview(3, "i1", "PENDING_FEEDBACK", "2024-01-01 09:30:00"),
        interview(4, "i1", "IN_PROGRESS", "2024-01-01 10:00:00"),
        interview(5, "i1", "completed", "2024-01-01 11:00:00"),
    ]
    f = _fact(spark, interviews=rows)["i1"]
    assert f["interview_duration"] == -30
    assert f["feedback_provided_datetime"] == dt.datetime(2024, 1, 1, 11)


def test_first_record_gives_attributes_and_least_creation_time(spark):
    rows = [
        interview(2, "i1", "SCHEDULED", "2024-01-02 00:00:00", created="2023-12-30 00:00:00", location="PHONE"),
        interview(1, "i1", "DRAFT", "2024-01-01 00:00:00", created="2024-01-01 00:00:00", location="ZOOM"),
    ]
    f = _fact(spark, interviews=rows)["i1"]
    assert f["status"] == "DRAFT" and f["location"] == "ZOOM"
    assert f["created_datetime"] == dt.datetime(2023, 12, 30) and f["created_date"] == dt.date(2023, 12, 30)
    assert f["is_logged"] is True and f["is_media_available"] is False


def test_sorted_as_of_join_equals_equi_join(spark):
    import random

    from vaultline.operators.temporal import point_in_time_join, point_in_time_join_sorted

    rnd = random.Random(3)
    emps, ivs = [], []
    for k in range(6):
        t = dt.datetime(2024, 1, 1)
        for i in range(60 if k == 0 else 4):
            t += dt.timedelta(hours=rnd.choice([0, 1, 5]))
            emps.append(employee(f"{k}{i:03d}", f"e{k}", t.isoformat(sep=" ")))
    emps.append(employee("9999", "e1", None))
    for i in range(300):
        when = dt.datetime(2023, 12, 31) + dt.timedelta(hours=rnd.randint(0, 400))
        ivs.append(interview(i, f"i{i}", "DRAFT", when.isoformat(sep=" "), emp=rnd.choice(["e0", "e0", "e1", "zz", None])))
    ivs.append(interview(999, "i999", "DRAFT", None))
    r = models(spark, interviews=ivs, employees=emps)
    iv, _ = r.staged("interviews")
    ev = iv.select("offset", "interviewer_id", "updated_at")
    h = r.history("employees")
    args = dict(event_key="interviewer_id", history_key="employee_id", event_time="updated_at", take={"offset": "v"})
    want = sorted(tuple(repr(x) for x in row) for row in point_in_time_join(ev, h, **args).collect())
    for hot in (5, 10**9):
        got = point_in_time_join_sorted(ev, h, hot_key_rows=hot, **args).select("offset", "interviewer_id", "updated_at", "v")
        assert sorted(tuple(repr(x) for x in row) for row in got.collect()) == want

