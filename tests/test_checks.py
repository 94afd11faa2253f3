from tests.fixtures import candidate, employee, interview, models
from vaultline.operators import quality as Q
from vaultline.plans import checks as C
from vaultline.plans.recruiting import Recruiting


def test_planted_defects_are_found(spark):
    cands = [
        candidate(1, "c-1", "2024-01-01 00:00:00"),
        candidate(2, "c-2 ", "2024-01-01 00:00:00"),                       # trailing blank
        candidate(3, "c-3", "2024-01-01 00:00:00", staffing_status="Bench", primary_skill_id=None),
        candidate(4, "c-4", "2023-01-01 00:00:00", created="2023-06-01 00:00:00"),  # update before creation
        candidate(-5, "c-5", "2024-01-01 00:00:00", staffing_status="Inactive", primary_skill_id=None),
        candidate(6, "c-6", None),
        candidate(7, "c-6", "2024-02-01 00:00:00"),
    ]
    emps = [employee(1, "e1", "2024-01-01 00:00:00", work_end_micros="0", employment_status="Intern")]
    ivs = [
        interview(1, "i1", "COMPLETED", "2024-01-01 00:00:00"),
        interview(2, "i1", "SCHEDULED", "2024-01-02 00:00:00"),
        interview(3, "i2", "completed", "2024-01-01 00:00:00"),
        interview(4, "i2", "DRAFT", "2024-01-02 00:00:00"),
    ]
    r = models(spark, candidates=cands, employees=emps, interviews=ivs)
    assert [x["value"] for x in C.check_regex(r).collect()] == ["c-2 "]
    nnw = C.check_not_null_where(r).collect()
    assert [(x["candidate_id"], x["staffing_status"]) for x in nnw] == [("c-3", "Bench")]
    rules = sorted((x["rule"], x["entity_key"]) for x in C.check_expression(r).collect())
    assert ("offset_non_negative", "c-5") in rules and ("updated_after_created", "c-4") in rules
    assert ("work_end_after_start", "e1") in rules
    tr = [(x["interview_id"], x["previous_status"], x["status"]) for x in C.check_status_transitions(r).collect()]
    assert tr == [("i1", "COMPLETED", "SCHEDULED")]
    dup = {x["candidate_id"]: x["record_count"] for x in C.check_latest_duplicates(r).collect()}
    assert dup == {"c-6": 2}
    for table, column, value in (("candidates", "staffing_status", "Bench"), ("employees", "employment_status", "Intern")):
        values = next(v for c, v, _ in C.ACCEPTED[table] if c == column)
        outside = {x["value"]: x["record_count"] for x in Q.values_outside(r.history(table), {column: values}).collect()}
        assert outside == {value: 1}


def test_report_counts_agree_with_violation_jobs(spark, data_dir):
    r = Recruiting.at(spark, f"{data_dir}/sf0.001")
    report = {(x["model"], x["check_name"], x["column_name"]): x for x in C.quality_report(r).collect()}
    regex = C.check_regex(r).collect()
    for model, col in (("stg_candidates_historical", "candidate_id"), ("stg_employees_historical", "employee_id")):
        assert report[(model, "regex", col)]["failures"] == sum(1 for x in regex if x["model"] == model)
    acc = C.check_accepted_values(r).collect()
    row = report[("stg_candidates_historical", "accepted_values", "staffing_status")]
    assert row["failures"] == sum(1 for x in acc if x["column_name"] == "staffing_status"
                                  and x["model"] == "stg_candidates_historical")
    assert row["severity"] == "warn" and row["status"] == ("pass" if row["failures"] == 0 else "warn")
    raw = {(x["table_name"], x["column_name"]): x["failures"] for x in C.check_not_null(r).collect()}
    assert report[("candidates", "not_null", "candidate_id")]["failures"] == raw[("candidates", "candidate_id")]
    assert report[("employees", "not_null", "employee_id")]["severity"] == "warn"
    for x in report.values():
        assert x["status"] in ("pass", "warn", "error")
        assert (x["status"] == "pass") == (x["failures"] == 0)
