"""The recruiting warehouse's data-quality suite.

Each ``check_*`` function returns the violations of one family of declared
checks; ``quality_report`` runs the whole suite and grades every
declaration pass, warn or error. The declarations live in one place
(``history_row_checks``, ``latest_row_checks`` and the tables below) so that the violation jobs and the
report cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import from_epoch_micros, offset_number
from vaultline.operators import quality as Q
from vaultline.operators.history import with_previous
from vaultline.operators.key_filter import probably_among
from vaultline.operators.temporal import overlapping_pairs
from vaultline.plans.recruiting import ENTITIES, Recruiting
from vaultline.sources.mapping import MAPPING_COLUMNS
from vaultline.sources.storage import materialize

RAW_TABLES = ["candidates", "employees", "interviews", "job_functions", "skills"]
TODAY = "2026-01-15"

# Accepted values per staged history column.
ACCEPTED = {
    "candidates": [
        ("staffing_status", ["Available", "Staffed", "Inactive", "On Leave"], Q.WARN),
        ("english_level", ["A1", "A2", "B1", "B2", "C1", "C2", "Native"], Q.WARN),
        ("row_is_active", [0, 1], Q.ERROR),
    ],
    "employees": [
        ("employment_status", ["Full-time employee", "Part-time employee", "Contractor", "Terminated"], Q.WARN),
        ("is_active", ["true", "false"], Q.ERROR),
    ],
    "interviews": [
        ("location", ["MS_TEAMS", "ZOOM", "IN_PERSON", "PHONE", "GOOGLE_MEET"], Q.WARN),
        ("logged", ["true", "false"], Q.WARN),
    ],
    "job_functions": [
        ("category", ["Delivery", "Sales", "Support", "Other", "Management"], Q.WARN),
        ("is_active", ["true", "false"], Q.ERROR),
    ],
    "skills": [
        ("is_active", ["true", "false"], Q.ERROR),
        ("is_primary", ["true", "false"], Q.ERROR),
    ],
}

# Raw foreign keys: (child table, column, parent table, parent column).
RAW_RELATIONSHIPS = [
    ("candidates", "primary_skill_id", "skills", "id"),
    ("candidates", "job_function_id", "job_functions", "job_function_id"),
    ("employees", "job_function_id", "job_functions", "job_function_id"),
    ("employees", "primary_skill_id", "skills", "id"),
    ("interviews", "candidate_id", "candidates", "candidate_id"),
    ("interviews", "interviewer_id", "employees", "employee_id"),
    ("skills", "parent_id", "skills", "id"),
]

# Model foreign keys: (child model, column, parent model, parent column, severity).
MART_RELATIONSHIPS = [
    ("stg_skills_historical", "parent_skill_id", "stg_skills_historical", "skill_id", Q.WARN),
    ("dim_candidate", "primary_skill_id", "dim_primary_skill", "id", Q.WARN),
    ("dim_employee", "primary_skill_id", "dim_primary_skill", "id", Q.WARN),
    ("dim_candidate", "job_function_id", "dim_job_function", "id", Q.ERROR),
    ("dim_employee", "job_function_id", "dim_job_function", "id", Q.WARN),
    ("fct_interview", "candidate_offset", "dim_candidate", "_offset", Q.ERROR),
    ("fct_interview", "interviewer_offset", "dim_employee", "_offset", Q.ERROR),
    ("fct_interview", "created_date", "dim_date", "date", Q.ERROR),
]

UNIQUE = [
    ("stg_candidates_latest", "candidate_id"),
    ("stg_employees_latest", "employee_id"),
    ("stg_interviews_latest", "interview_id"),
    ("stg_job_functions_latest", "job_function_id"),
    ("stg_skills_latest", "skill_id"),
    ("dim_job_function", "id"),
    ("dim_primary_skill", "id"),
    ("dim_date", "date"),
    ("fct_interview", "id"),
]

ID_PATTERN = r"\A[A-Za-z0-9_-]+\z"


def _hist_model(table: str) -> str:
    return f"stg_{table}_historical"


def _model(r: Recruiting, name: str) -> DataFrame:
    """A model by its published name."""
    if name.startswith("stg_") and name.endswith("_historical"):
        return r.history(name[4:-11])
    if name.startswith("stg_") and name.endswith("_latest"):
        return r.latest(name[4:-7])
    return getattr(r, name)()


# ----- declarations -------------------------------------------------------
def raw_not_null_checks(table: str) -> list[Q.RowCheck]:
    key = ENTITIES[table].source_key
    key_sev = Q.WARN if table == "employees" else Q.ERROR
    return [Q.not_null("_offset"), Q.not_null(key, key_sev), Q.not_null("_updated_micros")]


def staged_not_null_columns(table: str) -> list[tuple[str, str]]:
    key = ENTITIES[table].key
    cols = ["offset", key] + ([] if table in ("skills", "job_functions") else ["created_at", "updated_at"])
    extra = {
        "candidates": ["row_valid_from"],
        "employees": ["is_active"],
        "interviews": ["candidate_id"],
        "job_functions": ["base_name", "is_active"],
        "skills": ["is_active", "skill_name"],
    }[table]
    return [(c, Q.WARN if (table, c) == ("skills", "skill_name") else Q.ERROR) for c in cols + extra]


def history_row_checks(table: str) -> list[Q.RowCheck]:
    """Row-level checks declared on one staged history."""
    checks = [Q.not_null(c, sev, "not_null_staged") for c, sev in staged_not_null_columns(table)]
    checks += [Q.accepted_values(c, vals, sev) for c, vals, sev in ACCEPTED[table]]
    if table == "candidates":
        checks += [
            Q.not_null_where(
                "primary_skill_id",
                F.col("staffing_status").isNotNull() & (F.col("staffing_status") != "Inactive"),
                Q.WARN,
            ),
            Q.expression("offset_non_negative", offset_number("offset") >= 0),
            Q.expression("updated_after_created", F.col("updated_at") >= F.col("created_at")),
            Q.matches_regex("candidate_id", ID_PATTERN),
        ]
    if table == "employees":
        checks += [
            Q.expression(
                "work_end_after_start", F.col("work_end_date") >= F.col("work_start_date"),
                where=F.col("work_end_date").isNotNull(), severity=Q.WARN,
            ),
            Q.expression("updated_after_created", F.col("updated_at") >= F.col("created_at")),
            Q.matches_regex("employee_id", ID_PATTERN),
            Q.between(
                "work_start_date", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"),
                F.lit(f"{TODAY} 00:00:00").cast("timestamp_ntz"), Q.WARN,
            ),
        ]
    if table == "job_functions":
        checks += [Q.between("seniority_index", 0, 100, Q.WARN), Q.length_between("base_name", 2, 200)]
    if table == "skills":
        checks += [Q.length_between("skill_name", 1, 200)]
    return checks


def latest_row_checks(table: str) -> list[Q.RowCheck]:
    checks = [Q.not_null(ENTITIES[table].key, Q.ERROR, "not_null_staged")]
    if table == "candidates":
        checks += [
            Q.expression("latest_is_active", F.col("row_is_active") == 1),
            Q.expression("latest_open_end", F.col("row_valid_to").isNull()),
        ]
    return checks


def _by_name(checks: list[Q.RowCheck], name: str) -> list[Q.RowCheck]:
    return [c for c in checks if c.check_name == name]


# ----- violation jobs -----------------------------------------------------
def check_not_null(r: Recruiting) -> DataFrame:
    frames = []
    for t in RAW_TABLES:
        counts = Q.count_failures(r.raw(t), t, raw_not_null_checks(t))
        frames.append(counts.select(F.col("model").alias("table_name"), "column_name", "failures"))
    return Q.union_all(frames)


def check_not_null_staged(r: Recruiting) -> DataFrame:
    r = r.persisted()
    frames = []
    for t in RAW_TABLES:
        frames.append(Q.count_failures(r.history(t), _hist_model(t), _by_name(history_row_checks(t), "not_null_staged")))
        frames.append(Q.count_failures(r.latest(t), f"stg_{t}_latest", _by_name(latest_row_checks(t), "not_null_staged")))
    for name in ("dim_candidate", "dim_employee", "dim_job_function", "dim_primary_skill", "fct_interview"):
        frames.append(Q.count_failures(_model(r, name), name, [Q.not_null("id", name="not_null_staged")]))
    frames.append(Q.count_failures(r.dim_date(), "dim_date", [Q.not_null("date", name="not_null_staged")]))
    frames.append(
        Q.count_failures(r.config(), "staging_config", [Q.not_null(c, name="not_null_staged") for c in MAPPING_COLUMNS])
    )
    return Q.union_all(frames).select("model", "column_name", "failures")


def check_not_null_where(r: Recruiting) -> DataFrame:
    (c,) = _by_name(history_row_checks("candidates"), "not_null_where")
    return Q.violations(r.history("candidates"), c).select("offset", "candidate_id", "staffing_status")


def check_unique(r: Recruiting) -> DataFrame:
    r = r.persisted()
    frames = []
    for model, column in UNIQUE:
        df = _model(r, model)
        rep = Q.repeated_values(df.select(F.col(column).cast("string").alias(column)), column)
        frames.append(rep.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "record_count"))
    return Q.union_all(frames)


def check_accepted_values(r: Recruiting) -> DataFrame:
    frames = []
    for t in RAW_TABLES:
        out = Q.values_outside(r.history(t), {column: values for column, values, _ in ACCEPTED[t]})
        frames.append(out.select(F.lit(_hist_model(t)).alias("model"), "column_name", "value", "record_count"))
    return Q.union_all(frames)


def check_relationships_raw(r: Recruiting) -> DataFrame:
    frames = []
    for child, column, parent, pcol in RAW_RELATIONSHIPS:
        out = Q.orphans(r.raw(child), column, r.raw(parent), pcol)
        frames.append(out.select(F.lit(child).alias("child"), F.lit(column).alias("column_name"), "value", "record_count"))
    return Q.union_all(frames)


def check_relationships_marts(r: Recruiting) -> DataFrame:
    r = r.persisted()
    frames = []
    for child, column, parent, pcol, _ in MART_RELATIONSHIPS:
        out = Q.orphans(_model(r, child), column, _model(r, parent), pcol)
        frames.append(out.select(F.lit(child).alias("child"), F.lit(column).alias("column_name"), "value", "record_count"))
    return Q.union_all(frames)


def _rule_rows(df: DataFrame, model: str, checks: list[Q.RowCheck], key: str) -> list[DataFrame]:
    return [
        Q.violations(df, c).select(
            F.lit(model).alias("model"), F.lit(c.column_name).alias("rule"), "offset", F.col(key).alias("entity_key")
        )
        for c in checks
    ]


def check_expression(r: Recruiting) -> DataFrame:
    r = r.persisted()
    frames = []
    frames += _rule_rows(r.history("candidates"), _hist_model("candidates"),
                         _by_name(history_row_checks("candidates"), "expression"), "candidate_id")
    frames += _rule_rows(r.latest("candidates"), "stg_candidates_latest",
                         _by_name(latest_row_checks("candidates"), "expression"), "candidate_id")
    frames += _rule_rows(r.history("employees"), _hist_model("employees"),
                         _by_name(history_row_checks("employees"), "expression"), "employee_id")
    return Q.union_all(frames)


def check_regex(r: Recruiting) -> DataFrame:
    frames = []
    for t in ("candidates", "employees"):
        key = ENTITIES[t].key
        (c,) = _by_name(history_row_checks(t), "regex")
        frames.append(
            Q.violations(r.history(t), c).select(F.lit(_hist_model(t)).alias("model"), "offset", F.col(key).alias("value"))
        )
    return Q.union_all(frames)


def check_between(r: Recruiting) -> DataFrame:
    frames = []
    for t in ("employees", "job_functions"):
        key = ENTITIES[t].key
        for c in _by_name(history_row_checks(t), "between"):
            frames.append(
                Q.violations(r.history(t), c).select(
                    F.lit(_hist_model(t)).alias("model"), F.lit(c.column_name).alias("column_name"), "offset",
                    F.col(key).alias("entity_key"),
                )
            )
    return Q.union_all(frames)


def check_length_between(r: Recruiting) -> DataFrame:
    frames = []
    for t in ("job_functions", "skills"):
        for c in _by_name(history_row_checks(t), "length_between"):
            frames.append(
                Q.violations(r.history(t), c).select(
                    F.lit(_hist_model(t)).alias("model"), F.lit(c.column_name).alias("column_name"), "offset",
                    F.col(c.column_name).alias("value"), F.length(c.column_name).alias("length"),
                )
            )
    return Q.union_all(frames)


def check_column_type(r: Recruiting) -> DataFrame:
    return Q.column_type(r.spark, r.history("candidates"), _hist_model("candidates"), "created_at", "timestamp_ntz")


def check_latest_duplicates(r: Recruiting) -> DataFrame:
    return Q.duplicate_keys(r.latest("candidates"), "candidate_id")


def check_status_transitions(r: Recruiting) -> DataFrame:
    # The previous version needs the version order only, not the validity window.
    typed, order = r.staged("interviews")
    prev = with_previous(typed, "interview_id", order, "updated_at", "status", hot_key_rows=r.hot_key_rows)
    p, s = F.col("previous_status"), F.col("status")
    bad = ((p == "COMPLETED") & s.isin("DRAFT", "REQUESTED", "SCHEDULED", "IN_PROGRESS")) | (
        (p == "CANCELLED") & (s != "CANCELLED")
    )
    return prev.where(F.coalesce(bad, F.lit(False))).select("interview_id", "previous_status", "status", "updated_at")


def check_scd2_integrity(r: Recruiting) -> DataFrame:
    h = r.persisted().history("candidates")
    pairs = overlapping_pairs(h, key="candidate_id", offset="offset", hot_key_rows=r.hot_key_rows)
    to, active = F.col("row_valid_to"), F.col("row_is_active")
    bad_flag = (to.isNull() & ~F.coalesce(active == 1, F.lit(False))) | (
        to.isNotNull() & ~F.coalesce(active == 0, F.lit(False))
    )
    flags = h.where(bad_flag).select(F.lit("invalid_flag").alias("error_type"), "candidate_id")
    return pairs.select(F.lit("overlapping").alias("error_type"), "candidate_id").unionByName(flags)


def check_duplicate_offsets(r: Recruiting) -> DataFrame:
    """Offsets held by several rows. They are found from the offsets alone;
    only their rows are then compared in full."""
    frames = []
    for t in RAW_TABLES:
        raw = r.raw(t)
        content = F.struct(*[F.col(c) for c in raw.columns if c != "_file"])
        repeated = (
            raw.groupBy(F.col("_offset").alias("offset"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .where(F.col("record_count") > 1)
        )
        rows = probably_among(raw, "_offset", repeated.select("offset"))
        rows = rows.select("_offset", content.alias("content")).join(repeated, F.col("_offset").eqNullSafe(F.col("offset")))
        out = rows.groupBy("offset", "record_count").agg(F.count_distinct("content").alias("variants"))
        frames.append(out.select(F.lit(t).alias("table_name"), "offset", "record_count", "variants"))
    return Q.union_all(frames)


def history_overlaps_all_tables(r: Recruiting) -> DataFrame:
    """Overlapping versions in any history. The intervals of all histories are
    written once, as one narrow table, and searched together."""
    frames = []
    for t in RAW_TABLES:
        entity = F.struct(F.lit(t).alias("table_name"), F.col(ENTITIES[t].key).alias("entity_key"))
        frames.append(r.history(t).select(entity.alias("entity"), "offset", "row_valid_from", "row_valid_to"))
    intervals = materialize(Q.union_all(frames), "intervals")
    pairs = overlapping_pairs(intervals, key="entity", offset="offset", empty_overlaps=False, hot_key_rows=r.hot_key_rows)
    return pairs.select("entity.*", "offset_a", "offset_b")


def source_freshness(r: Recruiting, as_of: str = f"{TODAY} 00:00:00") -> DataFrame:
    rules = {
        "candidates": (12000, 14400),
        "employees": (12000, 14400),
        "interviews": (500, 600),
        "job_functions": (12000, 14400),
        "skills": (5760, 11520),
    }
    return Q.union_all(
        [Q.freshness(r.raw(t), t, from_epoch_micros("_updated_micros"), as_of, w, e) for t, (w, e) in rules.items()]
    )


# ----- report -------------------------------------------------------------
def _declared(model: str, check: str, column: str, severity: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        F.lit(severity).alias("severity"), F.col("failures").cast("long"),
    )


def quality_report(r: Recruiting) -> DataFrame:
    """Every declared check with its failure count, severity and status.

    Row-level checks of one model are counted together in one aggregate
    per model; grouped and join checks run as their own jobs. The report
    is returned even when checks fail.
    """
    r = r.persisted()
    frames = []
    for t in RAW_TABLES:
        frames.append(Q.count_failures(r.raw(t), t, raw_not_null_checks(t)))
        frames.append(Q.count_failures(r.history(t), _hist_model(t), history_row_checks(t)))
        frames.append(Q.count_failures(r.latest(t), f"stg_{t}_latest", latest_row_checks(t)))
    for name in ("dim_candidate", "dim_employee", "dim_job_function", "dim_primary_skill", "fct_interview"):
        frames.append(Q.count_failures(_model(r, name), name, [Q.not_null("id", name="not_null_staged")]))
    frames.append(Q.count_failures(r.dim_date(), "dim_date", [Q.not_null("date", name="not_null_staged")]))
    frames.append(
        Q.count_failures(r.config(), "staging_config", [Q.not_null(c, name="not_null_staged") for c in MAPPING_COLUMNS])
    )
    for model, column in UNIQUE:
        df = _model(r, model)
        frames.append(_declared(model, "unique", column, Q.ERROR, Q.repeated_values(df, column)))
    for child, column, parent, pcol in RAW_RELATIONSHIPS:
        out = Q.orphans(r.raw(child), column, r.raw(parent), pcol)
        frames.append(_declared(child, "relationships_raw", column, Q.WARN, out))
    for child, column, parent, pcol, sev in MART_RELATIONSHIPS:
        out = Q.orphans(_model(r, child), column, _model(r, parent), pcol)
        frames.append(_declared(child, "relationships_marts", column, sev, out))
    ct = check_column_type(r).select((~F.col("passed")).cast("long").alias("failures"))
    frames.append(
        ct.select(
            F.lit(_hist_model("candidates")).alias("model"), F.lit("column_type").alias("check_name"),
            F.lit("created_at").alias("column_name"), F.lit(Q.ERROR).alias("severity"), "failures",
        )
    )
    frames.append(_declared("stg_candidates_latest", "latest_duplicates", "candidate_id", Q.ERROR,
                            check_latest_duplicates(r)))
    frames.append(_declared(_hist_model("interviews"), "status_transitions", "status", Q.WARN,
                            check_status_transitions(r)))
    frames.append(_declared(_hist_model("candidates"), "scd2_integrity", "candidate_id", Q.ERROR,
                            check_scd2_integrity(r)))
    report = Q.union_all(frames)
    return report.select(
        "model", "check_name", "column_name", "severity", "failures",
        Q.grade(F.col("failures"), F.col("severity")).alias("status"),
    )
