"""Analyses over the recruiting warehouse: point-in-time slices, time in
status, daily headcount and funnel, workload, profiles at interview time,
workflow transitions, volume anomalies, the skill hierarchy and
reconciliations of raw batches.

Every function takes a ``Recruiting`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.columns import from_epoch_micros, load_time_of_file, micros_between, units_between
from vaultline.operators.history import as_of, first_per_key, text_order, with_previous
from vaultline.operators.key_filter import split_repeated
from vaultline.operators.quality import union_all
from vaultline.operators import quality as Q
from vaultline.operators.temporal import point_in_time_join_sorted
from vaultline.plans.recruiting import ENTITIES, Recruiting
from vaultline.sources.mapping import mapping_table
from vaultline.sources.storage import ensure_checkpoint_dir, materialize

RAW_TABLES = ["candidates", "employees", "interviews", "job_functions", "skills"]


def _file_micros(file_col: str = "_file"):
    digits = F.regexp_extract(F.col(file_col), r"_(\d+)\.[A-Za-z0-9]+$", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)"))


# ----- history slices -----------------------------------------------------
def candidates_as_of(r: Recruiting, instant: str = "2025-06-30 12:00:00") -> DataFrame:
    """Every candidate's version valid at ``instant`` (half-open intervals)."""
    return as_of(r.history("candidates"), instant)


def candidate_status_time(r: Recruiting, until: str = "2026-01-01 00:00:00") -> DataFrame:
    """Versions and total microseconds per candidate and staffing status;
    an open end counts as ``until``."""
    h = r.history("candidates").where(F.col("row_valid_from").isNotNull())
    end = F.coalesce(F.col("row_valid_to"), F.lit(until).cast("timestamp_ntz"))
    return h.groupBy("candidate_id", "staffing_status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(micros_between(F.col("row_valid_from"), end)).cast("long").alias("total_micros"),
    )


def employee_headcount_daily(r: Recruiting, start: str = "2024-01-01", end: str = "2025-12-31") -> DataFrame:
    """Active employees per organisation category at the start of each day.

    Each active version adds one from the first midnight it contains to the
    last; the daily count is a running sum of these changes per category.
    Histories have at most one version of an employee valid at any instant,
    so counting versions counts distinct employees. Work is proportional to
    versions plus days, never versions times days.
    """
    h = r.history("employees").where((F.col("is_active") == F.lit(True)) & F.col("row_valid_from").isNotNull())
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    s, e = F.col("row_valid_from"), F.col("row_valid_to")
    first = F.when(F.to_date(s).cast("timestamp_ntz") == s, F.to_date(s)).otherwise(F.date_add(F.to_date(s), 1))
    last = F.when(e.isNull(), hi).when(F.to_date(e).cast("timestamp_ntz") == e, F.date_sub(F.to_date(e), 1)).otherwise(
        F.to_date(e)
    )
    spans = h.select("org_category", F.greatest(first, lo).alias("d0"), F.least(last, hi).alias("d1")).where(
        F.col("d0") <= F.col("d1")
    )
    changes = spans.select("org_category", F.col("d0").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.select("org_category", F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = changes.groupBy("org_category", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("org_category").orderBy("day")
    levels = per_day.withColumn("headcount", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    levels = levels.withColumn("next_day", F.lead("day").over(w))
    seg_end = F.least(F.coalesce(F.date_sub("next_day", 1), hi), hi)
    days = levels.where((F.col("headcount") > 0) & (F.col("day") <= hi)).select(
        "org_category", "headcount", F.explode(F.sequence(F.col("day"), seg_end)).alias("day")
    )
    return days.select("day", "org_category", F.col("headcount").cast("long"))


# ----- fact-based ---------------------------------------------------------
def interview_funnel_daily(r: Recruiting) -> DataFrame:
    """Interviews created per calendar day and how many reached each milestone."""
    f = r.fct_interview()
    marks = {
        "scheduled": "scheduled_datetime",
        "started": "started_datetime",
        "finished": "finished_datetime",
        "feedback_provided": "feedback_provided_datetime",
        "cancelled": "cancelled_datetime",
    }
    daily = f.groupBy(F.col("created_date").alias("date")).agg(
        F.count(F.lit(1)).alias("created"), *[F.count(c).alias(n) for n, c in marks.items()]
    )
    cal = r.dim_date().select("date", "year", "week", "day_name")
    out = cal.join(daily, "date", "left")
    return out.select(
        "date", "year", "week", "day_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["created", *marks]],
    )


def interviewer_workload_monthly(r: Recruiting) -> DataFrame:
    """Interviews created, completed and cancelled and mean duration per
    month and interviewer."""
    rp = r.persisted()
    f = rp.fct_interview()
    ids = rp.dim_employee().select(F.col("_offset").alias("interviewer_offset"), F.col("id").alias("interviewer_id"))
    joined = f.join(ids.distinct(), "interviewer_offset", "left")
    return joined.groupBy(F.trunc("created_date", "month").alias("month"), "interviewer_id").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.count("feedback_provided_datetime").alias("completed"),
        F.count("cancelled_datetime").alias("cancelled"),
        F.avg("interview_duration").alias("mean_duration"),
    )


def interviewer_profile_at_interview(r: Recruiting) -> DataFrame:
    """Each interview's interviewer as of interview creation."""
    rp = r.persisted()
    f = rp.fct_interview().select("id", "interviewer_offset")
    emp = rp.dim_employee().select(
        F.col("_offset").alias("interviewer_offset"), F.col("id").alias("interviewer_id"), "org_category",
        "employment_status", "job_function_id",
    )
    jf = rp.dim_job_function().select(F.col("id").alias("job_function_id"), "base_name", "seniority_level")
    out = f.join(emp, "interviewer_offset", "left").join(jf, "job_function_id", "left")
    return out.select(
        "id", "interviewer_offset", "interviewer_id", "org_category", "employment_status", "job_function_id",
        "base_name", "seniority_level",
    )


def candidate_profile_at_interview(r: Recruiting) -> DataFrame:
    """Each interview's candidate as of interview creation, with the current
    name and type of their primary skill and job function."""
    rp = r.persisted()
    f = rp.fct_interview().select("id", "candidate_offset")
    cand = rp.dim_candidate().select(
        F.col("_offset").alias("candidate_offset"), F.col("id").alias("candidate_id"), "staffing_status",
        "english_level", "primary_skill_id", "job_function_id",
    )
    skill = rp.dim_primary_skill().select(
        F.col("id").alias("primary_skill_id"), F.col("name").alias("skill_name"), F.col("type").alias("skill_type")
    )
    jf = rp.dim_job_function().select(F.col("id").alias("job_function_id"), "base_name")
    out = f.join(cand, "candidate_offset", "left").join(skill, "primary_skill_id", "left").join(jf, "job_function_id", "left")
    return out.select(
        "id", "candidate_offset", "candidate_id", "staffing_status", "english_level", "skill_name", "skill_type",
        "base_name",
    )


def interview_as_of_gaps(r: Recruiting) -> DataFrame:
    """Why an interview has no candidate or interviewer version at creation."""
    rp = r.persisted()
    s = rp.fact_with_keys().select(
        F.col("interview_id").alias("id"), "candidate_id", "interviewer_id", "first_created_at",
        "_cand_offset", "_emp_offset",
    )
    frames = []
    for side, key, offset, table in (
        ("candidate", "candidate_id", "_cand_offset", "candidates"),
        ("interviewer", "interviewer_id", "_emp_offset", "employees"),
    ):
        hk = ENTITIES[table].key
        firsts = rp.history(table).groupBy(F.col(hk).alias("_k")).agg(F.min("row_valid_from").alias("_first"))
        missing = s.where(F.col(offset).isNull()).select("id", F.col(key).alias("entity_key"), "first_created_at")
        j = missing.join(firsts, missing["entity_key"] == firsts["_k"], "left")
        reason = (
            F.when(F.col("entity_key").isNull(), "no_key")
            .when(F.col("_k").isNull(), "unknown_key")
            .when(F.col("first_created_at").isNull(), "no_created_at")
            .when(F.col("first_created_at") < F.col("_first"), "before_first_version")
            .otherwise("gap")
        )
        frames.append(j.select("id", F.lit(side).alias("side"), "entity_key", reason.alias("reason")))
    return union_all(frames)


def interview_hours_days(r: Recruiting) -> DataFrame:
    """Hours from creation to scheduling and days from finish to feedback."""
    iv, _ = r.staged("interviews")
    status = F.upper(F.col("status"))

    def last(name):
        return F.max(F.when(status == name, F.col("updated_at")))

    agg = iv.groupBy(F.col("interview_id").alias("id")).agg(
        F.min("created_at").alias("created_datetime"),
        last("SCHEDULED").alias("scheduled_datetime"),
        last("PENDING_FEEDBACK").alias("finished_datetime"),
        last("COMPLETED").alias("feedback_provided_datetime"),
    )
    return agg.select(
        "id", "created_datetime", "scheduled_datetime",
        units_between("created_datetime", "scheduled_datetime", "hour").alias("hours_to_schedule"),
        "finished_datetime", "feedback_provided_datetime",
        units_between("finished_datetime", "feedback_provided_datetime", "day").alias("days_to_feedback"),
    )


def interview_status_transition_counts(r: Recruiting) -> DataFrame:
    """Observed (previous status, status) steps across interview histories."""
    typed, order = r.staged("interviews")
    prev = with_previous(typed, "interview_id", order, "updated_at", "status", hot_key_rows=r.hot_key_rows)
    return prev.groupBy("previous_status", "status").agg(F.count(F.lit(1)).alias("transitions"))


def interview_versions_with_interviewer(r: Recruiting) -> DataFrame:
    """Every interview version with the interviewer's version valid at its update time."""
    iv, _ = r.staged("interviews")
    emp = r.history("employees").select("employee_id", "offset", "row_valid_from", "row_valid_to")
    ev = iv.select(
        F.col("offset").cast("long").alias("interview_offset"), "interview_id", "interviewer_id", "updated_at"
    )
    # Every interview version is an event, and one interviewer can carry a
    # large share of them: the sorted form splits such keys across tasks.
    j = point_in_time_join_sorted(
        ev, emp, event_key="interviewer_id", history_key="employee_id", event_time="updated_at",
        take={"offset": "_emp_offset"}, hot_key_rows=r.hot_key_rows,
    )
    return j.select(
        "interview_offset", "interview_id", "interviewer_id", "updated_at",
        F.col("_emp_offset").cast("long").alias("interviewer_offset"),
    )


def interview_volume_anomalies(
    r: Recruiting, start: str = "2024-01-01", end: str = "2025-12-31", days_back: int = 7, sensitivity: float = 3.0
) -> DataFrame:
    """Days whose interview change count is over ``sensitivity`` sample
    standard deviations from the mean of the previous ``days_back`` days.

    Counting is a distributed aggregate; only the per-day counts (one row
    per calendar day) meet in the final window.
    """
    raw = r.raw("interviews")
    day = F.to_date(from_epoch_micros("_updated_micros"))
    counts = raw.where(F.col("_updated_micros").isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    cal = raw.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    # One row per calendar day: the window below runs over this bounded
    # series, not over the log.
    series = cal.join(counts, "day", "left").select("day", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    w = Window.orderBy("day").rowsBetween(-days_back, -1)
    out = series.withColumn("baseline_mean", F.avg("row_count").over(w)).withColumn(
        "baseline_stddev", F.stddev_samp("row_count").over(w)
    )
    z = F.when(
        F.col("baseline_stddev").isNotNull() & (F.col("baseline_stddev") != 0),
        (F.col("row_count") - F.col("baseline_mean")) / F.col("baseline_stddev"),
    )
    out = out.withColumn("z_score", z)
    return out.select(
        "day", "row_count", "baseline_mean", "baseline_stddev", "z_score",
        F.coalesce(F.abs(F.col("z_score")) > sensitivity, F.lit(False)).alias("is_anomaly"),
    )


def skill_hierarchy_paths(r: Recruiting) -> DataFrame:
    """Root, depth and status of every current skill's parent chain.

    Pointer jumping: each round every unresolved skill jumps to the target
    of its target, doubling the distance covered, so a chain of length L
    resolves in about log2(L) rounds of one join each. Skills still
    unresolved after log2(N) + 1 rounds lie on or lead into a cycle. Each
    round's state is checkpointed to keep the plan short.
    """
    spark = r.spark
    ensure_checkpoint_dir(spark)
    nodes = r.dim_primary_skill().groupBy("id").agg(F.min("parent_id").alias("parent_id"))
    nodes = nodes.checkpoint(eager=True)
    ids = nodes.select(F.col("id").alias("_pid"))
    st = nodes.join(ids, nodes["parent_id"] == ids["_pid"], "left").select(
        "id",
        F.when(F.col("parent_id").isNull() | F.col("_pid").isNull(), F.col("id")).otherwise(F.col("parent_id")).alias("target"),
        F.when(F.col("parent_id").isNull() | F.col("_pid").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        F.when(F.col("parent_id").isNull(), F.lit("ok")).when(F.col("_pid").isNull(), F.lit("missing_parent")).alias("status"),
    ).checkpoint(eager=True)
    n = st.count()
    rounds = max(1, n.bit_length() + 1)
    for _ in range(rounds):
        if st.where(F.col("status").isNull()).limit(1).count() == 0:
            break
        t = st.select(F.col("id").alias("_tid"), F.col("target").alias("_tt"), F.col("steps").alias("_ts"),
                      F.col("status").alias("_tst"))
        j = st.join(t, (F.col("target") == F.col("_tid")) & F.col("status").isNull(), "left")
        st = j.select(
            "id",
            F.when(F.col("status").isNull(), F.col("_tt")).otherwise(F.col("target")).alias("target"),
            F.when(F.col("status").isNull(), F.col("steps") + F.col("_ts")).otherwise(F.col("steps")).alias("steps"),
            F.when(F.col("status").isNull(), F.col("_tst")).otherwise(F.col("status")).alias("status"),
        ).checkpoint(eager=True)
    cycle = F.col("status").isNull()
    return st.select(
        "id",
        F.when(cycle, F.lit(None).cast("string")).otherwise(F.col("target")).alias("root_id"),
        F.when(cycle, F.lit(None).cast("int")).otherwise(F.col("steps").cast("int")).alias("depth"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("path_status"),
    )


def _reachable(skills: DataFrame) -> DataFrame:
    """``id, above``: every skill with itself and all that its parent links
    lead to. Each round doubles the steps covered; a cycle adds its members
    once, so the rounds end when no pair is new."""
    own = skills.select("id", F.col("id").alias("above"))
    parents = skills.join(skills.select(F.col("id").alias("parent_id")), "parent_id").select("id", F.col("parent_id").alias("above"))
    now = materialize(own.unionAll(parents).distinct(), "skills-above")
    known, pairs = 0, now.count()
    while pairs > known:
        further = now.select(F.col("id").alias("above"), F.col("above").alias("next"))
        now = materialize(now.join(further, "above").select("id", F.col("next").alias("above")).distinct(), "skills-above")
        known, pairs = pairs, now.count()
    return now


def skill_interview_rollup(r: Recruiting) -> DataFrame:
    """Interviews of candidates with each skill, or with any skill below it.

    An interview has the skills that its candidate's version names; a reused
    offset can give it several. Interviews are counted by their set of skills
    before these meet the hierarchy, so each counts once for every skill
    above and the joins grow with the number of sets, not of interviews.
    """
    skills = materialize(r.dim_primary_skill().select("id", "parent_id").distinct(), "skills")
    ids = skills.select("id").distinct()
    named = r.dim_candidate().select(F.col("_offset").alias("candidate_offset"), F.col("primary_skill_id").alias("id"))
    of_version = named.join(ids, "id").groupBy("candidate_offset").agg(F.sort_array(F.collect_set("id")).alias("skills"))
    counted = r.fct_interview().groupBy("candidate_offset").agg(
        F.count("*").alias("n"), F.count("feedback_provided_datetime").alias("completed"))
    sets = counted.join(of_version, "candidate_offset").groupBy("skills").agg(F.sum("n").alias("n"), F.sum("completed").alias("completed"))
    each = materialize(sets.withColumn("id", F.explode("skills")), "skill-sets")
    direct = each.groupBy("id").agg(F.sum("n").alias("direct"))
    above = each.join(_reachable(skills), "id").select("skills", "n", "completed", F.col("above").alias("id")).distinct()
    total = above.groupBy("id").agg(F.sum("n").alias("total"), F.sum("completed").alias("completed"))
    found = ids.join(direct, "id", "left").join(total, "id", "left")
    return found.select(
        F.col("id").alias("skill_id"),
        *[F.coalesce(c, F.lit(0)).alias(f"{c}_interviews") for c in ("direct", "total", "completed")],
    )


# ----- raw batch reconciliation --------------------------------------------
def batch_load_summary(r: Recruiting) -> DataFrame:
    """Rows, distinct keys and update-time span of every landed batch file."""
    frames = []
    for t in RAW_TABLES:
        raw = r.raw(t)
        key = ENTITIES[t].source_key
        frames.append(
            raw.select(
                F.lit(t).alias("table_name"), F.col("_file").alias("file_name"), F.col(key).alias("_key"),
                F.col("_updated_micros").cast("long").alias("_upd"),
            )
        )
    rows = union_all(frames)
    agg = rows.groupBy("table_name", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_key").alias("keys"),
        F.min("_upd").alias("_min"),
        F.max("_upd").alias("_max"),
    )
    return agg.select(
        "table_name", "file_name", load_time_of_file("file_name").alias("load_time"), "rows", "keys",
        from_epoch_micros("_min").alias("min_updated_at"), from_epoch_micros("_max").alias("max_updated_at"),
    )


def late_arriving_rows(r: Recruiting) -> DataFrame:
    """Raw versions that arrived after a newer version of the same entity.

    Per key and file the newest update time is aggregated first; a window
    over those (one row per key and file) gives the newest time loaded by
    earlier files, which is joined back on (key, file).
    """
    frames = []
    for t in RAW_TABLES:
        key = ENTITIES[t].source_key
        frames.append(
            r.raw(t).select(
                F.lit(t).alias("table_name"), F.col(key).alias("entity_key"), F.col("_offset").alias("offset"),
                F.col("_updated_micros").cast("long").alias("_upd"), F.col("_file").alias("file_name"),
                _file_micros("_file").alias("_load"),
            )
        )
    rows = union_all(frames).where(F.col("entity_key").isNotNull() & F.col("_upd").isNotNull())
    per_file = rows.groupBy("table_name", "entity_key", "file_name", "_load").agg(F.max("_upd").alias("_fmax"))
    w = Window.partitionBy("table_name", "entity_key").orderBy("_load").rangeBetween(Window.unboundedPreceding, -1)
    prior = per_file.withColumn("_prior", F.max("_fmax").over(w)).select(
        "table_name", "entity_key", "file_name", "_prior"
    )
    late = rows.join(prior, ["table_name", "entity_key", "file_name"]).where(F.col("_upd") < F.col("_prior"))
    return late.select(
        "table_name", "entity_key", "offset", from_epoch_micros("_upd").alias("updated_at"), "file_name"
    )


def latest_candidates_changes(r: Recruiting) -> DataFrame:
    """Current candidate rows added and removed by the newest batch file."""
    raw = r.raw("candidates")
    newest = raw.select(F.max_by("_file", _file_micros("_file")).alias("f")).first()["f"]
    before_raw = raw.where(~F.coalesce(F.col("_file") == F.lit(newest), F.lit(False)))
    cols = ["offset", "candidate_id", "primary_skill_id", "staffing_status", "english_level", "job_function_id"]
    before = r.with_raw({"candidates": before_raw}).latest("candidates").select(*cols)
    after = r.latest("candidates").select(*cols)
    added = after.exceptAll(before).select(F.lit("added").alias("change"), *cols)
    removed = before.exceptAll(after).select(F.lit("removed").alias("change"), *cols)
    return added.unionByName(removed)


def dedup_by_offset(r: Recruiting) -> DataFrame:
    """One raw interview row per offset: newest update, then newest file,
    then greatest values as text; identical copies collapse."""
    raw = r.raw("interviews")
    others = [c for c in raw.columns if c not in ("_updated_micros", "_file")]
    order = [
        F.col("_updated_micros").cast("decimal(38,0)").desc_nulls_last(),
        F.col("_file").desc_nulls_last(),
        *text_order(others, descending=True),
    ]
    single, repeated = split_repeated(raw, "_offset")
    return single.unionByName(first_per_key(repeated, "_offset", order)).select(*raw.columns)


def staging_column_mapping(r: Recruiting) -> DataFrame:
    """The validated column mapping; evaluating it fails on a NULL, a
    repeated position or a repeated target column within a table."""
    return mapping_table(r.config())



# ----- operator-level jobs ----------------------------------------------------
def scd2_history(r: Recruiting) -> DataFrame:
    """Validity intervals of every version of every entity of the five logs."""
    frames = []
    for t in RAW_TABLES:
        h = r.history(t)
        frames.append(
            h.select(
                F.lit(t).alias("table_name"), F.col(ENTITIES[t].key).alias("entity_key"), "offset",
                "row_valid_from", "row_valid_to", "row_is_active",
            )
        )
    return union_all(frames)


def point_in_time_join(r: Recruiting) -> DataFrame:
    """Every interview version with the candidate version valid at its update time."""
    iv, _ = r.staged("interviews")
    cand = r.history("candidates").select("candidate_id", "offset", "row_valid_from", "row_valid_to")
    ev = iv.select(F.col("offset").cast("long").alias("interview_offset"), "interview_id", "candidate_id", "updated_at")
    j = point_in_time_join_sorted(
        ev, cand, event_key="candidate_id", history_key="candidate_id", event_time="updated_at",
        take={"offset": "_cand_offset"}, hot_key_rows=r.hot_key_rows,
    )
    return j.select(
        "interview_offset", "interview_id", "candidate_id", "updated_at",
        F.col("_cand_offset").cast("long").alias("candidate_offset"),
    )


def expected_rows_diff(r: Recruiting) -> DataFrame:
    """Reconcile current candidates from the history with the newest raw row per candidate.

    The expected side takes, per candidate, the raw row with the newest
    update time (NULL lowest), then the greatest offset and file; the actual
    side is the latest table. They differ where a version lacks an update
    time, which leaves two current rows in the history.
    """
    cols = ["offset", "candidate_id", "primary_skill_id", "staffing_status", "english_level", "job_function_id"]
    raw = r.raw("candidates").where(F.col("candidate_id").isNotNull())
    order = [
        F.col("_updated_micros").cast("decimal(38,0)").desc_nulls_last(),
        F.col("_offset").cast("decimal(38,0)").desc_nulls_last(),
        F.col("_file").desc_nulls_last(),
        *text_order([c for c in raw.columns if c not in ("_updated_micros", "_offset", "_file")], descending=True),
    ]
    newest = first_per_key(raw, "candidate_id", order).select(F.col("_offset").alias("offset"), *cols[1:])
    return Q.expected_rows_diff(r.latest("candidates"), newest, cols)


# ----- audits and durations ---------------------------------------------------
def _as_text(column: str, data_type: str):
    """Value as text; times with six decimals, whatever the session zone."""
    text = F.col(column).cast("string")
    if not data_type.startswith("timestamp"):
        return text
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")


def attribute_change_log(r: Recruiting, tables: list[str] = RAW_TABLES) -> DataFrame:
    """Every attribute change of every entity: one row per history row and
    staged column that differs from the version before."""
    logs = []
    for t in tables:
        rows, order = r.staged(t)
        key = ENTITIES[t].key
        compared = [c for c in r.columns(t) if c not in (key, "offset", "created_at", "updated_at")]
        types = dict(rows.dtypes)
        texts = rows.withColumn("_texts", F.array(*[_as_text(c, types[c]) for c in compared]))
        pairs = with_previous(texts, key, order, "updated_at", "_texts", "_before", hot_key_rows=r.hot_key_rows).where("_before is not null")
        columns = F.arrays_zip(F.array(*[F.lit(c) for c in compared]).alias("column_name"), F.col("_before").alias("old_value"), F.col("_texts").alias("new_value"))
        changed = F.filter(columns, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
        logs.append(pairs.select(F.lit(t).alias("table_name"), F.col(key).alias("entity_key"), "offset", F.col("updated_at").alias("changed_at"), F.inline(changed)))
    return union_all(logs)


INTERVIEW_STATUSES = ("DRAFT", "REQUESTED", "SCHEDULED", "IN_PROGRESS", "PENDING_FEEDBACK", "COMPLETED", "CANCELLED")


def _repeated_offsets(raw: DataFrame) -> DataFrame:
    """Per file, the rows whose offset stood in the same file or an earlier one."""
    files = raw.groupBy("_offset", "_file").agg(F.count("*").alias("n")).withColumn("load", _file_micros())
    earliest = F.min("load").over(Window.partitionBy("_offset"))  # one row per file at most
    return files.withColumn("earlier", earliest).where("n > 1 or earlier < load").select("_file", "n")


def batch_defects(r: Recruiting) -> DataFrame:
    """Bad rows by the batch file that brought them: ``table_name, file_name,
    defect, record_count``."""
    found = []

    def add(table: str, defect: str, rows: DataFrame) -> None:
        counted = rows.groupBy(F.col("_file").alias("file_name")).agg(F.sum("n").alias("record_count"))
        found.append(counted.select(F.lit(table).alias("table_name"), "file_name", F.lit(defect).alias("defect"), "record_count"))

    one = F.lit(1).alias("n")
    for t in RAW_TABLES:
        add(t, "missing_id", r.raw(t).where(F.col(ENTITIES[t].source_key).isNull()).select("_file", one))
        add(t, "duplicated_offset", _repeated_offsets(r.raw(t)))
    parents = {"job_function_id": ("job_functions", "job_function_id", "unknown_job_function"), "primary_skill_id": ("skills", "id", "unknown_skill")}
    for t in ("candidates", "employees"):
        for column, (parent, key, defect) in parents.items():
            # A value is looked up once per file, so a frequent one is no burden.
            values = r.raw(t).where(F.col(column).isNotNull()).groupBy("_file", F.col(column).alias("_value")).agg(F.count("*").alias("n"))
            add(t, defect, values.join(r.raw(parent).select(F.col(key).alias("_value")), "_value", "left_anti"))
    add("interviews", "wrong_status", r.raw("interviews").where(~F.col("status").isin(*INTERVIEW_STATUSES)).select("_file", one))
    return union_all(found)


def interview_time_to_fill(r: Recruiting) -> DataFrame:
    """Exact median minutes from creation to completion, by month and the
    interviewer's job function.

    Interviews are counted by their minutes first, so that a group of any
    size comes down to its distinct values.
    """
    fact = r.fct_interview().where("created_datetime is not null and feedback_provided_datetime is not null")
    functions = r.dim_employee().select(F.col("_offset").alias("interviewer_offset"), "job_function_id").where("interviewer_offset is not null").distinct()
    filled = fact.join(functions, "interviewer_offset", "left").select(
        F.trunc("created_date", "month").alias("month"), "job_function_id",
        units_between("created_datetime", "feedback_provided_datetime", "minute").alias("minutes"))
    values = filled.groupBy("month", "job_function_id", "minutes").agg(F.count("*").alias("n"))
    group = Window.partitionBy("month", "job_function_id")
    ranked = values.withColumns({"last": F.sum("n").over(group.orderBy("minutes")), "all": F.sum("n").over(group)})
    lower, upper = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1

    def at(rank):
        return F.max(F.when((F.col("last") - F.col("n") < rank) & (rank <= F.col("last")), F.col("minutes")))

    return ranked.groupBy("month", "job_function_id").agg(F.max("all").alias("interviews"), ((at(lower) + at(upper)) / 2).alias("median_minutes"))
