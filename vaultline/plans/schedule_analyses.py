"""Analyses of when interviews took place, what followed them and how their
monthly figures were revised, and a profile of every load.

Every function takes a ``Recruiting`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.columns import load_time_of_file, ntz_literal, units_between
from vaultline.operators.history import with_previous
from vaultline.operators.ordered import Asc
from vaultline.operators.quality import union_all
from vaultline.operators.temporal import intersecting_pairs, milestones, point_in_time_join_sorted
from vaultline.plans.recruiting import ENTITIES, MILESTONES, Recruiting
from vaultline.sources.storage import materialize

#: Start of the time before an entity's first event.
_BEFORE_ALL = "0001-01-01 00:00:00"


def _load_date() -> Column:
    return F.to_date(load_time_of_file("_file"))


def interviewer_double_bookings(r: Recruiting) -> DataFrame:
    """Pairs of interviews that one interviewer held at the same time, with
    the span in which both were running."""
    held = r.interview_summary().where("started_datetime < finished_datetime")
    pairs = intersecting_pairs(held, key="interviewer_id", row_id="interview_id", start="started_datetime", end="finished_datetime")
    return pairs.select(
        "interviewer_id", F.col("first.id").alias("first_id"), F.col("second.id").alias("second_id"),
        F.col("second.start").alias("overlap_from"), F.least("first.end", "second.end").alias("overlap_to"))


def interview_to_staffing(r: Recruiting) -> DataFrame:
    """The candidate's staffing status when an interview was completed, and
    when the candidate was next staffed.

    A staffing is a version with status ``Staffed`` after another status or
    none. Each closes the span since the staffing before it, so the next one
    is found like a version valid at an instant.
    """
    completed = materialize(
        r.interview_summary().where("feedback_provided_datetime is not null").select(
            F.col("interview_id").alias("id"), "candidate_id", F.col("feedback_provided_datetime").alias("completed_at")),
        "completed-interviews")
    history, order = r.history_with_helpers("candidates")
    history = materialize(
        with_previous(history, "candidate_id", order, "updated_at", "staffing_status", "status_before", hot_key_rows=r.hot_key_rows)
        .select("candidate_id", "staffing_status", "status_before", "row_valid_from", "row_valid_to"), "staffing-history")
    staffed = history.where("staffing_status = 'Staffed' and not status_before <=> 'Staffed' and row_valid_from is not null").select(
        "candidate_id", F.col("row_valid_from").alias("staffed_at"))
    spans = with_previous(staffed, "candidate_id", [Asc(F.col("staffed_at"))], "staffed_at", "staffed_at", "since", hot_key_rows=r.hot_key_rows)
    spans = spans.withColumn("since", F.coalesce("since", ntz_literal(_BEFORE_ALL))).withColumn("until", F.col("staffed_at"))

    def at_completion(events: DataFrame, versions: DataFrame, start: str, end: str, take: dict[str, str]) -> DataFrame:
        return point_in_time_join_sorted(
            events, versions, event_key="candidate_id", history_key="candidate_id", event_time="completed_at",
            take=take, start=start, end=end, hot_key_rows=r.hot_key_rows)

    known = at_completion(completed, history, "row_valid_from", "row_valid_to", {"staffing_status": "status_at_completion"})
    return at_completion(known, spans, "since", "until", {"staffed_at": "staffed_at"})


def interview_figures_by_load(r: Recruiting) -> DataFrame:
    """Monthly interview figures as they were known after every load.

    A batch changes the figures only by the interviews it touches: each
    leaves its month with its old values and enters one with its new values.
    Running totals of these changes give the figures of every load, so no
    batch is computed from all earlier rows again.
    """
    rows, _ = r.staged("interviews")
    rows = rows.withColumn("load_date", _load_date())
    touched = milestones(rows, ["interview_id", "load_date"], "status", "updated_at", MILESTONES, extra=[F.min("created_at").alias("created")])
    so_far = Window.partitionBy("interview_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per load
    known = touched.select("interview_id", "load_date", F.min("created").over(so_far).alias("created"), *[F.max(c).over(so_far).alias(c) for _, c in MILESTONES])
    state = known.select("interview_id", "load_date", F.struct(
        F.trunc("created", "month").alias("month"),
        F.col("feedback_provided_datetime").isNotNull().cast("long").alias("completed"),
        F.col("cancelled_datetime").isNotNull().cast("long").alias("cancelled"),
        units_between("started_datetime", "finished_datetime", "minute").alias("duration"),
        units_between("finished_datetime", "feedback_provided_datetime", "minute").alias("delay"),
    ).alias("new"))
    old = F.lag("new").over(Window.partitionBy("interview_id").orderBy("load_date"))
    steps = state.withColumn("old", old).select("load_date", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("s")))))
    sums = {
        "interviews": F.col("sign"), "completed": F.col("sign") * F.col("s.completed"), "cancelled": F.col("sign") * F.col("s.cancelled"),
        "durations": F.when(F.col("s.duration").isNotNull(), F.col("sign")), "duration": F.col("sign") * F.col("s.duration"),
        "delays": F.when(F.col("s.delay").isNotNull(), F.col("sign")), "delay": F.col("sign") * F.col("s.delay"),
    }
    changes = steps.where("s is not null").groupBy("load_date", F.col("s.month").alias("month")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    changes = materialize(changes, "figure-changes")
    loads = [x["load_date"] for x in r.raw("interviews").select(_load_date().alias("load_date")).distinct().collect()]  # one per day
    none = [F.lit(None).cast("long").alias(n) for n in sums]
    every = changes.select("month").distinct().select(F.explode(F.array(*[F.lit(d).cast("date") for d in loads])).alias("load_date"), "month", *none)
    by_load = changes.unionByName(every).groupBy("load_date", "month").agg(*[F.sum(n).alias(n) for n in sums])
    month = Window.partitionBy("month").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = by_load.select("load_date", "month", *[F.coalesce(F.sum(n).over(month), F.lit(0)).alias(n) for n in sums])
    return totals.where("interviews > 0").select(
        "load_date", "month", "interviews", "completed", "cancelled",
        F.when(F.col("durations") > 0, F.col("duration") / F.col("durations")).alias("mean_interview_duration"),
        F.when(F.col("delays") > 0, F.col("delay") / F.col("delays")).alias("mean_feedback_delay"))


def column_profile_by_batch(r: Recruiting) -> DataFrame:
    """Rows, NULLs, lengths, different and never-seen values of every raw
    column, by log and load date.

    Equal values of a batch are counted together first, so that a frequent
    value is one row from there on. Files whose name has no load time form
    the first batch of their log.
    """
    logs = []
    for t in ENTITIES:
        raw = r.raw(t)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in raw.columns if c != "_file"])
        logs.append(raw.select(F.lit(t).alias("table_name"), _load_date().alias("load_date"), F.inline(cells)))
    column = ["table_name", "column_name"]
    values = union_all(logs).groupBy(*column, "load_date", "value").agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy(*column, "value").orderBy(F.asc_nulls_first("load_date"))) == 1  # one row per load
    filled = F.col("value").isNotNull()
    return values.withColumn("is_new", first & filled).groupBy("table_name", "load_date", "column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), F.count_if("is_new").alias("new_count"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"))
