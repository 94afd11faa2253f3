"""Temporal operators: point-in-time joins, milestone pivots and the
search for overlapping validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import EPOCH_NTZ, micros_between, ntz_literal, open_end
from vaultline.operators.ordered import Asc, ordered_scan
from vaultline.sources.storage import materialize


def point_in_time_join(
    events: DataFrame,
    history: DataFrame,
    *,
    event_key: str,
    history_key: str,
    event_time: str,
    take: dict[str, str],
    start: str = "row_valid_from",
    end: str = "row_valid_to",
    how: str = "left",
) -> DataFrame:
    """Attach the history version valid at each event's time.

    A version matches when its key equals the event's key and
    ``start <= time < end`` (an open end matches every later time), so a
    time exactly at a version change matches only the newer version. With
    ``how='left'`` an event without a match keeps its row with NULLs.
    ``take`` maps history columns to output names.

    Planned as an equi-join on the key with a range residual, never a
    nested loop; adaptive execution splits a skewed event side and turns
    the join into a broadcast when the history side is measured small.
    """
    h = history.select(
        F.col(history_key).alias("_pit_key"),
        F.col(start).alias("_pit_start"),
        F.col(end).alias("_pit_end"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    t = F.col(event_time)
    cond = (
        (F.col(event_key) == F.col("_pit_key"))
        & (F.col("_pit_start") <= t)
        & (F.col("_pit_end").isNull() | (t < F.col("_pit_end")))
    )
    return events.join(h, cond, how).drop("_pit_key", "_pit_start", "_pit_end")


def milestones(
    df: DataFrame,
    key: str | list[str],
    status_col: str,
    time_col: str,
    statuses: list[tuple[str, str]],
    extra: list[Column] = (),
) -> DataFrame:
    """Last time each status was seen per key, matching status case-insensitively.

    ``statuses`` lists ``(STATUS, output column)``; a status never seen
    gives NULL and unknown statuses are ignored. One aggregate with partial
    (map-side) aggregation, so hot keys are combined before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    s = F.upper(F.col(status_col))
    aggs = [F.max(F.when(s == name, F.col(time_col))).alias(out) for name, out in statuses]
    return df.groupBy(*keys).agg(*extra, *aggs)


def intersecting_pairs(intervals: DataFrame, *, key: str, row_id: str, start: str, end: str) -> DataFrame:
    """Pairs of intervals ``[start, end)`` of one key that share an instant.

    Returns the key and ``first`` and ``second``, structs of ``start, id,
    end``; the first starts earlier or, at equal starts, has the smaller id.
    Rows with a NULL anywhere and rows with equal ids form no pairs; an empty
    interval meets those that it lies strictly inside.

    Time is cut into blocks as wide as an interval is long (rounded up to a
    power of two), so each interval lies in two blocks at most. A start is
    looked up in its block of every width in use, and is compared only with
    intervals about as long as the distance to them: one very long interval
    does not meet all rows of its key.
    """
    row = F.struct(F.col(start).alias("start"), F.col(row_id).alias("id"), F.col(end).alias("end"))
    begin, finish = (micros_between(ntz_literal(EPOCH_NTZ), c) for c in (start, end))
    rows = intervals.select(F.col(key).alias("key"), row.alias("row"), begin.alias("begin"), (finish - 1).alias("last"))
    rows = materialize(rows.withColumn("width", F.length(F.bin(F.greatest(F.col("last") - F.col("begin"), F.lit(0))))), "intervals")

    def block(at: str) -> Column:
        return F.call_function("shiftright", F.col(at), F.col("width"))

    holders = rows.where("begin <= last").select(
        "key", "width", F.explode(F.sequence(block("begin"), block("last"))).alias("block"), F.col("row").alias("first"))
    widths = [r["width"] for r in holders.select("width").distinct().collect()]  # 64 at most
    starts = rows.select("key", "begin", F.col("row").alias("second"), F.explode(F.array(*[F.lit(w) for w in widths]).cast("array<int>")).alias("width"))
    pairs = holders.join(starts.select("key", "width", block("begin").alias("block"), "second"), ["key", "width", "block"])
    earlier = F.struct("first.start", "first.id") < F.struct("second.start", "second.id")
    met = earlier & (F.col("first.id") != F.col("second.id")) & (F.col("second.start") < F.col("first.end")) & (F.col("first.start") < F.col("second.end"))
    return pairs.where(met).select(F.col("key").alias(key), "first", "second")


def overlapping_pairs(
    history: DataFrame,
    *,
    key: str,
    offset: str,
    start: str = "row_valid_from",
    end: str = "row_valid_to",
    empty_overlaps: bool = True,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Ordered pairs of versions of one key whose intervals intersect.

    Versions a and b overlap when their offsets differ as text and
    ``a.start < end(b)`` and ``end(a) > b.start``, an open end counting as
    9999-12-31 and a NULL start never overlapping. With
    ``empty_overlaps=False`` an empty interval ``[t, t)`` overlaps nothing.
    Each pair appears in both orders. Output: key, ``offset_a``, ``offset_b``.

    Pairs are only formed among suspects, found by one sorted pass per key
    (a version is a suspect when an earlier version ends after it starts or
    the next version starts before it ends), so a correct history with
    millions of versions per key forms no pairs at all. Suspects meet as in
    ``intersecting_pairs``.
    """
    rows = history.where(F.col(start).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(offset).cast("string").alias("_off"),
        F.col(start).alias("_s"),
        open_end(F.col(end)).alias("_e"),
    )
    if not empty_overlaps:
        rows = rows.where(F.col("_s") < F.col("_e"))
    order = [Asc(F.col("_s"), nulls_last=True), Asc(F.col("_e")), Asc(F.col("_off"))]
    scanned = ordered_scan(
        rows, "_k", order, "_s", carry=["_s"], next_row=True, prefix_max="_e", hot_key_rows=hot_key_rows
    )
    # If a precedes b in this order and they overlap, then b sees a.end in
    # its prefix maximum (a.end > b.start) and the row after a starts no
    # later than b (so before a.end): both are flagged.
    suspect = (F.col("_prefix_max") > F.col("_s")) | (F.col("_next")["_s"] < F.col("_e"))
    sus = scanned.where(suspect).select("_k", "_off", "_s", "_e")
    pairs = intersecting_pairs(sus, key="_k", row_id="_off", start="_s", end="_e")
    both = F.array(*[F.struct(F.col(f"{a}.id").alias("offset_a"), F.col(f"{b}.id").alias("offset_b")) for a, b in (("first", "second"), ("second", "first"))])
    return pairs.select(F.col("_k").alias(key), F.inline(both))


def point_in_time_join_sorted(
    events: DataFrame,
    history: DataFrame,
    *,
    event_key: str,
    history_key: str,
    event_time: str,
    take: dict[str, str],
    start: str = "row_valid_from",
    end: str = "row_valid_to",
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Left point-in-time join as one ordered pass per key, no row pairs.

    Versions and events of a key are merged into one stream ordered by
    time (versions first at equal times); each event takes the latest
    version that started at or before it (by start, then end, an open end
    last) and keeps it if the event falls before that version's end. This
    equals ``point_in_time_join`` when the versions of a key do not
    overlap, as in histories built by ``with_validity``; the stream is
    scanned with ``ordered_scan``, so hot keys are split across tasks and
    the cost is one sort, whatever the number of events and versions.
    """
    payload = F.struct(
        F.col(start).alias("s"),
        open_end(F.col(end)).alias("e"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    event_row = F.struct(*[F.col(c) for c in events.columns])
    versions = history.where(F.col(start).isNotNull() & F.col(history_key).isNotNull()).select(
        F.col(history_key).alias("_pk"), F.col(start).alias("_t"), F.lit(0).alias("_kind"), payload.alias("_v"),
    )
    versions = versions.withColumn("_row", F.lit(None).cast(events.select(event_row.alias("r")).schema["r"].dataType))
    probe_ok = F.col(event_key).isNotNull() & F.col(event_time).isNotNull()
    probes = events.where(probe_ok).select(
        F.col(event_key).alias("_pk"), F.col(event_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(versions.schema["_v"].dataType).alias("_v"), event_row.alias("_row"),
    )
    # Ordered by time; at equal times versions come before events.
    order = [Asc(F.col("_t"), nulls_last=True), Asc(F.col("_kind"))]
    scanned = ordered_scan(
        versions.unionByName(probes), "_pk", order, "_t", carry=["_t"], prefix_max="_v", hot_key_rows=hot_key_rows
    )
    v = F.col("_prefix_max")
    matched = scanned.where(F.col("_kind") == 1).select(
        "_row.*", *[F.when(F.col("_t") < v["e"], v[dst]).alias(dst) for dst in take.values()]
    )
    unmatched = events.where(~F.coalesce(probe_ok, F.lit(False))).select(
        "*", *[F.lit(None).cast(history.schema[src].dataType).alias(dst) for src, dst in take.items()]
    )
    return matched.unionByName(unmatched)
