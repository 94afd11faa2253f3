"""Column expressions shared by every model.

Everything here returns a ``Column`` so Catalyst can fold it into the
surrounding projection and keep it inside whole-stage code generation.
No expression depends on the session time zone: instants are
``timestamp_ntz`` and calendar arithmetic uses field extraction, never a
round trip through zoned timestamps.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"
# Far-future instant that stands for an open (current) validity end.
OPEN_END_NTZ = "9999-12-31 00:00:00"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ISO text."""
    return F.lit(text).cast("timestamp_ntz")


def from_epoch_micros(c: Column | str) -> Column:
    """Epoch microseconds, as text or a number, to ``timestamp_ntz``.

    The value is added to a zoneless epoch, so the result is the same in
    every session time zone. Values with 15 digits (before 2001-09-09)
    are read the same way as 16-digit ones.
    """
    return F.timestamp_add("MICROSECOND", col(c).cast("long"), ntz_literal(EPOCH_NTZ))


def load_time_of_file(file_name: Column | str) -> Column:
    """Load instant encoded in a batch file name ``<entity>_<epoch micros>.csv``."""
    digits = F.regexp_extract(col(file_name), r"_(\d+)\.[A-Za-z0-9]+$", 1)
    return from_epoch_micros(F.when(digits != "", digits))


def parse_boolean(c: Column | str, strict: bool = True) -> Column:
    """Boolean text: ``true``/``false`` in any case, or ``1``/``0``.

    Anything else fails the job in strict mode and becomes NULL otherwise.
    """
    c = col(c)
    low = F.lower(c)
    out = F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))
    if strict:
        out = out.when(c.isNotNull(), F.raise_error(F.concat(F.lit("not a boolean: "), c)))
    return out


_VARCHAR = re.compile(r"^\s*(?:VARCHAR|STRING|TEXT|CHAR)\s*(?:\(\s*(\d+)\s*\))?\s*$", re.I)
_DECIMAL = re.compile(r"^\s*(?:NUMBER|NUMERIC|DECIMAL)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*$", re.I)


def cast_as(c: Column | str, data_type: str, strict: bool = True) -> Column:
    """Cast raw text to a warehouse type named as in the column mapping.

    Supported: ``VARCHAR``/``VARCHAR(n)`` (text kept as is; over-long values
    fail the job), ``BOOLEAN``, ``INTEGER``/``INT``, ``BIGINT``,
    ``NUMBER(p,s)``, ``DATE`` and ``TIMESTAMP_NTZ`` (epoch microseconds).
    ``strict=False`` turns every failure into NULL instead.
    """
    c = col(c)
    t = data_type.strip().upper()
    m = _VARCHAR.match(t)
    if m:
        if not m.group(1):
            return c
        n = int(m.group(1))
        if strict:
            return F.when(
                F.length(c) > n,
                F.raise_error(F.concat(F.lit(f"value longer than {n} characters: "), F.substring(c, 1, 80))),
            ).otherwise(c)
        return F.when(F.length(c) <= n, c)
    if t == "BOOLEAN":
        return parse_boolean(c, strict)
    if t in ("INTEGER", "INT"):
        return c.cast("int") if strict else c.try_cast("int")
    if t == "BIGINT":
        return c.cast("long") if strict else c.try_cast("long")
    m = _DECIMAL.match(t)
    if m:
        p, s = int(m.group(1) or 38), int(m.group(2) or 0)
        return c.cast(f"decimal({p},{s})") if strict else c.try_cast(f"decimal({p},{s})")
    if t == "DATE":
        return c.cast("date") if strict else c.try_cast("date")
    if t in ("TIMESTAMP_NTZ", "TIMESTAMP"):
        micros = c.cast("long") if strict else c.try_cast("long")
        return F.timestamp_add("MICROSECOND", micros, ntz_literal(EPOCH_NTZ))
    raise ValueError(f"unsupported target type: {data_type}")


def offset_number(c: Column | str) -> Column:
    """An offset text as a number for ordering; NULL when it is not numeric."""
    return col(c).try_cast("decimal(38,0)")


def units_between(start: Column | str, end: Column | str, unit: str) -> Column:
    """Signed count of ``unit`` boundaries crossed from ``start`` to ``end``.

    10:00:59 to 10:01:00 is one minute; 23:59 to 00:00 is one day. Built
    from whole-day differences and field extraction, so it does not depend
    on the session zone. NULL if either side is NULL.
    """
    a, b = col(start), col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    unit = unit.lower()
    if unit == "day":
        return days
    hours = days * 24 + (F.hour(b) - F.hour(a))
    if unit == "hour":
        return hours
    minutes = hours * 60 + (F.minute(b) - F.minute(a))
    if unit == "minute":
        return minutes
    if unit == "second":
        return minutes * 60 + (F.second(b) - F.second(a))
    raise ValueError(f"unsupported unit: {unit}")


def open_end(c: Column | str) -> Column:
    """Replace an open validity end with 9999-12-31."""
    return F.coalesce(col(c), ntz_literal(OPEN_END_NTZ))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact signed microseconds from ``start`` to ``end``.

    Both are zoneless. Built from whole days and the time of day, so a
    session zone's clock changes between them do not count.
    """
    a, b = col(start), col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * 86_400_000_000 + _micros_of_day(b) - _micros_of_day(a)


def _micros_of_day(c: Column) -> Column:
    seconds = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")  # with its fraction
    return (F.hour(c) * 60 + F.minute(c)).cast("long") * 60_000_000 + seconds
