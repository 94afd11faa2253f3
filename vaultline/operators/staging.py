"""Typing a raw change log by its column mapping and building its history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import cast_as, offset_number
from vaultline.operators.ordered import Asc
from vaultline.sources.mapping import ColumnMapping

log = logging.getLogger(__name__)

_TEXT_PREFIXES = ("VARCHAR", "STRING", "TEXT", "CHAR")


def _is_text(data_type: str) -> bool:
    return data_type.strip().upper().startswith(_TEXT_PREFIXES)


def apply_mapping(
    raw: DataFrame,
    mappings: list[ColumnMapping],
    *,
    source_key: str | None = None,
    keep: list[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Select, cast and rename raw columns as the mapping says.

    Rows whose ``source_key`` is NULL are dropped before casting. Raw
    columns that are not mapped are dropped, except those in ``keep``.
    Mapping rows naming a column the raw table lacks are skipped.
    """
    present = set(raw.columns)
    used = [m for m in mappings if m.raw_column in present]
    for m in mappings:
        if m.raw_column not in present:
            log.warning("mapped column %s is not in the raw table; skipped", m.raw_column)
    if source_key is not None:
        raw = raw.where(F.col(source_key).isNotNull())
    cols = [cast_as(F.col(m.raw_column), m.data_type, strict).alias(m.target_column) for m in used]
    return raw.select(*cols, *[F.col(k) for k in keep])


def version_order(texts: list[str], time_col: str, offset_col: str, file_col: str | None) -> list[Asc]:
    """Total order of versions: time (NULL last), offset as a number, file,
    then ``texts``, the columns with every mapped value's raw text (NULL first).

    These are plain columns: a window would compute any other term before its
    shuffle and carry it there beside the column."""
    order = [Asc(F.col(time_col), nulls_last=True), Asc(offset_number(F.col(offset_col)))]
    if file_col:
        order.append(Asc(F.col(file_col)))
    return order + [Asc(F.col(c)) for c in texts]


def stage(
    raw: DataFrame,
    mappings: list[ColumnMapping],
    *,
    source_key: str,
    file_col: str | None = "_file",
    offset_col: str = "offset",
    time_col: str = "updated_at",
    strict: bool = True,
) -> tuple[DataFrame, list[Asc]]:
    """Typed rows of a raw log plus the columns its version order needs.

    Returns the typed DataFrame (mapped columns, then ``_file`` and the raw
    text of non-text columns as ``_raw_<target>``) and the version order.
    """
    present = set(raw.columns)
    used = [m for m in mappings if m.raw_column in present]
    keep = [file_col] if file_col and file_col in present else []
    # The raw text of non-text columns travels beside the typed value; it
    # only breaks ordering ties and is dropped after the window.
    types = dict(raw.dtypes)
    raw_texts = [m for m in used if not _is_text(m.data_type) or types[m.raw_column] != "string"]
    typed = raw.where(F.col(source_key).isNotNull()).select(
        *[cast_as(F.col(m.raw_column), m.data_type, strict).alias(m.target_column) for m in used],
        *[F.col(k) for k in keep],
        *[F.col(m.raw_column).cast("string").alias(f"_raw_{m.target_column}") for m in raw_texts],
    )
    texts = [f"_raw_{m.target_column}" if m in raw_texts else m.target_column for m in used]
    return typed, version_order(texts, time_col, offset_col, file_col if keep else None)
