"""Quality rules: plain counts of a text, and how much it reads like a
trusted part of the corpus.

The second rule compares two multinomials over hashed character n-grams, one
of trusted documents and one of the whole corpus. A document's score is the
mean log-likelihood ratio of its n-grams, so length does not matter. What
the trusted texts never contain, such as rows of symbols, pulls it down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.frames import map_texts

#: Bytes in an n-gram.
GRAM_BYTES = 3
#: Hashed n-gram counters, a table of fixed size.
COUNTERS = 1 << 18
#: Lowest mean log-likelihood ratio of a kept document, in nats per n-gram.
LEAST_SCORE = -0.3

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word runs that occur twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    pairs = np.unique(codes[:-1] * len(number) + codes[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(number) + codes[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    hit = np.zeros(n, bool)
    for i in range(3):
        hit[i : n - 2 + i] |= again
    return int(hit.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(" \t\n\r\x0b\x0c"):
            seen.add(line)
    chars = len(text) - sum(text.count(c) for c in " \t\n\r\x0b\x0c")
    return len(words), chars, len(_SYMBOLS.findall(text)), repeated_lines, _repeated_words(words)


def gram_slots(text: str, size: int = GRAM_BYTES) -> np.ndarray:
    """Counter of every run of ``size`` bytes, white space runs as one space."""
    data = np.frombuffer(_SPACE.sub(" ", text).encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64)
    n = max(len(data) - size + 1, 0)
    code = np.zeros(n, np.uint64)
    for i in range(size):
        code = code * np.uint64(257) + data[i : i + n] + np.uint64(1)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def fit_likeness(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every counter, trusted against all documents.

    ``docs`` has ``text`` and boolean ``trusted`` (NULL: not trusted). All
    n-grams of all documents are counted, per task first, then by counter.
    Each multinomial has one case added in proportion to the corpus, so an
    unseen n-gram weighs nothing. Without trusted rows all ratios are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, COUNTERS), np.int64)
        for batch in batches:
            for text, trusted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                slots, times = np.unique(gram_slots(text or ""), return_counts=True)
                counts[0, slots] += times
                if trusted:
                    counts[1, slots] += times
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), pa.array(counts[0, some]), pa.array(counts[1, some])], names=["slot", "n", "trusted"]
        )

    summed = docs.select("text", "trusted").mapInArrow(count, "slot int, n long, trusted long")
    table = summed.groupBy("slot").agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")).toPandas()  # COUNTERS rows at most
    ratios = np.zeros(COUNTERS)
    n, trusted = table["n"].to_numpy(float), table["trusted"].to_numpy(float)
    if trusted.sum():
        raw = n / n.sum()
        ratios[table["slot"].to_numpy(np.int64)] = np.log((trusted + raw * len(n)) / (trusted.sum() + len(n)) / raw)
    return ratios


def apply_quality_rules(docs: DataFrame, ratios: np.ndarray, least_score: float = LEAST_SCORE) -> DataFrame:
    """Replace ``text`` by its counts and verdicts; other columns stay.

    Adds the counts of ``text_counts`` as longs, ``base_failed`` (under 50
    words, or over half of them in repeated runs), ``likeness`` (0 for texts
    of fewer than three bytes) and ``kept``. NULL counts as empty.
    """
    held = docs.sparkSession.sparkContext.broadcast(ratios)  # COUNTERS doubles

    def judge(text: str) -> tuple:
        counts = text_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        slots = gram_slots(text)
        likeness = float(held.value[slots].mean()) if len(slots) else 0.0
        return *counts, failed, likeness, not failed and likeness >= least_score

    return map_texts(docs, "text", judge, (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, likeness double, kept boolean"))
