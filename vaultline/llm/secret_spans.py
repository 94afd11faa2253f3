"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, cloud access key
ids, and long hexadecimal strings. Beyond those, every long token of letters
and digits is tested for randomness in the smallest encoding that fits it:
uniform use of the alphabet (chi-squared), runs above and below the middle,
and serial correlation. Tokens for which these find structure are ordinary.
For the others, a second runs test gives the chance that an ordinary name or
path changes between words, capitals and digits as often. Tokens are reported
by a false discovery rate on these chances, set per length over the whole
corpus: of the reported ones, at most that share should be ordinary.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.frames import map_texts, unused_name
from vaultline.sources.storage import materialize

#: Kinds of span, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Random bits a token must be able to hold to be tested.
LEAST_BITS = 90
#: Share of the reported tokens that may be ordinary names or paths.
FALSE_DISCOVERIES = 0.01
#: Share of the truly random tokens that the three tests may take for ordinary.
MISSED = 0.01
#: Chance that a new word or number starts at a character of an ordinary token without a separator before it.
WORD_STARTS = 0.1
#: Steps of -log10(p) in which p-values are counted, up to 30.
STEPS_PER_DECADE = 20

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
_PATH_PART = re.compile(r"[^/]{16,}")

_WORD_START = re.compile(r"(?<=[a-z])[A-Z]|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")

_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of the encodings, smallest first.
_ALPHABETS = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER + "234567",
    _DIGITS + _UPPER.lower(),
    _DIGITS + _UPPER,
    _UPPER + _UPPER.lower() + _DIGITS,
    _UPPER + _UPPER.lower() + _DIGITS + "+/",
    _UPPER + _UPPER.lower() + _DIGITS + "-_",
]
_CODES = [{c: i for i, c in enumerate(a)} for a in _ALPHABETS]


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def structure_p_value(token: str) -> float | None:
    """Chance that a random string of the token's length and encoding looks
    as structured as the token. None if it fits no encoding, lacks letters or
    digits, or is too short to tell."""
    body = token.rstrip("=")
    if not re.search("[0-9]", body) or not re.search("[A-Za-z]", body):
        return None
    codes = next((c for c in _CODES if all(x in c for x in body)), None)
    if codes is None or len(body) * math.log2(len(codes)) < LEAST_BITS:
        return None
    x = np.array([codes[c] for c in body], float)
    n, k = len(x), len(codes)
    counts = np.bincount(x.astype(int), minlength=k)
    # Chi-squared with its exact mean and variance, as a scaled chi-squared (cube-root normal form).
    mean, variance = k - 1, 2 * (k - 1) * (n - 1) / n
    freedom = 2 * mean**2 / variance
    spread = 2 / (9 * freedom)
    uniform = _upper_tail(((((counts**2).sum() * k / n - n) / mean) ** (1 / 3) - (1 - spread)) / math.sqrt(spread))
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * a * b / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    in_runs = 2 * _upper_tail(abs(runs - expected) / math.sqrt(variance)) if variance > 0 else 2.0 ** (1 - n)
    centred = x - x.mean()
    power = (centred**2).sum()
    serial = 2 * _upper_tail(abs((centred[1:] * centred[:-1]).sum() / power * math.sqrt(n) + 1 / math.sqrt(n))) if power else 0.0
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, in_runs, serial))
    return math.exp(-half) * (1 + half + half**2 / 2)  # Fisher's combination of three tests


def ordinary_p_value(token: str) -> float:
    """Chance that words and numbers start as often inside an ordinary token
    of this length, a binomial tail."""
    n, starts = len(token.rstrip("=")) - 1, len(_WORD_START.findall(token))
    k = np.arange(n + 1)
    ways = np.append(0, np.cumsum(np.log((n - k[:-1]) / k[1:])))  # logarithms, since binomials of long tokens pass any float
    return min(1.0, float(np.exp(ways + k * math.log(WORD_STARTS) + (n - k) * math.log(1 - WORD_STARTS))[starts:].sum()))


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every token. One that fits no encoding, such as a
    path with hyphens, is taken apart at its slashes."""
    for m in _TOKEN.finditer(text):
        if "/" in m[0] and ("-" in m[0] or "_" in m[0]):
            yield from ((m.start() + part.start(), m.start() + part.end()) for part in _PATH_PART.finditer(m[0]))
        else:
            yield m.span()


def find_spans(text: str) -> tuple[list[dict], list[dict]]:
    """Known secrets ``(start, kind, end)`` and, outside them, tested tokens
    ``(start, end, length, step)`` with ``step`` the binned -log10 of the
    chance that they are ordinary."""
    known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    known += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known.sort()
    ends: list[int] = []  # latest end of the known spans up to each one
    for _, _, end in known:
        ends.append(max(end, ends[-1] if ends else 0))
    starts = [s for s, _, _ in known]
    tested = []
    for start, end in _tokens(text):
        before = int(np.searchsorted(starts, end))
        if before and ends[before - 1] > start:
            continue
        random = structure_p_value(text[start:end])
        if random is not None:
            p = ordinary_p_value(text[start:end]) if random >= MISSED else 1.0
            step = min(int(-math.log10(max(p, 1e-30)) * STEPS_PER_DECADE), 30 * STEPS_PER_DECADE)
            tested.append({"start": start, "end": end, "length": (end - start).bit_length(), "step": step})
    return [{"start": s, "kind": k, "end": e} for s, k, e in known], tested


def _reported_from(tested: DataFrame, rate: float) -> DataFrame:
    """Per length class the lowest step whose tokens are reported, by the
    Benjamini-Hochberg rule over all tested tokens."""
    steps = tested.groupBy("length", "step").agg(F.count("*").alias("n"))  # a fixed number of bins
    lower_p = Window.partitionBy("length").orderBy(F.desc("step"))
    ranked = steps.withColumns({"rank": F.sum("n").over(lower_p), "all": F.sum("n").over(Window.partitionBy("length"))})
    largest_p = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE)
    return ranked.where(largest_p <= F.col("rank") * rate / F.col("all")).groupBy("length").agg(F.min("step").alias("from_step"))


def secret_spans(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Replace ``text`` by ``spans``: secrets as ``(start, kind, end)`` in
    order, with code point offsets, exclusive ends, and ``kind`` an index
    into ``KINDS``. Other columns stay, except one named ``spans``.

    NULL and empty texts have none. Repeated rows each count in the rates;
    an empty table gives no rows.
    """
    span = "array<struct<start:int,kind:int,end:int>>"
    known, tested = unused_name(docs, "known"), unused_name(docs, "tested")
    found = materialize(
        map_texts(docs, "text", find_spans, f"{known} {span}, {tested} array<struct<start:int,end:int,length:int,step:int>>"), "secret-spans"
    )
    limits = {r["length"]: r["from_step"] for r in _reported_from(found.select(F.inline(tested)), rate).collect()}
    limit = F.create_map(*[F.lit(x) for pair in {0: 1 << 30, **limits}.items() for x in pair])
    random = F.transform(
        F.filter(tested, lambda t: t["step"] >= F.coalesce(F.try_element_at(limit, t["length"]), F.lit(1 << 30))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")),
    )
    return found.withColumn("spans", F.array_sort(F.concat(known, random))).drop(known, tested)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
