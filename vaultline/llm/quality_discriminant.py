"""Quality scores from a regularised quadratic discriminant.

Each class of labelled documents is described by the mean and covariance of
a few transformed text statistics. A document's score compares the two
Gaussian log densities, computed from Mahalanobis distances with the
classes' Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.frames import map_texts

#: Share of the pooled covariance in each class's covariance.
POOLED = 0.1
#: Share of the mean variance, on the diagonal, after that.
RIDGE = 0.02

_LOWER, _UPPER, _DIGIT, _SPACE, _MARK, _SYMBOL, _LETTER = range(7)


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: sentence marks apart from other symbols."""
    out = np.full(256, _SYMBOL, np.uint8)
    out[0x80:] = _LETTER
    for chars, kind in ((b"abcdefghijklmnopqrstuvwxyz", _LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
                        (b"0123456789", _DIGIT), (b" \t\n\r\x0b\x0c", _SPACE), (b".,;:'\"?()-", _MARK)):
        out[list(chars)] = kind
    return out


_CLASSES = _byte_classes()
STATISTICS = ("length", "word_length", "upper", "digits", "marks", "symbols", "lines", "variety", "top_word")


def text_statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text, as named in ``STATISTICS``.
    Counts are on a log scale, and shares are log-odds with half a case added
    to either side, so that short texts stay near the middle."""
    data = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=7)
    words = data.split()
    n, size = len(words), len(data)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    odds = lambda part, whole: float(np.log((part + 0.5) / (whole - part + 0.5)))
    return [
        float(np.log1p(n)),
        float(np.log1p((size - kinds[_SPACE]) / max(n, 1))),
        odds(kinds[_UPPER], size),
        odds(kinds[_DIGIT], size),
        odds(kinds[_MARK], size),
        odds(kinds[_SYMBOL], size),
        odds(data.count(b"\n"), max(n, data.count(b"\n"))),
        float(np.log((len(counts) + 1) / (n + 1) ** 0.8)),
        odds(max(counts.values(), default=0), n),
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by ``statistics``. NULL counts as empty."""
    return map_texts(docs, text, lambda t: (text_statistics(t),), "statistics array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Fitted classes 0 and 1: centre, inverse Cholesky factor and log
    determinant of the covariance, with the log odds of class 1."""

    centres: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    prior: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log density difference plus prior, for rows of statistics."""
        density = []
        for centre, whitener, log_det in zip(self.centres, self.whiteners, self.log_dets, strict=True):
            z = (x - centre) @ whitener.T
            density.append(-0.5 * (np.einsum("ij,ij->i", z, z) + log_det))
        return density[1] - density[0] + self.prior


def fit_discriminant(labelled: DataFrame, pooled: float = POOLED, ridge: float = RIDGE) -> Discriminant:
    """Fit to all rows of ``labelled`` (``statistics`` and ``label`` 0 or 1).

    Spark sums the statistics and their products per class; only these sums
    reach the driver. Rows with a NULL label are ignored. A class without
    rows is taken to be like the other, and without any rows every score is
    even.
    """
    d = len(STATISTICS)
    x = [F.get("statistics", F.lit(i)) for i in range(d)]
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(d)]
    sums += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = {r["label"]: r for r in labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*").alias("n"), *sums).collect()}
    ns, means, covariances = np.zeros(2), np.zeros((2, d)), np.tile(np.eye(d), (2, 1, 1))
    for k, r in rows.items():
        ns[k] = r["n"]
        means[k] = [r[f"s{i}"] / r["n"] for i in range(d)]
        second = np.array([[r[f"p{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)]) / r["n"]
        covariances[k] = second - np.outer(means[k], means[k])
    for k in (0, 1):
        if not ns[k] and ns[1 - k]:
            means[k], covariances[k] = means[1 - k], covariances[1 - k]
    share = ns / ns.sum() if ns.sum() else np.full(2, 0.5)
    common = np.tensordot(share, covariances, 1)
    whiteners, log_dets = [], []
    for own in covariances:
        shrunk = (1 - pooled) * own + pooled * common
        shrunk = (1 - ridge) * shrunk + ridge * max(np.trace(shrunk) / d, 1e-6) * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        whiteners.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    prior = float(np.log((ns[1] + 1) / (ns[0] + 1)))
    return Discriminant(means, np.array(whiteners), np.array(log_dets), prior)


def score_quality(described: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``statistics`` by ``score``: the probability of class 1. An
    older ``score`` is replaced too."""
    kept = [c for c in described.columns if c.lower() not in ("statistics", "score")]

    def score(batches):
        for batch in batches:
            values = batch.column(batch.schema.get_field_index("statistics")).flatten().to_numpy(zero_copy_only=False)
            odds = model.log_odds(values.reshape(-1, len(STATISTICS)))
            scores = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in kept] + [pa.array(scores)], names=[*kept, "score"]
            )

    return described.mapInArrow(score, described.select(*kept).schema.add("score", "double"))
