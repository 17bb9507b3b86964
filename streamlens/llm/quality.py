"""Quality classifier from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text of either kind compresses better with the dictionary of its own
kind, so the normalised difference of the two compressed sizes says which kind
it resembles.  A logistic curve, fitted on labelled texts that the
dictionaries have not seen, turns the sizes into a probability.  How far a text
shrinks at all enters the curve too, for a text that repeats itself compresses
equally well with either dictionary.

The model is fitted on a bounded sample of the labelled rows; scoring covers
whole texts of all rows, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at once; a dictionary helps most near the start of a frame.
CHUNK_BYTES = 2048
DICTIONARY_BYTES = 112_640
LEVEL = 3


class TooFewLabels(ValueError):
    """There are not enough labelled texts to learn from."""


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]


class _Sizer:
    """Compressed sizes of whole texts under the two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self._compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False))

    def features(self, text: str | None) -> list[float]:
        data = (text or "").encode("utf-8", "replace")
        good, bad = (sum(len(c.compress(part)) for part in _chunks(data)) for c in self._compressors)
        difference = (bad - good) / max(bad, good)
        shrunk = good / max(len(data), 1)
        return [difference, min(shrunk, 2.0), min(shrunk, 2.0) ** 2, difference * abs(difference),
                float(np.log1p(len(data)))]


def _chunks(data: bytes) -> list[bytes]:
    return [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] or [b""]


def train(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
          max_rows_per_class: int = 3000, max_text_bytes: int = 65_536) -> CompressionModel:
    """Fit on about ``max_rows_per_class`` rows of label 1 and of label 0.

    The sample takes the rows whose hash of ``key`` is low enough, so it is the
    same on every run.  Rows with a null label, and texts above
    ``max_text_bytes``, are left out of the sample (never out of scoring).
    Every other row of the sample feeds the dictionaries, the rest the
    calibration.  Raises ``TooFewLabels`` if a class has fewer than 4 rows.
    """
    place = F.pmod(F.xxhash64(F.lit(0), F.col(key)), F.lit(1 << 20)) / (1 << 20)
    rows = labelled.where(F.col(label).isin(0, 1))
    sizes = {row[0]: row[1] for row in rows.groupBy(F.col(label).cast("int")).count().collect()}
    share = {value: max_rows_per_class / max(sizes.get(value, 0), 1) for value in (0, 1)}
    sample = (rows.where(place < max(share.values()))
              .where(place < F.when(F.col(label) == 1, share[1]).otherwise(share[0]))
              .select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"),
                      place.alias("place")).where(F.octet_length("text") <= max_text_bytes).collect())
    by_class = {value: [r["text"] for r in sorted(sample, key=lambda r: (r["place"], r["text"])) if r["label"] == value]
                for value in (0, 1)}
    for value, texts in by_class.items():
        if len(texts) < 4:
            raise TooFewLabels(f"label {value} has {len(texts)} rows; 4 are needed")
    good, bad = (_dictionary(by_class[value][::2]) for value in (1, 0))
    sizer = _Sizer(good, bad)
    held = [(sizer.features(t), value) for value, texts in by_class.items() for t in texts[1::2]]
    x, y = np.array([f for f, _ in held]), np.array([v for _, v in held], float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    # Both classes are sampled up to the same bound, so their share in the sample
    # says nothing about the corpus; they weigh alike.
    weights = _logistic((x - mean) / scale, y, np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())))
    return CompressionModel(good, bad, tuple(weights), tuple(mean), tuple(scale))


def _dictionary(texts: list[str]) -> bytes:
    parts = [part for t in texts for part in _chunks(t.encode("utf-8", "replace")) if len(part) >= 8]
    # The trainer asks for several times more text than dictionary.
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, parts)) // 10))
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they are the dictionary themselves
        return b"".join(parts)[:size] or b" " * 8


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, intercept first, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (importance * (p - y)) + penalty @ w
        hessian = (x * (importance * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score(model: CompressionModel, text: str = "text") -> Column:
    """Probability, 0 to 1, that a text is good.  A null text scores as an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizer = _Sizer(model.good, model.bad)
        for texts in batches:
            x = np.array([sizer.features(t) for t in texts]).reshape(len(texts), -1)
            x = (x - model.mean) / model.scale
            z = model.weights[0] + x @ np.array(model.weights[1:])
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return scored(F.col(text))
