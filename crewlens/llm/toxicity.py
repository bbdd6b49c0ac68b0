"""Score texts for toxicity with a linear model over character n-grams.

Each n-gram is a yes-or-no feature scaled by its naive Bayes log-count ratio, the
logarithm of how much more often it occurs in toxic texts than in others; a
logistic regression then weighs the scaled features.  The scaling keeps n-grams
of everyday words near zero, so a few telling ones decide even in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crewlens.llm.common import mixed, slices

#: Lengths of the n-grams, hash buckets, and the most telling buckets that are kept.
SIZES = (4, 5)
BUCKETS = 1 << 20
KEPT = 20_000


@dataclass
class ToxicityModel:
    """Weight of each bucket (zero for most) and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        rows, buckets = ngram_buckets(texts, self.weights != 0)
        total = np.bincount(rows, self.weights[buckets], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def ngram_buckets(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of all character n-grams, in lower case; only ``wanted`` buckets if given."""
    texts = [f" {t.lower()} " if t else "" for t in texts]
    ends = np.cumsum([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = mixed(codes.astype(np.uint64) + np.uint64(1)).astype(np.uint32)
    found = []
    for size in SIZES:
        if len(codes) < size:
            continue
        total = codes[:len(codes) - size + 1] * np.uint32(0x9E3779B1 + 2 * size)
        for k in range(1, size):
            total = (total ^ codes[k:len(codes) - size + 1 + k]) * np.uint32(0x85EBCA6B)
        bucket = total >> np.uint32(12)
        at = np.flatnonzero(wanted[bucket]) if wanted is not None else np.arange(len(bucket))
        row = np.searchsorted(ends, at, "right")
        whole = at + size <= ends[row]  # not across the edge of a text
        found.append(row[whole] << 20 | bucket[at[whole]].astype(np.int64))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> 20, pairs & (BUCKETS - 1)


def train(texts: list[str], toxic: list[int], rounds: int = 100, decay: float = 1e-4) -> ToxicityModel:
    """Fit the model; each distinct text counts once."""
    known = dict(zip(texts, toxic))
    goal = np.array(list(known.values()), np.float64)
    parts = []
    for first in range(0, len(known), 100):  # a few texts at a time, for the driver's memory
        rows, buckets = ngram_buckets(list(known)[first:first + 100])
        parts.append(((rows + first).astype(np.int32), buckets.astype(np.int32)))
    rows, buckets = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int))
    if not 0 < goal.sum() < len(goal):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 50.0 if goal.sum() else -50.0)
    with_toxic = np.bincount(buckets, goal[rows], BUCKETS)
    without = np.bincount(buckets, 1 - goal[rows], BUCKETS)
    ratio = np.log((with_toxic + 1) / (goal.sum() + 2)) - np.log((without + 1) / ((1 - goal).sum() + 2))
    telling = np.abs(ratio) * np.sqrt(with_toxic + without)
    least = np.partition(telling, -KEPT)[-KEPT]
    ratio[(telling < max(least, 1e-9)) | (with_toxic + without < 3)] = 0

    keep = ratio[buckets] != 0
    rows, buckets = rows[keep], buckets[keep]
    used, column = np.unique(buckets, return_inverse=True)
    value, weight = ratio[buckets], np.full(len(used), 0.1)
    bias, step_w, step_b = 0.0, np.full(len(used), 1e-8), 1e-8
    share = np.where(goal == 1, 0.5 / goal.sum(), 0.5 / (len(goal) - goal.sum()))  # both classes weigh the same
    for _ in range(rounds):  # gradient descent with a step size per weight
        total = np.bincount(rows, value * weight[column], len(goal)) + bias
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - goal) * share
        slope = np.bincount(column, value * error[rows], len(used)) + decay * weight
        step_w += slope ** 2
        step_b += error.sum() ** 2
        weight -= 0.1 * slope / np.sqrt(step_w)
        bias -= 0.3 * error.sum() / np.sqrt(step_b)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = weight * ratio[used]
    return ToxicityModel(weights, float(bias))


def score_toxicity(docs: DataFrame, sample: pa.Table, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document.

    ``sample`` holds labelled texts in the columns ``text`` and ``toxic`` (0 or 1);
    its size is up to the caller, who bounds it.  A null text scores like an
    empty one, by the bias alone.  A column named ``toxicity`` is replaced.
    """
    model = train([t or "" for t in sample["text"].to_pylist()], sample["toxic"].to_pylist())
    docs = docs.drop("toxicity")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields] + ["toxicity double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                scores = model.scores(part.column(text_col).to_pylist())
                yield pa.record_batch({**{n: part.column(n) for n in part.schema.names}, "toxicity": scores})

    return docs.mapInArrow(run, schema)


__all__ = ["ToxicityModel", "ngram_buckets", "score_toxicity", "train"]
