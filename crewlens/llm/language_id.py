"""Tell the language of a text with a small convolutional network over its bytes.

Filters of several widths slide over fixed-length windows of bytes, the strongest
response of each filter in a window is kept, and a softmax layer turns these into
languages.  The network is trained in numpy on a bounded, balanced sample of
labelled texts; every window of every text takes part in a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.common import slices, utf8_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Windows pushed through the network at once.
BATCH = 32
UNKNOWN = "und"

#: Bytes of ASCII that are no letters count as blanks, so digits and signs say nothing.
_CODES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass
class ByteNet:
    """Weights: one table per width (place, byte, filter), the output layer, and its labels."""

    tables: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    labels: list[str]

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter per window, and where it occurred."""
        best, where = [], []
        for table in self.tables:
            length = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :length]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k:k + length]]
            where.append(total.argmax(axis=1))
            best.append(np.take_along_axis(total, where[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1), 0), where


class PairedNet:
    """The same network for prediction only: filter places are summed in advance for pairs of bytes."""

    def __init__(self, net: ByteNet):
        self.net = net
        two, three, four = net.tables

        def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return (first[:, None] + second[None, :]).reshape(1 << 16, FILTERS)

        self.start = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        self.third, self.end = three[2], pair(four[2], four[3])

    def logits(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for k in range(0, len(windows), BATCH):
            codes = windows[k:k + BATCH].astype(np.intp)
            pairs = codes[:, :-1] * 256 + codes[:, 1:]
            total = np.take(self.start, pairs, axis=0)
            total[:, :-1, FILTERS:2 * FILTERS] += np.take(self.third, codes[:, 2:], axis=0)
            total[:, :-2, 2 * FILTERS:] += np.take(self.end, pairs[:, 2:], axis=0)
            best = [total[:, :WINDOW - w + 1, i * FILTERS:(i + 1) * FILTERS].max(axis=1) for i, w in enumerate(WIDTHS)]
            out.append(np.maximum(np.concatenate(best, axis=1), 0) @ self.net.output + self.net.bias)
        return np.concatenate(out)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-length byte windows that cover all texts, and the row of each; the last is padded with blanks."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    out = np.full((int(counts.sum()), WINDOW), 32, np.uint8)
    place = np.arange(data.size) + np.repeat(first * WINDOW - offsets[:-1], np.diff(offsets))
    out.ravel()[place] = _CODES[data]
    return out, rows


def train(texts: list[str], langs: list[str], epochs: int = 6, rate: float = 0.004, windows_per_text: int = 6,
          seed: int = 5) -> ByteNet:
    """Fit the network by Adam on windows drawn from each text."""
    random = np.random.default_rng(seed)
    labels = sorted(set(langs))
    target = np.searchsorted(labels, langs)
    windows, rows = text_windows(pa.array(texts, pa.string()))
    order = random.permutation(len(rows))
    rank = np.empty(len(rows), np.int64)  # place of a window among those of its text, at random
    by_row = order[np.argsort(rows[order], kind="stable")]
    rank[by_row] = np.arange(len(rows)) - np.searchsorted(rows[by_row], rows[by_row])
    windows, goal = windows[rank < windows_per_text], target[rows[rank < windows_per_text]]

    net = ByteNet([random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32),
                  np.zeros(len(labels), np.float32), labels)
    weights = [*net.tables, net.output, net.bias]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(goal)), max(1, len(goal) // 64)):
            batch = windows[chosen]
            pooled, where = net.responses(batch)
            error = softmax(pooled @ net.output + net.bias)
            error[np.arange(len(chosen)), goal[chosen]] -= 1
            error /= len(chosen)
            back = (error @ net.output.T) * (pooled > 0)
            slopes = []
            for k, table in enumerate(net.tables):
                slope = np.zeros_like(table)
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for at in range(len(table)):
                    seen = np.take_along_axis(batch, where[k] + at, axis=1)
                    np.add.at(slope[at], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, key: str, label: str, per_label: int, most_labels: int) -> DataFrame:
    """About ``per_label`` rows of each of the ``most_labels`` commonest labels, chosen by a hash of ``key``."""
    docs = docs.where(F.col(label).isNotNull())
    counts = docs.groupBy(label).count().orderBy(F.desc("count"), label).limit(most_labels).collect()
    if not counts:
        return docs.limit(0)
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row[label], min(1.0, per_label / row["count"]))])
    return docs.where(F.abs(F.xxhash64(key, F.lit(13)) % 1_000_000) < shares[F.col(label)] * 1_000_000)


def identify_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang", per_language: int = 300, most_languages: int = 8000) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    The network learns from about ``per_language`` texts of ``labelled`` for each
    language, of which there may be ``most_languages``, more than are written.  Predictions read the text only.
    A null text, or one without any letter, is ``und`` with score 0, and so is
    everything if there are no labelled texts.  Columns named like the added ones are replaced.
    """
    sample = labelled_sample(labelled.select(id_col, text_col, lang_col).where(F.col(text_col).rlike(r"\p{L}")),
                             id_col, lang_col, per_language, most_languages).select(text_col, lang_col).toArrow()
    net = (train(sample[text_col].to_pylist(), sample[lang_col].to_pylist()) if sample.num_rows else None)
    docs = docs.drop(*({"lang_pred", "score"} - {text_col}))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
                       + ["lang_pred string", "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = net and PairedNet(net)
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part.column(text_col).to_pylist()
                known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
                labels, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if net and known.any():
                    windows, rows = text_windows(part.column(text_col).fill_null(""))
                    logits, begin = fast.logits(windows), np.unique(rows, return_index=True)
                    mean = np.zeros((len(texts), len(net.labels)))
                    mean[begin[0]] = (np.add.reduceat(softmax(logits), begin[1])
                                      / np.diff([*begin[1], len(rows)])[:, None])
                    labels[known] = np.array(net.labels, object)[mean.argmax(axis=1)][known]
                    scores[known] = np.minimum(mean.max(axis=1)[known], 1.0)
                yield pa.record_batch({**{n: part.column(n) for n in part.schema.names},
                                       "lang_pred": pa.array(labels, pa.string()), "score": scores})

    return docs.mapInArrow(run, schema)


__all__ = ["ByteNet", "PairedNet", "identify_language", "labelled_sample", "text_windows", "train"]
