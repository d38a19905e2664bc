"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few measures of its characters, words and lines.  The
model keeps a lookup table for each measure and for the pairs that explain most
of what single measures leave.  Boosting goes round the measures, adding a
shallow tree's step function to one table at a time; a score is a sum of table
entries, so it can be read off measure by measure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashlake.llm.sampling import held_out, training_rows

MEASURES = ("log_words", "word_length", "upper", "digits", "symbols", "bars", "distinct_words", "short_words",
            "stops", "distinct_lines", "words_per_line", "non_ascii")
TRAINING_ROWS = 20_000
ACCEPTED = 0.7
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE = 60, 0.15
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_SYMBOLS = b"!#$%&*+/<=>?@[\\]^_`{|}~"
_HIGH = bytes(range(128, 256))


def measures(text: str | None) -> list[float]:
    """The measures of a whole text, in the order of MEASURES; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    size = len(data)
    if not size:
        return [0.0] * len(MEASURES)
    gone = lambda chars: size - len(data.translate(None, chars))
    upper, lower = gone(_UPPER), gone(_LOWER)
    words, lines = data.split(), data.split(b"\n")
    count = max(len(words), 1)
    return [math.log1p(len(words)), (size - gone(b" \t\n\r\v\f")) / count, upper / max(upper + lower, 1), gone(_DIGITS) / size,
            gone(_SYMBOLS) / size, data.count(b"|") / count, len(set(words)) / count ** 0.9, sum(len(w) < 4 for w in words) / count,
            (data.count(b".") + data.count(b"!") + data.count(b"?")) / count, len(set(lines)) / len(lines), math.log1p(count / len(lines)),
            gone(_HIGH) / size]


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures; `base` is the log-odds they start from."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], x[:, i], side="right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[i], x[:, i], side="right"), np.searchsorted(self.pair_edges[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + 1.0)


def _step_function(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The values of a tree of `depth` over ordered bins, from the sums of gradient and weight in each."""
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1])
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g[-1], w[-1]) + 1e-9:
            return np.concatenate([_step_function(gradient[:cut], weight[:cut], depth - 1), _step_function(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both measures once: its gain, and its values over the grid of bins."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda c: (c[:-1, :-1], c[:-1, -1:] - c[:-1, :-1], c[-1:, :-1] - c[:-1, :-1], c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + c[:-1, :-1])
    gains = sum(_gain(a, b) for a, b in zip(parts(g), parts(w)))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = np.empty(gradient.shape)
    for rows in (slice(None, i + 1), slice(i + 1, None)):
        for cols in (slice(None, j + 1), slice(j + 1, None)):
            values[rows, cols] = _leaf(gradient[rows, cols].sum(), weight[rows, cols].sum())
    return float(gains[i, j]), values


def fit(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Fit the tables to rows of measures and 0/1 labels; without both labels the model scores the share of ones (0.5 if empty)."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    model = AdditiveModel(base=math.log(share / (1 - share)))
    if len(label) == 0 or label.min() == label.max():
        return model
    cuts = lambda n: [np.unique(np.quantile(x[:, i], np.linspace(0, 1, n + 1)[1:-1])) for i in range(x.shape[1])]
    model.edges, model.pair_edges = cuts(BINS), cuts(PAIR_BINS)
    binned = [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(model.edges)]
    coarse = [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(model.pair_edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(label), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return label - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, bins in enumerate(binned):
            g, w = slopes()
            step = RATE * _step_function(np.bincount(bins, g, len(model.tables[i])), np.bincount(bins, w, len(model.tables[i])))
            model.tables[i] += step
            total += step[bins]

    shape = lambda i, j: (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        g, w = slopes()
        cell, (a, b) = coarse[i] * shape(i, j)[1] + coarse[j], shape(i, j)
        return _quadrants(np.bincount(cell, g, a * b).reshape(a, b), np.bincount(cell, w, a * b).reshape(a, b))

    usable = [p for p in combinations(range(x.shape[1]), 2) if min(shape(*p)) > 1]
    model.pairs = sorted(usable, key=lambda p: -grid(*p)[0])[:PAIRS]
    model.pair_tables = [np.zeros(shape(*p)) for p in model.pairs]
    for _ in range(ROUNDS // 2):
        for k, (i, j) in enumerate(model.pairs):
            step = RATE * grid(i, j)[1]
            model.pair_tables[k] += step
            total += step[coarse[i], coarse[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to `labels` (doc_id, quality) of at most `rows` documents outside the held-out fourth.

    Null labels are left out; of repeated labels of a document the more frequent one counts.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("double").alias("label"))
    sample = training_rows(known, "doc_id", rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "x"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    found = chosen.mapInArrow(run, "label double, x array<double>").orderBy("label", "x").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(len(found), len(MEASURES))
    return fit(x, found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.7).

    Null and empty texts get the score of a text without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(t.as_py()) for t in batch.column("text")], float).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(model.score(x))], ["doc_id", "held_out", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("doc_id"), held_out(docs[id_col]).alias("held_out"), docs[text_col].alias("text")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double").withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def keep_accepted(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text the model accepts, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(t.as_py()) for t in batch.column(at)], float).reshape(-1, len(MEASURES))
            yield batch.filter(pa.array(model.score(x) >= ACCEPTED))

    return docs.mapInArrow(run, docs.schema)
