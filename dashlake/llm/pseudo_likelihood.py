"""Language-model scores by masked pseudo-likelihood.

A small network predicts each word from the two words before and the two after
it, as if the word itself were masked.  A document's score is the sum of the
log-probabilities of its words.  The network predicts a word's class: the most
frequent words of the corpus have their own, all others share some.  It does so
in two steps, first one of 16 groups of classes and then the class within it,
which takes a fraction of the work of weighing all classes for every word.  A
word's share of its class follows from how often each distinct word occurs.

Word counts cover every word of every document and stay a table.  Scoring tasks
hold the counts of common words, and only the rarer words to be scored are joined
with the table.  Training goes over every
document too: each partition improves the network on its own texts, taking
every word as a target, and the results are averaged by words seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashlake.llm.shingles import word_hashes, word_hashes_by_text
from dashlake.llm.storage import saved, saved_and_measured

OWN, SHARED = 191, 64
CLASSES = OWN + SHARED + 1
OUTSIDE = CLASSES - 1
AROUND = 2
# The places around a word, counted from the first.
SIDES = [k for k in range(2 * AROUND + 1) if k != AROUND]
DEPTH, HIDDEN = 16, 32
GROUP = 16
# A word is common if more than one in so many occurrences is its own, so there are fewer common words than that.
COMMON = 1 << 20
SLOTS = 1 << 20
WORDS_AT_ONCE, PIECE = 1 << 20, 1 << 16
PASSES, BATCH, RATE = 2, 4096, 0.05
# So many rows of the hidden layer stay in a core's cache.
IN_CACHE = 1024


def _softmax(z: np.ndarray) -> np.ndarray:
    """Turn each row into probabilities, in place."""
    # The limit keeps sums finite.
    np.exp(np.minimum(z, 80, out=z), out=z)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    return z


@dataclass
class Prediction:
    """What the network makes of the words of a stretch, which are sorted by class: a row for each word.

    `order` sorts them and `places` says where they stand; `groups` holds each
    group among them with its rows.
    """

    order: np.ndarray
    places: np.ndarray
    groups: list[tuple[int, slice]]
    hidden: np.ndarray
    group: np.ndarray
    within: np.ndarray


@dataclass
class WindowNetwork:
    """The words with a class of their own, sorted, and the weights: embedding, hidden layer, choice of group, choice within each group."""

    frequent: np.ndarray
    weights: list[np.ndarray]

    def __post_init__(self) -> None:
        # Where the frequent words with the same first 16 bits begin, and how many of them there are at most.
        self.begin = np.searchsorted(self.frequent, np.arange(-1 << 15, 1 << 15) << 48).astype(np.int16)
        self.most = int(np.diff(self.begin, append=len(self.frequent)).max())

    def classes(self, words: np.ndarray) -> np.ndarray:
        shared = (OWN + words % SHARED).astype(np.uint8)
        if not len(self.frequent):
            return shared
        last = len(self.frequent) - 1
        at = np.minimum(self.begin.take((words >> 48) + (1 << 15)), last)
        for _ in range(self.most - 1):
            at = np.minimum(at + (self.frequent.take(at) < words), last)
        return np.where(self.frequent.take(at) == words, at, shared).astype(np.uint8)

    def predict(self, near: np.ndarray, target: np.ndarray) -> Prediction:
        """Predict the words of a stretch, whose classes are `target`, from those around each."""
        embedding, w1, b1, to_group, group_bias, within, within_bias = self.weights
        order = np.argsort(target, kind="stable")
        places = np.flatnonzero(near[AROUND:-AROUND] != OUTSIDE)[order]
        ends = np.cumsum([0, *np.bincount(target // GROUP, minlength=CLASSES // GROUP)])
        groups = [(g, slice(ends[g], ends[g + 1])) for g in np.flatnonzero(np.diff(ends))]
        total = np.tile(b1, (len(near) - 2 * AROUND, 1))
        # What each class adds at a side is worked out once, not for every word.
        adds = [(k, embedding @ w) for k, w in zip(SIDES, np.split(w1, len(SIDES)))]
        for start in range(0, len(total), IN_CACHE):
            part = total[start : start + IN_CACHE]
            for k, add in adds:
                part += add.take(near[start + k : start + k + len(part)], axis=0)
        h = total.take(places, axis=0)
        np.tanh(h, out=h)
        inner = np.empty((len(target), GROUP), h.dtype)
        for g, part in groups:
            np.matmul(h[part], within[g], out=inner[part])
            inner[part] += within_bias[g]
        return Prediction(order, places, groups, h, _softmax(h @ to_group + group_bias), _softmax(inner))

    def log_probabilities(self, near: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The log-probability of each word's class in its surroundings."""
        found = self.predict(near, target)
        ranked, each = target[found.order], np.arange(len(target))
        out = np.empty(len(target), found.group.dtype)
        out[found.order] = np.log(np.maximum(found.group[each, ranked // GROUP] * found.within[each, ranked % GROUP], 1e-30))
        return out


@dataclass
class LanguageModel:
    """The network, how often each distinct word occurs (word, n), the same of common words, and the occurrences in each shared class."""

    network: WindowNetwork
    counts: DataFrame
    common: tuple[np.ndarray, np.ndarray]
    class_sizes: list[int]


def _words(text: str | None) -> np.ndarray:
    """A 64-bit number for each word of the text, as Spark's long; `LanguageModel.counts` has these."""
    return word_hashes(text).view(np.int64)


def _words_by_text(texts: Iterable[pa.Scalar]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The `_words` of all texts, some texts at a time, with each text's number of words."""
    for words, lengths in word_hashes_by_text(text.as_py() for text in texts):
        yield words.view(np.int64), lengths


def _slots(words: np.ndarray) -> np.ndarray:
    """The place of each word in a table of SLOTS, from its first bits."""
    return (words >> (65 - SLOTS.bit_length())) + SLOTS // 2


def _shares(words: np.ndarray, n: np.ndarray, class_sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """A table of common words by slot, and the logarithm of each one's share of its class.  The most frequent word of a slot gets it."""
    order = np.lexsort((words, n))
    words, n = words[order], n[order]
    # A free slot holds a number that belongs elsewhere.
    table, shares = np.full(SLOTS, -1), np.zeros(SLOTS)
    table[_slots(table[:1])] = 0
    table[_slots(words)] = words
    shares[_slots(words)] = np.log(n / np.array(class_sizes)[words % SHARED])
    return table, shares


def _stretches(texts: list[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The classes of texts in stretches of `size` words: with those around them, and alone.  OUTSIDE stands between texts."""
    edge = np.full(AROUND, OUTSIDE, np.uint8)
    line = np.concatenate([edge, *(part for text in texts for part in (text, edge))])
    places = np.flatnonzero(line != OUTSIDE)
    for k in range(0, len(places), size):
        at = places[k : k + size]
        yield line[at[0] - AROUND : at[-1] + AROUND + 1], line[at]


def _improve(net: WindowNetwork, near: np.ndarray, target: np.ndarray, squares: list[np.ndarray]) -> None:
    """One step of Adagrad on the words of a stretch."""
    embedding, w1, _, to_group, _, within, within_bias = net.weights
    found = net.predict(near, target)
    h, error, inner = found.hidden, found.group, found.within
    ranked, each = target[found.order], np.arange(len(target))
    error[each, ranked // GROUP] -= 1
    inner[each, ranked % GROUP] -= 1
    error /= len(target)
    inner /= len(target)
    back, one = error @ to_group.T, np.ones(len(target), np.float32)
    to_within, to_bias = np.zeros_like(within), np.zeros_like(within_bias)
    for g, part in found.groups:
        to_within[g], to_bias[g] = h[part].T @ inner[part], one[part] @ inner[part]
        back[part] += inner[part] @ within[g].T
    to_group_choice = h.T @ error
    # The slope of tanh.
    np.subtract(1, np.square(h, out=h), out=h)
    back *= h
    n = len(near) - 2 * AROUND
    in_place = np.zeros((n, HIDDEN), np.float32)
    in_place[found.places] = back
    e, to_near, to_w1 = embedding.take(near, axis=0), np.zeros((len(near), DEPTH), np.float32), np.zeros_like(w1)
    sides = [*zip(SIDES, np.split(w1, len(SIDES)), np.split(to_w1, len(SIDES)))]
    for start in range(0, n, IN_CACHE):
        part = in_place[start : start + IN_CACHE]
        for k, w, to_w in sides:
            beside = slice(start + k, start + k + len(part))
            to_w += e[beside].T @ part
            to_near[beside] += part @ w.T
    order = np.argsort(near, kind="stable")
    classes, first = np.unique(near[order], return_index=True)
    to_embedding = np.zeros_like(embedding)
    to_embedding[classes] = np.add.reduceat(to_near.take(order, axis=0), first, axis=0)
    for w, g, s in zip(net.weights, (to_embedding, to_w1, one @ back, to_group_choice, one @ error, to_within, to_bias), squares):
        s += g * g
        w -= RATE * g / (np.sqrt(s) + 1e-6)


def train(docs: DataFrame, text_col: str = "text", seed: int = 3) -> LanguageModel:
    """Count the words of all documents and train the network on them."""
    texts = docs.select(docs[text_col].alias("text")).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size, done = [], 0, 0
            for words, lengths in _words_by_text(batch.column(0)):
                waiting.append(words)
                size += len(words)
                done += len(lengths)
                if size >= WORDS_AT_ONCE or done == len(batch):
                    words, n = np.unique(np.concatenate(waiting), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])
                    waiting, size = [], 0

    counts, measured = saved_and_measured(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), F.sum("n").alias("all"))
    frequent = np.sort(np.array([r[0] for r in counts.orderBy(F.desc("n"), "word").limit(OWN).collect()], np.int64))
    counts = counts.where(~F.col("word").isin(frequent.tolist()))
    found = dict(counts.groupBy(F.pmod("word", F.lit(SHARED))).agg(F.sum("n")).collect())
    class_sizes = [found.get(c, 0) for c in range(SHARED)]
    common = counts.where(F.col("n") > (measured["all"] or 0) / COMMON).toArrow()
    common = common["word"].to_numpy(), common["n"].to_numpy()

    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = WindowNetwork(frequent, [draw(CLASSES, DEPTH) * 4, draw(2 * AROUND * DEPTH, HIDDEN), np.zeros(HIDDEN, np.float32),
                                   draw(HIDDEN, CLASSES // GROUP), np.zeros(CLASSES // GROUP, np.float32),
                                   draw(HIDDEN, CLASSES // GROUP, GROUP).transpose(1, 0, 2).copy(), np.zeros((CLASSES // GROUP, GROUP), np.float32)])
    shapes = [w.shape for w in net.weights]
    for _ in range(PASSES):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = WindowNetwork(net.frequent, [w.copy() for w in net.weights])
            squares, waiting, size, seen = [np.zeros_like(w) for w in own.weights], [], 0, 0
            for batch in batches:
                for words, lengths in _words_by_text(batch.column(0)):
                    for text in np.split(own.classes(words), np.cumsum(lengths)[:-1]):
                        waiting.append(text)
                        size += len(text)
                        if size >= 4 * BATCH:
                            for near, target in _stretches(waiting, BATCH):
                                _improve(own, near, target, squares)
                            seen, waiting, size = seen + size, [], 0
            for near, target in _stretches(waiting, max(size, 1)):
                _improve(own, near, target, squares)
            seen += size
            if seen:
                values = np.concatenate([w.ravel() for w in own.weights]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), seen))], ["i", "v", "n"])

        mean = texts.mapInArrow(learn, "i long, v double, n long").groupBy("i").agg((F.sum("v") / F.sum("n")).alias("v")).orderBy("i").toPandas()["v"]
        if len(mean):
            parts = np.split(mean.to_numpy(np.float32), np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
            net = WindowNetwork(frequent, [p.reshape(s).copy() for p, s in zip(parts, shapes)])
    return LanguageModel(net, counts, common, class_sizes)


def score(docs: DataFrame, model: LanguageModel, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Score every whole text: doc_id, n_tokens, log_likelihood (sum over its words), per_token (their mean).

    A word's probability is that of its class at this place times the word's
    share of the class; a word the model has never seen counts as one more
    occurrence.  A null text or one without words has 0 tokens, log-likelihood 0
    and a null mean.
    """
    net, common, class_sizes = model.network, model.common, model.class_sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shares = _shares(*common, class_sizes)
        for batch in batches:
            sums, counts, rare, rare_counts, size = np.zeros(len(batch)), [], [], [], 0
            waiting, owners, held, done, end = [], [], 0, 0, 0
            for words, lengths in _words_by_text(batch.column(1)):
                start, end = end, end + len(lengths)
                classes, owner = net.classes(words), np.repeat(np.arange(len(lengths)), lengths)
                waiting += np.split(classes, np.cumsum(lengths)[:-1])
                owners.append(owner + start)
                held += len(words)
                counts.append(lengths)
                shared = np.flatnonzero(classes >= OWN)
                words, owner = words[shared], owner[shared]
                slots = _slots(words)
                known = table.take(slots) == words
                sums[start:end] += np.bincount(owner[known], shares.take(slots[known]), len(lengths))
                rare.append(words[~known])
                rare_counts.append(np.bincount(owner[~known], minlength=len(lengths)))
                size += len(rare[-1])
                full = size >= WORDS_AT_ONCE or end == len(batch)
                if full or held >= PIECE:
                    owner = np.concatenate(owners)
                    for near, target in _stretches(waiting, BATCH):
                        part, owner = owner[: len(target)], owner[len(target) :]
                        sums[part[0] : part[-1] + 1] += np.bincount(part - part[0], net.log_probabilities(near, target))
                    waiting, owners, held = [], [], 0
                if full:
                    ends = np.cumsum([0, *np.concatenate(rare_counts)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(done, end - done), pa.array(np.concatenate(counts)), pa.array(sums[done:end]),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))],
                        ["doc_id", "n_tokens", "known", "rare"])
                    counts, rare, rare_counts, size, done = [], [], [], 0, end

    kind = docs.schema[id_col].dataType.simpleString()
    # Saved, so that the row numbers stay fixed.
    rows = saved(docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, known double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    class_size = F.array(*map(F.lit, model.class_sizes))[F.pmod("word", F.lit(SHARED)).cast("int")]
    share = F.when(F.col("n").isNull(), 1 / (class_size + 1)).otherwise(F.col("n") / class_size)
    # Common words stay out of this join, so its keys are small; only those that share a slot with a more frequent one take part.
    of_rare = rows.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left").groupBy("row").agg(F.sum(F.log(share)).alias("of_rare"))
    return rows.join(of_rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("of_rare", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
