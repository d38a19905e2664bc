"""Toxicity: a convolutional text classifier over hashed word embeddings.

A word's embedding is the sum of those of the word and of its first few bytes,
each found by hashing, so new forms of a known stem are recognised.  Filters
over one, two and three neighbouring words slide over the whole text, each keeps
its highest response, and a weighted sum of these is the score.  A long text is
read piece by piece, and the highest response of all pieces counts.

Training goes over every labelled text outside the held-out fifth, whole: each
partition improves the network on its own texts, and the results are averaged
by texts seen.  The score depends on the text alone.  Since one cut doesn't suit
all languages alike, each also has its own threshold.  The thresholds come from
a fifth of the labelled texts, which the weights aren't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashlake.llm.shingles import mix, powers_up_to
from dashlake.llm.storage import saved

BUCKETS, DEPTH = 1 << 18, 8
WIDTHS, FILTERS = (1, 2, 3), 8
STEMS = (4, 5, 6)
TOXIC = 0.5
# A partition trains on about so many bytes of text, since a network learns little from a few texts.
BYTES_PER_PARTITION = 1 << 24
EPOCHS, BATCH, RATE = 5, 64, 0.02
# Buckets that fewer training texts hold stay out, since a rare word tells its text apart, not its kind.
LEAST_TEXTS = 5
# The share of a word's embeddings hidden at random in training, so that stems are learned beside whole words.
DROPPED = 0.3
# Languages with fewer toxic or clean texts to find a threshold on use the common one.
LEAST_FOR_THRESHOLD = 20
PIECE, ROWS_AT_ONCE = 1 << 18, 1 << 15
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[39, *range(97, 123), *range(128, 256)]] = True
# The bucket of a place without a word; its embedding stays zero.
_BLANK = np.full((WIDTHS[-1] - 1, 1 + len(STEMS)), BUCKETS, np.int32)


def word_buckets(data: bytes) -> np.ndarray:
    """For each word the buckets of its stems and of the whole word.

    Words are runs of letters, apostrophes and multibyte characters; A-Z count
    as a-z.
    """
    codes = np.frombuffer(data.lower(), np.uint8)
    up, down = powers_up_to(len(codes) + 1)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _LETTER[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    found = np.empty((len(starts), 1 + len(STEMS)), np.int32)
    for i, size in enumerate((*STEMS, len(codes))):
        until = np.minimum(starts + size, ends)
        found[:, i] = mix((sums[until] - sums[starts]) * down[starts]) % np.uint64(BUCKETS)
    return found


def segments(data: bytes) -> Iterator[np.ndarray]:
    """The buckets of a whole text in pieces, each with the first words of the next piece, or blanks, at its end."""
    carried, start = np.empty((0, 1 + len(STEMS)), np.int32), 0
    while start < len(data):
        end = min(start + PIECE, len(data))
        while end < len(data) and _LETTER[data[end] | 32 if 65 <= data[end] <= 90 else data[end]]:
            end += 1
        words = np.concatenate([carried, word_buckets(data[start:end])])
        start = end
        if start < len(data):
            if len(words) >= WIDTHS[-1]:
                yield words
                words = words[1 - WIDTHS[-1]:]
            carried = words
        else:
            carried = words
    yield np.concatenate([carried, _BLANK])


def _filter_mask() -> np.ndarray:
    """Which neighbouring words each filter sees."""
    mask = np.zeros((WIDTHS[-1] * DEPTH, len(WIDTHS) * FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * DEPTH, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask


@dataclass
class WordNetwork:
    """The trained weights, and the score from which a text of each language counts as toxic."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def near(self, buckets: np.ndarray) -> np.ndarray:
        """The embeddings of the words at each place and after it, side by side."""
        e = self.embedding[buckets].sum(axis=-2)
        last = e.shape[-2] - WIDTHS[-1] + 1
        return np.concatenate([e[..., k : k + last, :] for k in range(WIDTHS[-1])], axis=-1)

    def log_odds(self, top: np.ndarray) -> np.ndarray:
        return np.maximum(top + self.bias, 0) @ self.output + self.output_bias

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each whole text is toxic."""
        return 1 / (1 + np.exp(-self.margins(texts)))

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """The log-odds that each whole text is toxic, from -30 to 30."""
        top = np.zeros((len(texts), self.filters.shape[1]), np.float32)
        waiting: list[np.ndarray] = []
        owners: list[int] = []
        size = 0

        def pool() -> None:
            counts = np.array([len(w) for w in waiting])
            response = self.near(np.concatenate(waiting)) @ self.filters
            first = np.cumsum(counts) - counts
            # Every other stretch holds the places that lie across two texts.
            edges = np.stack([first, first + counts - len(_BLANK)], axis=1).ravel()[:-1]
            np.maximum.at(top, np.array(owners), np.maximum.reduceat(response, edges, axis=0)[::2])

        for i, text in enumerate(texts):
            for words in segments(text):
                if len(words) > len(_BLANK):
                    waiting.append(words)
                    owners.append(i)
                    size += len(words)
                if size > ROWS_AT_ONCE:
                    pool()
                    waiting, owners, size = [], [], 0
        if waiting:
            pool()
        return np.clip(self.log_odds(top).astype(float), -30, 30)

    def packed(self) -> np.ndarray:
        """All weights in rows of DEPTH, those of the embedding first."""
        small = np.concatenate([self.filters.ravel(), self.bias, self.output, [self.output_bias]]).astype(np.float32)
        return np.concatenate([self.embedding, np.pad(small, (0, -len(small) % DEPTH)).reshape(-1, DEPTH)])

    @classmethod
    def unpacked(cls, rows: np.ndarray) -> WordNetwork:
        size, count = WIDTHS[-1] * DEPTH, len(WIDTHS) * FILTERS
        filters, bias, output, rest = np.split(rows[BUCKETS + 1 :].ravel(), np.cumsum([size * count, count, count]))
        return cls(rows[: BUCKETS + 1].copy(), filters.reshape(size, count).copy(), bias.copy(), output.copy(), float(rest[0]))


def _start(seen: np.ndarray, texts: np.ndarray, seed: int) -> WordNetwork:
    """Small random weights, but the first filter of each width starts from how much more often toxic texts hold a word.

    `seen` counts the clean and the toxic texts with each bucket, `texts` all clean and all toxic ones.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    embedding = draw(BUCKETS + 1, DEPTH, scale=0.1)
    expected = seen.sum(axis=0) * texts[:, None] / texts.sum()
    shift = np.log(seen + 1) - np.log(expected + 1)
    embedding[:, 0] = shift[1] - shift[0]
    embedding[seen.sum(axis=0) < LEAST_TEXTS] = 0
    embedding[BUCKETS] = 0
    mask = _filter_mask()
    filters = draw(*mask.shape, scale=0.1) * mask
    filters[0, ::FILTERS] = 0.25
    output = draw(mask.shape[1], scale=0.1)
    output[::FILTERS] = 0.5
    return WordNetwork(embedding, filters, np.full(mask.shape[1], -0.1, np.float32), output, -1.0)


def _strongest(net: WordNetwork, text: bytes, rng: np.random.Generator) -> np.ndarray:
    """For each filter the buckets of the words in the whole text that it responds to most, with some of them hidden."""
    top = np.zeros(net.filters.shape[1], np.float32)
    found = np.full((len(top), WIDTHS[-1], 1 + len(STEMS)), BUCKETS, np.int32)
    for words in segments(text):
        if len(words) > len(_BLANK):
            words = np.where(rng.random(words.shape, np.float32) < DROPPED, np.int32(BUCKETS), words)
            response = net.near(words) @ net.filters
            at = response.argmax(axis=0)
            value = response[at, np.arange(len(at))]
            better = value > top
            top[better] = value[better]
            found[better] = words[at[better, None] + np.arange(WIDTHS[-1])]
    return found


def _improve(net: WordNetwork, squares: WordNetwork, texts: list[bytes], label: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> None:
    """One step on whole texts and their 0/1 labels, with a step size for each weight (Adagrad)."""
    touched = np.stack([_strongest(net, t, rng) for t in texts])
    # Buckets left out at the start stay out.
    touched[~net.embedding.any(axis=1)[touched]] = BUCKETS
    near = net.embedding[touched].sum(axis=-2).reshape(*touched.shape[:2], -1)
    top = np.einsum("nfd,df->nf", near, net.filters)
    error = ((1 / (1 + np.exp(-np.clip(net.log_odds(top), -30, 30)))) - label) * weight / len(texts)
    error = error.astype(np.float32)
    back = error[:, None] * net.output * (top + net.bias > 0)
    slopes = [np.einsum("nfd,nf->df", near, back) * _filter_mask(), back.sum(axis=0), np.maximum(top + net.bias, 0).T @ error]
    to_near = (back[:, :, None] * net.filters.T).reshape(*back.shape, WIDTHS[-1], 1, DEPTH)
    buckets, where = np.unique(touched, return_inverse=True)
    to_embedding = np.zeros((len(buckets), DEPTH), np.float32)
    np.add.at(to_embedding, where.reshape(-1), np.broadcast_to(to_near, (*touched.shape, DEPTH)).reshape(-1, DEPTH))
    to_embedding[buckets == BUCKETS] = 0
    for w, slope, total in zip((net.filters, net.bias, net.output), slopes, (squares.filters, squares.bias, squares.output)):
        total += slope * slope
        w -= RATE * slope / np.sqrt(total)
    squares.embedding[buckets] += to_embedding * to_embedding
    net.embedding[buckets] -= RATE * to_embedding / np.sqrt(squares.embedding[buckets])
    net.output_bias -= RATE * float(error.sum())


def fit(texts: DataFrame, counts: np.ndarray, seed: int = 11) -> WordNetwork:
    """Train on all rows of `texts` (label, text); `counts` are the numbers of clean and of toxic ones, which weigh the same together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = [np.unique(s) for s in segments(text.as_buffer().to_pybytes())]
                found = np.unique(np.concatenate(parts))
                seen[label, found[found < BUCKETS]] += 1
        held = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[0, held]), pa.array(seen[1, held])], ["i", "clean", "toxic"])

    found = texts.mapInArrow(count, "i long, clean long, toxic long").groupBy("i").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    seen = np.zeros((2, BUCKETS + 1))
    seen[:, found.column(0).to_numpy()] = found.column(1).to_numpy(), found.column(2).to_numpy()
    state = _start(seen, counts, seed).packed()
    state = np.concatenate([state, np.full_like(state, 1e-3)], axis=1)
    names = [f"v{k}" for k in range(2 * DEPTH)]
    for epoch in range(EPOCHS):
        shared = texts.sparkSession.sparkContext.broadcast(state)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before, rng = shared.value, np.random.default_rng((seed, epoch))
            net, squares = WordNetwork.unpacked(before[:, :DEPTH]), WordNetwork.unpacked(before[:, DEPTH:])
            waiting, labels, seen = [], [], 0

            def step() -> None:
                label = np.array(labels)
                _improve(net, squares, waiting, label, counts.sum() / 2 / counts[label], rng)
                waiting.clear()
                labels.clear()

            for batch in batches:
                for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    waiting.append(text.as_buffer().to_pybytes())
                    labels.append(label)
                    seen += 1
                    if len(waiting) == BATCH:
                        step()
            if waiting:
                step()
            after = np.concatenate([net.packed(), squares.packed()], axis=1)
            changed = np.flatnonzero((after != before).any(axis=1))
            values = after[changed] * np.float32(seen)
            yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(np.full(len(changed), seen)), *map(pa.array, values.T.copy())], ["i", "n", *names])

        schema = ", ".join(["i long", "n long", *(f"{v} float" for v in names)])
        mean = texts.mapInArrow(learn, schema).groupBy("i").agg(*((F.sum(v) / F.sum("n")).alias(v) for v in names)).toArrow()
        state = state.copy()
        state[mean.column(0).to_numpy()] = np.stack([mean.column(v).to_numpy() for v in names], axis=1)
        shared.unpersist()
    return WordNetwork.unpacked(state[:, :DEPTH])


def best_cut(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """The cut that puts the least weight on the wrong side, with label 1 above; the middle one of equally good neighbours."""
    order = np.argsort(value, kind="stable")
    value, label, weight = value[order], label[order], weight[order]
    below, above = np.append(0, np.cumsum(weight * label)), np.append(np.cumsum((weight * (1 - label))[::-1])[::-1], 0)
    allowed = np.concatenate(([True], value[1:] > value[:-1], [True]))
    wrong = np.where(allowed, below + above, np.inf)
    edges = np.concatenate(([value[0] - 1], value, [value[-1] + 1]))
    at = int(np.argmin(wrong))
    return float(edges[at] + edges[at + 1]) / 2


def held_out(id_col: Column) -> Column:
    """True for the fifth of documents whose labels no model sees, by the checksum of the id; a null id is not held out."""
    return F.coalesce(F.pmod(F.crc32(id_col.cast("string")), F.lit(5)) == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> WordNetwork | None:
    """Train on all labelled documents outside the held-out fifth; None without both toxic and clean ones.

    Null labels are left out; of repeated labels of a document the more frequent
    one counts.  A fifth of the texts is kept back to find the cuts on; where
    these or the others lack a label, all serve for both.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.avg("toxic") >= 0.5).cast("int").alias("label")).where(
        ~held_out(F.col("doc_id")))
    text = F.coalesce("text", F.lit(""))
    # Labels grow with the documents, so neither side of the join is broadcast.
    labelled = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), text.alias("text")).join(
        known.hint("merge"), "doc_id")
    # Copies of a text stay on one side of the split; the order by hashes mixes the texts of a partition.
    texts = saved(labelled.withColumn("kept", F.pmod(F.xxhash64("text"), F.lit(5)) == 4).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").drop("doc_id"))
    sizes = texts.groupBy("kept", "label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()
    if len({r.label for r in sizes}) < 2:
        return None
    apart = len(sizes) == 4
    used = [r for r in sizes if not (apart and r.kept)]
    counts = np.array([sum(r.n for r in used if r.label == k) for k in (0, 1)])
    partitions = max(1, sum(r.bytes for r in used) // BYTES_PER_PARTITION)
    net = fit((texts.where("not kept") if apart else texts).select("label", "text").coalesce(partitions), counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.concatenate([np.zeros(0), *(net.margins([t.as_buffer().to_pybytes() for t in batch.column(2).slice(k, 256)]) for k in range(0, len(batch), 256))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.round(value, 3))], ["label", "lang", "value"])

    # Rounded to thousandths, the values of any number of texts are few enough to count.
    found = (texts.where("kept") if apart else texts).select("label", "lang", "text").mapInArrow(run, "label int, lang string, value double").groupBy(
        "label", "lang", "value").count().toArrow()
    label, lang, value, weight = (c.to_numpy() for c in found.columns)
    common = best_cut(value, label, weight)
    net.output_bias -= common
    for name in sorted(set(lang)):
        own = lang == name
        if min(weight[own & (label == k)].sum() for k in (0, 1)) >= LEAST_FOR_THRESHOLD:
            net.thresholds[name] = float(1 / (1 + np.exp(common - best_cut(value[own], label[own], weight[own]))))
    return net


def score_toxicity(docs: DataFrame, net: WordNetwork | None, text_col: str = "text", id_col: str = "doc_id", lang_col: str = "lang") -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted, threshold, flagged.

    `predicted` is 1 from a score of 0.5; `flagged` is true from the threshold
    of the document's language (0.5 where it has none).  Null and empty texts
    get the score of a text without words; without a model all scores are 0.
    Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(3)]
                scores = net.score(texts) if net else np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(docs[id_col].alias("doc_id"), held_out(docs[id_col]).alias("held_out"), docs[lang_col].alias("lang"), docs[text_col].alias("text")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang string, score double")
    threshold = F.lit(TOXIC)
    for name, value in (net.thresholds if net else {}).items():
        threshold = F.when(F.coalesce("lang", F.lit(UNKNOWN)) == name, value).otherwise(threshold)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), threshold.alias("threshold"),
                         (F.col("score") >= threshold).alias("flagged"))
