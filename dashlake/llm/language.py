"""Language identification with a byte convolutional network.

A text is cut into windows of 256 bytes.  Filters over 2, 3 and 4 neighbouring
bytes slide over a window, each keeps its highest response, and a softmax turns
the responses into language probabilities.  A text's languages are weighed over
all its windows.  Training is plain numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashlake.llm.sampling import held_out, training_rows

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, DEPTH = 16, 8
TRAINING_TEXTS = 4_000
EPOCHS, BATCH, RATE = 6, 64, 0.004
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def windows(data: bytes) -> np.ndarray:
    """All of `data` as rows of WINDOW bytes; the last one is filled up with spaces."""
    return np.frombuffer(data + b" " * (-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """The trained weights; `names` are the languages in output order."""

    names: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring bytes' embeddings, each filter's highest response, and where it was."""
        e = self.embedding[x]
        last = x.shape[1] - WIDTHS[-1] + 1
        near = np.concatenate([e[:, k : k + last] for k in range(WIDTHS[-1])], axis=2)
        response = near @ self.filters
        at = response.argmax(axis=1)
        top = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0] + self.bias
        return near, top, at

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        e = self.embedding[x]
        last = x.shape[1] - WIDTHS[-1] + 1
        near = np.concatenate([e[:, k : k + last] for k in range(WIDTHS[-1])], axis=2)
        return self.finish((near.reshape(-1, near.shape[2]) @ self.filters).reshape(len(x), last, -1).max(axis=1) + self.bias)

    def finish(self, top: np.ndarray) -> np.ndarray:
        z = np.maximum(top, 0) @ self.output + self.output_bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def _filter_mask() -> np.ndarray:
    """Which embedded bytes each filter sees: narrow filters see fewer neighbours."""
    mask = np.zeros((WIDTHS[-1] * DEPTH, len(WIDTHS) * FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * DEPTH, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask


def fit(x: np.ndarray, label: np.ndarray, names: list[str], seed: int = 5) -> ByteNetwork:
    """Train on windows of bytes and language numbers with Adam."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    mask = _filter_mask()
    net = ByteNetwork(names, draw(256, DEPTH, scale=0.5), draw(*mask.shape, scale=0.25) * mask, np.zeros(mask.shape[1], np.float32),
                      draw(mask.shape[1], len(names), scale=0.1), np.zeros(len(names), np.float32))
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    t = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // BATCH)):
            part = x[rows]
            near, top, at = net.pooled(part)
            error = np.exp(net.finish(top))
            error[np.arange(len(rows)), label[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (top > 0)
            seen = np.take_along_axis(near, at[:, :, None], axis=1)
            to_filters = np.einsum("nfd,nf->df", seen, back) * mask
            to_near = (back[:, :, None] * net.filters.T[None]).reshape(len(rows), -1, WIDTHS[-1], DEPTH)
            to_embedding = np.zeros_like(net.embedding)
            places = at[:, :, None] + np.arange(WIDTHS[-1])
            np.add.at(to_embedding, np.take_along_axis(part[:, None, :], places, axis=2), to_near)
            t += 1
            for w, g, (m, v) in zip(weights, (to_embedding, to_filters, back.sum(0), np.maximum(top, 0).T @ error, error.sum(0)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return net


def train(docs: DataFrame, texts: int = TRAINING_TEXTS, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> ByteNetwork | None:
    """Train on at most `texts` texts with a language, outside the held-out fourth; None if there are none.

    Up to four windows of a text, spread over it, are used for training.
    """
    labelled = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull()).select(
        docs[id_col].alias("doc_id"), docs[lang_col].alias("lang"))
    sample = training_rows(labelled, "doc_id", texts).dropDuplicates(["doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if _LETTER.search(text):
                    all_ = windows(text.encode("utf-8", "surrogatepass"))
                    for k in sorted({0, len(all_) // 4, len(all_) // 2, 3 * len(all_) // 4}):
                        langs.append(lang)
                        found.append(all_[k].tobytes())
            yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "bytes": pa.array(found, pa.binary())})

    texts_of = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).where("text is not null")
    found = texts_of.join(F.broadcast(sample), "doc_id").select("lang", "text").mapInArrow(run, "lang string, bytes binary").orderBy("lang", "bytes").toPandas()
    if not len(found):
        return None
    names = sorted(set(found["lang"]))
    number = {n: i for i, n in enumerate(names)}
    return fit(np.frombuffer(b"".join(found["bytes"]), np.uint8).reshape(-1, WINDOW), found["lang"].map(number).to_numpy(), names)


def identify(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The language of every whole text: doc_id, held_out, lang_pred, score (its probability).

    A text that is null, empty or has no letter is `und` with score 0, as is
    every text when there was nothing to learn from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                batch = whole.slice(start, 64)
                texts = [t if net and t and _LETTER.search(t) else "" for t in batch.column("text").to_pylist()]
                cut = [windows(t.encode("utf-8", "surrogatepass")) for t in texts]
                counts = np.array([len(c) for c in cut])
                names, scores = np.full(len(cut), UNKNOWN, object), np.zeros(len(cut))
                if counts.sum():
                    x = np.concatenate(cut)
                    found = np.concatenate([net.log_probabilities(x[i : i + BATCH]) for i in range(0, len(x), BATCH)])
                    some = np.flatnonzero(counts)
                    total = np.add.reduceat(found, (np.cumsum(counts) - counts)[some], axis=0).astype(float)
                    p = np.exp(total - total.max(axis=1, keepdims=True))
                    names[some], scores[some] = np.array(net.names, object)[p.argmax(1)], 1 / p.sum(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("doc_id"), held_out(docs[id_col]).alias("held_out"), docs[text_col].alias("text")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
