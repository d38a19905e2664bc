"""Byte-level BPE encoding and decoding with a given vocabulary.

The encoding of a word is unique, and so is the encoding of each of its
prefixes.  One pass over the word therefore stores the last token of every
prefix: an automaton lists the vocabulary tokens that end at each position, and
the one that fits is the one whose predecessor (the last token of the shorter
prefix) would not have merged with it.  Following the last tokens back gives
the ids, without replaying the merges of the whole word.

Texts are encoded whole.  The vocabulary file is read once where the job is
started and sent to the workers; its size doesn't depend on the data.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Words as the vocabulary was built on them: contractions, letters, digits and other signs with a leading space, white space.
SPACE = r"\t-\r \x85\xa0  -     　"
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LONG_TEXT = 1 << 20
CACHED_WORDS, CACHED_PAIRS = 400_000, 800_000
ROWS_AT_ONCE = 500


def byte_alphabet() -> str:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class BytePairCodec(dict):
    """Encodes and decodes texts; as a mapping, it holds the ids of words met so far."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self.alphabet = byte_alphabet()
        self.ids = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for i, (left, right) in enumerate(merges):
            self.rank[left, right] = i
            self.parts.setdefault(left + right, (i, left, right))
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added = {text: np.int32(i).tobytes() for text, i in added.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        of_char = {c: b for b, c in enumerate(self.alphabet)}
        self.content = {i: bytes(of_char[c] for c in token) for token, i in self.ids.items()}
        self.content |= {i: text.encode() for text, i in added.items()}

    def compatible(self, left: str, right: str) -> bool:
        """True if the two tokens stay apart when they stand side by side.

        Undoes the merges next to the border, latest first.  The tokens don't
        fit if at some time a merge across the border was due before the merges
        that took its two parts away; of equal merges the left one goes first.
        """
        left_until = right_until = math.inf
        while True:
            across = self.rank.get((left, right), math.inf)
            if across < left_until and across <= right_until and across < math.inf:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                left_until, left = a[0], a[2]
            else:
                right_until, right = b[0], b[1]

    def tokens(self, word: str) -> list[str]:
        """The tokens of one word, written in the byte alphabet."""
        last: list[str | None] = [None] * (len(word) + 1)
        for end, token in self.automaton.iter(word):
            start = end + 1 - len(token)
            if last[end + 1] is None:
                if start:
                    pair = (last[start], token)
                    if pair[0] is None:
                        continue
                    if (fit := self.fits.get(pair)) is None:
                        if len(self.fits) > CACHED_PAIRS:
                            self.fits.clear()
                        fit = self.fits[pair] = self.compatible(*pair)
                    if not fit:
                        continue
                last[end + 1] = token
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        coded = "".join([self.alphabet[b] for b in word.encode("utf-8", "surrogatepass")])
        ids = np.array([self.ids[t] for t in self.tokens(coded)], np.int32).tobytes()
        if len(word) < 40:
            if len(self) > CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def forget(self) -> None:
        """Drop what was remembered of words and pairs, since the worker lives on for other work."""
        self.clear()
        self.fits.clear()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as packed 32-bit integers."""
        if self.split and any(t in text for t in self.added):
            return b"".join([self.added[p] if p in self.added else self.encode(p) for p in self.split.split(text)])
        words = WORD.findall(text) if len(text) < LONG_TEXT else (m.group() for m in WORD.finditer(text))
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode("utf-8", "replace")


_codecs: dict[int, BytePairCodec] = {}


def _codec(definition: str) -> BytePairCodec:
    """One codec for each worker process and vocabulary."""
    key = hash(definition)
    if key not in _codecs:
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Token ids of every whole text: columns doc_id and ids (array<int>).

    A null or empty text has no ids.  Repeated rows are encoded each; other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                packed = [codec.encode(t.as_py() or "") for t in batch.column(1)]
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])
        codec.forget()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds `text`, the decoded text, to rows with doc_id and ids; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = [codec.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
