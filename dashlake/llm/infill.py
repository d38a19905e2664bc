"""Fill-in-the-middle training examples: a text cut in three, with the middle moved to the end.

Cuts are chosen by counting words or code points, but texts are bytes.  For
each text a sparse index lists only its multibyte characters: where they stand
and how many bytes they take beyond one.  A binary search in it turns a byte
place into a code-point place and back; between those characters, and so in all
of an ASCII text, the two differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PERCENT_CUT, PERCENT_SUFFIX_FIRST = 50, 80
SEED = 42
ROWS_AT_ONCE = 500
_MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes that a character takes beyond its first, by its first byte.
_EXCESS = np.zeros(256, np.int64)
_EXCESS[0xC0:0xE0], _EXCESS[0xE0:0xF0], _EXCESS[0xF0:] = 1, 2, 3


class CodePointIndex:
    """Converts between byte and code-point places of a text, from its multibyte characters alone."""

    def __init__(self, codes: np.ndarray) -> None:
        self.bytes_at = np.flatnonzero(codes >= 0xC0)
        excess = _EXCESS[codes[self.bytes_at]]
        self.before = np.concatenate(([0], np.cumsum(excess)))
        self.chars_at = self.bytes_at - self.before[:-1]

    def to_chars(self, place: int) -> int:
        """The number of code points in the first `place` bytes; these must end with a whole character."""
        return int(place - self.before[np.searchsorted(self.bytes_at, place)])

    def to_bytes(self, place: int) -> int:
        """The number of bytes in the first `place` code points."""
        return int(place + self.before[np.searchsorted(self.chars_at, place)])


def word_ends(codes: np.ndarray) -> np.ndarray:
    """Where each word ends, in bytes.  White space belongs to the word after it; at the end of a text it is one more."""
    if not len(codes):
        return np.zeros(0, np.int64)
    space = _SPACE[codes]
    return np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(codes))


def cut(data: bytes, draws: tuple[int, int, int, int], by_words: bool = True) -> tuple[int, str, int | None, int | None, bytes]:
    """One text as an example: its units, form, code points of prefix and middle, and the output.

    The first two draws choose the cuts, the third whether the text is cut at
    all, the fourth the order of the parts.  Empty texts and texts that hold one
    of the marks stay plain.
    """
    codes = np.frombuffer(data, np.uint8)
    index = None
    if by_words:
        ends = word_ends(codes)
        units = len(ends)
    else:
        index = CodePointIndex(codes)
        units = index.to_chars(len(data))
    if not data or draws[2] % 100 >= PERCENT_CUT or any(m in data for m in _MARKS):
        return units, "plain", None, None, data
    index = index or CodePointIndex(codes)
    places = sorted(d % (units + 1) for d in draws[:2])
    a, b = [(int(ends[p - 1]) if p else 0) if by_words else index.to_bytes(p) for p in places]
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    chars = index.to_chars(a)
    p, s, m = _MARKS
    if draws[3] % 100 < PERCENT_SUFFIX_FIRST:
        return units, "spm", chars, index.to_chars(b) - chars, b"".join((s, suffix, p, prefix, m, middle))
    return units, "psm", chars, index.to_chars(b) - chars, b"".join((p, prefix, s, suffix, m, middle))


def draws(id_col: Column, seed: int = SEED) -> Column:
    """Four numbers below 2^32 that follow from the seed and the id alone; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def fill_in_middle(docs: DataFrame, by_words: bool = True, seed: int = SEED, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """An example from every whole text: doc_id, n (units), form, prefix_chars, middle_chars, output.

    `form` is plain, psm (prefix, suffix, middle) or spm (suffix, prefix,
    middle).  With `by_words` a text is cut between words, else anywhere between
    code points.  A null text counts as empty and stays plain.  Repeated rows
    give the same example each; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                made = [cut(t.as_buffer().to_pybytes() if t.is_valid else b"", d, by_words)
                        for t, d in zip(batch.column(2), batch.column(1).to_pylist())]
                n, form, prefix, middle, output = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                     pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("doc_id"), draws(docs[id_col], seed).alias("draws"), docs[text_col].alias("text")).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column | str = "form", output: Column | str = "output") -> Column:
    """The original text, from an example's form and output alone."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(k)) for k in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
