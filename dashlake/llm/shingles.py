"""Word shingles of a text as 64-bit hashes, computed with numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS_PER_SHINGLE = 5
_PIECE, _TOGETHER = 1 << 20, 1 << 15
_BASE = 0x9E3779B97F4A7C15
# For each byte, whether it belongs to a word.
_INSIDE = bytes(c not in b"\t\n\v\f\r " for c in range(256))
_WEIGHTS = np.array([0xD6E8FEB86659FD93, 0xA5A3564E27F8862B, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 1 << 16)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1 << 16)


def powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` or more powers of the hash base and of its inverse."""
    global _UP, _DOWN
    if n > len(_UP):
        _UP, _DOWN = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 1 << 64), 2 * n)
    return _UP, _DOWN


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _piece_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of `data`, from prefix sums of byte x base^position, and where each word starts."""
    codes = np.frombuffer(data, np.uint8)
    up, down = powers_up_to(len(codes) + 1)
    inside = np.frombuffer(b"\0" + data.translate(_INSIDE) + b"\0", bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of the whole text, in order; long texts go piece by piece."""
    data = _encoded(text).lower()
    if len(data) <= _PIECE:
        return _piece_hashes(data)[0]
    found, start = [], 0
    while start < len(data):
        end = min(start + _PIECE, len(data))
        while end < len(data) and _INSIDE[data[end]]:
            end += 1
        found.append(_piece_hashes(data[start:end])[0])
        start = end
    return np.concatenate(found)


def word_hashes_by_text(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The `word_hashes` of all texts, some texts at a time, with each text's number of words.

    Short texts are hashed together, which takes less time than one by one.
    """
    waiting, size = [], 0

    def together() -> tuple[np.ndarray, np.ndarray]:
        words, starts = _piece_hashes(b" ".join(waiting).lower())
        return words, np.diff(np.searchsorted(starts, np.cumsum([len(data) + 1 for data in waiting])), prepend=0)

    for text in texts:
        data = _encoded(text)
        if size + len(data) > _TOGETHER and waiting:
            yield together()
            waiting, size = [], 0
        if len(data) > _TOGETHER:
            words = word_hashes(text)
            yield words, np.array([len(words)])
        else:
            waiting.append(data)
            size += len(data) + 1
    if waiting:
        yield together()


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of a text, sorted; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(WORDS_PER_SHINGLE, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += words[k : k + count] * _WEIGHTS[k]
    return np.unique(mix(total))
