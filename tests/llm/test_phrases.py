"""Phrase collocations against a count of all phrases in plain Python, and the filters' exact round trip."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dashlake.llm import phrases

from .test_operators import SCHEMA, _rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def _texts():
    """Made-up phrases that repeat, in words from a few letters, with odd characters between and within them."""
    rng = random.Random(8)
    words = ["New", "york", "city", "É", "a\x00b", "x y", "the", "of", "𝄞"] + [a + b for a in "pqrs" for b in "tuvw"]
    between = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "?! ", "\x0b"]
    make = lambda n: "".join(rng.choice(words) + rng.choice(between) for _ in range(n)) + "new York  City"
    return [(rng.choice(["en", "de", None, "und", ""]), make(rng.randrange(200))) for _ in range(120)]


@pytest.mark.parametrize("block, shard, piece", [(1 << 20, 1 << 21, 1 << 20), (500, 64, 30)])
def test_collocations_match_a_plain_count(spark, monkeypatch, block, shard, piece):
    monkeypatch.setattr(phrases, "SHARD_KEYS", shard)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "_TEXT_PIECE", piece)
    rows = [*_rows(), *((i, text, lang, "a", 1, "n", i, 1, "k") for i, (lang, text) in enumerate(_texts()))]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top=300).collect()
    assert sorted(map(tuple, found)) == _plain([(r[2], r[1]) for r in rows], 10, 300)


def test_tables_without_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, None, "a", 1, "n", 1, 1, "k"), (2, "rare words only", "en", "a", 1, "n", 1, 1, "k"), (3, "", "en", "a", 1, "n", 1, 1, "k")]
    assert phrases.collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


@pytest.mark.parametrize("number_bits, shard_bits", [(1, 1), (7, 3), (21, 6), (28, 20), (32, 32)])
def test_keys_and_filters_give_back_phrases_and_counts(number_bits, shard_bits):
    rng = np.random.default_rng(3)
    for words in (2, 3):
        layout = phrases.KeyLayout(words, number_bits, shard_bits)
        numbers = [rng.integers(0, 1 << number_bits, 3_000, dtype=np.uint64) for _ in range(words)]
        shards, keys = layout.permuted(numbers)
        assert shards.max() < 1 << shard_bits
        back = np.array([[int(n[0]) for n in layout.numbers(int(s), keys[i : i + 1])] for i, s in enumerate(shards)], np.uint64)
        assert (back == np.stack(numbers, axis=1)).all()
        distinct, counts = phrases.counted(np.concatenate([keys, keys[:500]]), np.concatenate([np.full(3_000, 254), np.arange(500)]))
        stored = phrases.from_filter(phrases.to_filter(distinct, counts, layout.key_bits), layout.key_bits)
        assert (stored[0] == distinct).all() and (stored[1] == counts).all() and counts.sum() == 254 * 3_000 + sum(range(500))
