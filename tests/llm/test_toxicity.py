"""The toxicity network: held-out accuracy, whole texts, and odd tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from dashlake.llm import toxicity

from .test_operators import SCHEMA, _rows

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Texts of made-up words; the toxic ones hold a word with one of two stems, each with many endings."""
    rng = random.Random(6)
    syllables = ["ta", "re", "mi", "so", "lu", "dé", "no", "ki"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 5)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(rng.randrange(5, 120))]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zubrag", "Vexoli"]) + word()
        rows.append((i, " ".join(words) + ".", ["en", "de", None][i % 7 % 3], "a", 1, "n", i, 1, "k", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def net(spark, corpus):
    labels = [(r[0], None, r[9]) for r in corpus]
    return toxicity.train(spark.createDataFrame([r[:9] for r in corpus], SCHEMA), spark.createDataFrame([*labels, *labels[:50], (3, 1, None), (None, 1, 1)], LABELS))


def test_held_out_texts(spark, corpus, net):
    found = toxicity.score_toxicity(spark.createDataFrame([r[:9] for r in corpus], SCHEMA), net).collect()
    label = {r[0]: r[9] for r in corpus}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    unseen = [r for r in found if r.held_out]
    assert np.mean([r.predicted == label[r.doc_id] for r in unseen]) > 0.97
    assert np.mean([r.flagged == label[r.doc_id] for r in unseen]) > 0.97
    assert {"en", "de", "und"} == set(net.thresholds)


def test_score_ignores_language_and_sees_all_of_a_long_text(net):
    clean = " ".join(random.Random(1).choices(["tare", "miso", "ludé"], k=200_000))
    at = len(clean) // 2
    scores = net.score([s.encode() for s in (clean, clean[:at] + " zubragta " + clean[at:], clean + " zubragta", "zubragta", "", "...")])
    assert scores[0] < 0.5 < min(scores[1:4]) and max(scores[4:]) < 0.5


@pytest.mark.parametrize("piece", [7, 50, 1 << 18])
def test_pieces_of_a_text_give_the_words_of_the_whole(monkeypatch, piece):
    data = "It's Über-long,  a b c déjà-vu x yz end".encode() * 5
    whole = toxicity.word_buckets(data)
    monkeypatch.setattr(toxicity, "PIECE", piece)
    parts = list(toxicity.segments(data))
    assert (np.concatenate([p[:-2] for p in parts]) == whole).all()
    assert all((a[-2:] == np.concatenate([b, b])[:2]).all() for a, b in zip(parts, parts[1:]) if len(b) > 3)


def test_odd_tables(spark, net):
    rows = _rows()
    found = toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), net)
    assert found.count() == len(rows) and found.where("score is null or score < 0 or score > 1").count() == 0
    empty = spark.createDataFrame([], SCHEMA)
    assert toxicity.score_toxicity(empty, net).count() == 0
    assert toxicity.train(empty, spark.createDataFrame([], LABELS)) is None
    assert {r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), None).collect()} == {0.0}


def test_best_cut_lies_midway_between_the_labels():
    value, label = np.array([0.1, 0.9, 0.3, 0.7, 0.3]), np.array([0, 1, 0, 1, 0.0])
    assert toxicity.best_cut(value, label, np.ones(5)) == pytest.approx(0.5)
    assert toxicity.best_cut(np.array([0.2, 0.2, 0.6]), np.array([1.0, 0, 0]), np.array([3.0, 1, 1])) < 0.2


def test_training_sees_long_texts_whole(spark):
    """Made-up texts: one in 20 is toxic, and its one telling word comes after 6,000 others."""
    words = ["tare", "miso", "ludé", "kino"]
    filler = " ".join(random.Random(2).choices(words, k=6_000))
    rows = [(i, f"{i} {filler} zubrag" if i % 20 == 0 else f"{i} {' '.join(words)}", "en", "a", 1, "n", i, 1, "k") for i in range(2_000)]
    net = toxicity.train(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(r[0], None, int(r[0] % 20 == 0)) for r in rows], LABELS))
    scores = net.score([s.encode() for s in (filler + " zubrag", "zubrag", "tare miso")])
    assert min(scores[:2]) > 0.5 > scores[2]
