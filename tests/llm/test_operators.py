"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dashlake.llm import bpe, exact_dedup, extraction, fingerprints, jobs, language, mixing, near_dedup, pseudo_likelihood, quality, repeats, shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, _id long, size int, key string"
SPACES = re.compile("[\x20\x09-\x0D]+")


def _rows() -> list[tuple]:
    """Invented texts: copies, edited copies, a long one, one word repeated, and empty, blank and null texts and ids."""
    rng = random.Random(4)
    words = ["ta", "re", "mi", "so", "lu", "dé", "ßo", "the", "of", "no."]
    text = lambda n: " ".join("".join(rng.choices(words, k=2)) for _ in range(n))
    base = text(120)
    edited = [" ".join(w if rng.random() > share else "x" for w in base.split()) for share in (0.01, 0.02, 0.03, 0.3)]
    texts = [base, base, base.replace(" ", "\n"), *edited, text(30_000), "one " * 500, "", "   \n", None, None, "a", "three short words", text(60), text(9)]
    rows = [(i, t, ["en", "de"][i % 2], ["a", "b", None][i % 3], len(t or ""), "n", i, 1, "k") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[12], (5, text(40), None, "b", 1, None, None, None, None), (None, text(50), None, "", 1, "n", 1, 1, "k"), (None, base, "en", "a", 1, "n", 1, 1, "k")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _order(row):
    return [(v is None, v if v is not None else 0) for v in row]


def test_exact_duplicates(docs, empty):
    groups = {}
    for r in _rows():
        groups.setdefault(SPACES.sub("", r[1] or ""), []).append((-len(r[1] or ""), r[0] is None, r[0] or 0))
    expected = [(g[2] if not g[1] else None, None if min(v)[1] else min(v)[2], len(v), hashlib.sha256(k.encode()).hexdigest())
                for k, v in groups.items() for g in v]
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted(([r.doc_id, r.keep_id, r.group_size, r.text_sha256] for r in found), key=_order) == sorted(map(list, expected), key=_order)
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_blocks_that_share_a_name_reject_the_naming(spark):
    one_name = spark.createDataFrame([((1, 1), b"a"), ((1, 1), b"b")], "name struct<hi:long,lo:long>, content binary")
    assert exact_dedup._clash(one_name) and not exact_dedup._clash(one_name.limit(1))


def _shingles(text):
    words = [w for w in SPACES.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, empty):
    rows = _rows()
    sets = [_shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [[r[0], len(s), least[g]] for r, s, g in zip(rows, sets, group)]
    found = [[r.doc_id, r.n_shingles, r.component_id] for r in near_dedup.near_duplicates(docs).collect()]
    assert sorted(found, key=_order) == sorted(expected, key=_order)
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_bucket_is_compared_whole(spark, monkeypatch):
    """Chains in a bucket of many similar texts stay connected when slices are small and hubs are few."""
    rng = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(120):
        base[rng.randrange(200)] = f"n{i}"
        texts.append(" ".join(base))
    monkeypatch.setattr(near_dedup, "SLICE", 16)
    monkeypatch.setattr(near_dedup, "HUB_ROUNDS", 1)
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_pairs_that_share_a_key_are_compared_however_far_their_signatures(spark):
    """Whether two alike sets are linked must not hang on more than their sizes, sketches and shingles."""
    symbols = np.arange(64, dtype=np.uint16).reshape(2, 32)
    symbols[1, :16] = symbols[0, :16]
    rows = {"bucket": [5, 5], "slice": [0, 0], "which": [0, 0], "node": [1, 2], "component": [1, 2], "n_shingles": [300, 300],
            "signature": symbols.view(np.int64).tolist(), "sketch": np.full((2, near_dedup.SKETCH_BINS), 3, np.uint8).view(np.int64).tolist(),
            "parity": np.zeros((2, near_dedup.PARITY_BITS // 64), np.int64).tolist()}
    assert near_dedup._compare(pa.table(rows)).to_pylist() == [{"a": 1, "b": 2}]


def test_parities_never_rule_out_similar_sets():
    """Random sets at and around the least similarity, from one shingle to more than the parity has places."""
    rng = np.random.default_rng(3)
    ruled_out = 0
    for size in (1, 2, 7, 60, 150, 900, 5000):
        for share in (0.6, 0.7, 0.75, 0.8, 1.0):
            union = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
            both, rest = np.split(union, [int(np.ceil(share * len(union)))])
            a, b = np.concatenate([both, rest[::2]]), np.concatenate([both, rest[1::2]])
            apart = int(np.bitwise_count((near_dedup.parity(a) ^ near_dedup.parity(b)).view(np.uint64)).sum())
            assert apart <= len(rest)
            possible = near_dedup._few_apart(apart, len(a), len(b))
            assert possible or 100 * len(both) < 75 * len(union)
            ruled_out += not possible
    assert ruled_out >= 6


def test_bpe_matches_the_library_and_round_trips(docs, empty):
    path = jobs.tokenizer_file()
    library = Tokenizer.from_file(path)
    texts = [r[1] or "" for r in _rows()] + ["<|endoftext|>a<|endoftext|>", "it's  1234  \n\n x　y", "\U0001F600é" * 9, "a" * 900, "\x1c \x85b"]
    codec = bpe.BytePairCodec(open(path, encoding="utf-8").read())
    for text in texts:
        ids = np.frombuffer(codec.encode(text), np.int32)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    back = bpe.decode(bpe.encode(docs, path), path).collect()
    assert sorted(r.text for r in back) == sorted(r[1] or "" for r in _rows())
    assert bpe.encode(empty, path).count() == 0


def _check_repeats(docs):
    rows = [((1 << 62) if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for owner, data in rows:
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(owner, first.get(data[p : p + 50], owner))
    expected = []
    for owner, data in rows:
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < owner:
                gone[p : p + 50] = True
        expected.append((owner, int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    found = [((1 << 62) if r.doc_id is None else r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_repeats_are_removed_byte_by_byte(docs, empty):
    _check_repeats(docs)
    assert repeats.remove_repeats(empty).count() == 0


def test_widely_repeated_passage_is_cut_into_slices(spark, monkeypatch):
    """Invented texts around one passage: no task gets all its surroundings, and the result stays exact."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage, before, after = letters(60), [letters(40) for _ in range(25)], [letters(40) for _ in range(25)]
    texts = [rng.choice(before) + passage + rng.choice(after)[: rng.randint(5, 40)] + letters(30) for _ in range(400)]
    whole = repeats._owners

    def bounded(table):
        assert sum(len(p) > repeats.LENGTH for p in table.column("part").to_pylist()) < 150
        return whole(table)

    monkeypatch.setattr(repeats, "SHARD_ROWS", 50)
    monkeypatch.setattr(repeats, "SLICE_ROWS", 20)
    monkeypatch.setattr(repeats, "_owners", bounded)
    ids = rng.sample(range(1000), len(texts))
    _check_repeats(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"))


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for _ in range(100):
        text = bytes(rng.choices(b"\0\1\2\3", k=rng.randint(1, 50))) + b"\0"
        order = repeats.suffix_array(np.frombuffer(text, np.uint8))
        suffixes = [text[i:] + bytes(60) for i in order]
        assert sorted(order) == list(range(len(text))) and [s[:50] for s in suffixes] == sorted(s[:50] for s in suffixes)


def test_fingerprints(docs, empty):
    texts = sorted(((r[0], r[1] or "") for r in _rows()[:17]), key=lambda r: -r[0])
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs.limit(17)).collect()}
    for i, (doc_id, text) in enumerate(texts):
        following, third = texts[(i + 1) % len(texts)][1], len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = _shingles(text), _shingles(edited)
        if len(a | b) > 60:
            assert abs(found[doc_id].near_edited - len(a & b) / len(a | b)) < 0.16
    assert found[0].fingerprint == found[1].fingerprint != found[15].fingerprint
    assert fingerprints.fingerprint_edits(docs).count() == docs.count()
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_sainte_lague_equals_seat_by_seat():
    rng = random.Random(3)
    for _ in range(200):
        votes, seats = [rng.randint(0, 999) for _ in range(rng.randint(1, 8))], rng.randint(0, 50)
        held = [0] * len(votes)
        for _ in range(seats * any(votes)):
            held[max(range(len(votes)), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats) == held


def test_mix_comes_near_its_targets(docs, empty):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in plan)
    for target in {r.target for r in plan}:
        taken = sum(r.taken for r in plan if r.target == target)
        assert abs(taken - target) <= 0.05 * target + 2
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert abs(words - sum(r.taken for r in plan)) <= 0.02 * words
    assert mixing.plan_mix(empty).count() == mixing.mix_documents(empty).count() == 0


def test_models_on_held_out_rows(spark, sf001, docs, empty):
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = quality.train(table, labels)
    scored = quality.score_quality(table, model).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.93
    assert quality.score_quality(docs, model).count() == docs.count()
    assert quality.keep_accepted(docs, model).columns == docs.columns
    untrained = quality.train(empty, labels)
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}

    net = language.train(table)
    found = language.identify(table, net).where("held_out").join(table.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.9
    odd = {r.doc_id: r for r in language.identify(docs.where("doc_id in (9, 10, 11)"), net).collect()}
    assert {r.lang_pred for r in odd.values()} == {"und"} and {r.score for r in odd.values()} == {0.0}
    assert language.train(empty) is None and language.identify(empty, net).count() == 0
    signs = docs.sparkSession.createDataFrame([(1, "² ½ Ⅷ ٣ 5 _"), (2, "² ª")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language.identify(signs, net).collect()} == {1: True, 2: False}


def test_likelihood_prefers_known_word_order(spark, empty):
    rng = random.Random(5)
    order = lambda: " ".join(["red", "green", "blue", "black"] * 50)
    texts = [order() for _ in range(40)]
    mixed = order().split()
    rng.shuffle(mixed)
    docs = spark.createDataFrame([*enumerate(texts), (100, " ".join(mixed)), (101, None), (102, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in pseudo_likelihood.score(docs, pseudo_likelihood.train(docs)).collect()}
    assert found[0].per_token > found[100].per_token
    assert found[101].n_tokens == found[102].n_tokens == 0 and found[101].per_token is None
    assert pseudo_likelihood.score(empty, pseudo_likelihood.train(empty)).count() == 0


def test_likelihood_tells_words_of_a_class_apart(spark):
    """Made-up words: 400 of them occur 5 or 50 times, and some never."""
    words = [f"w{i}" for i in range(400)]
    times = {w: 50 if i % 4 else 5 for i, w in enumerate(words)}
    corpus = spark.createDataFrame([(i, " ".join([w] * n)) for i, (w, n) in enumerate(times.items())], "doc_id long, text string")
    model = pseudo_likelihood.train(corpus)
    single = spark.createDataFrame([(w,) for w in [*words, *(f"x{i}" for i in range(100))]], "doc_id string").selectExpr("doc_id", "doc_id text")
    found = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score(single, model).collect()}
    assert len(found) == 500
    # Alone in its text, each word has the same surroundings, so within a class only the counts matter.
    classes = {}
    for w in found:
        number = pseudo_likelihood._words(w)
        if number[0] not in model.network.frequent:
            classes.setdefault(int(model.network.classes(number)[0]), []).append(w)
    compared = set()
    for same in classes.values():
        size = sum(times.get(w, 0) for w in same)
        share = {w: times[w] / size if w in times else 1 / (size + 1) for w in same}
        for w in same:
            assert found[w] - found[same[0]] == pytest.approx(np.log(share[w] / share[same[0]]), abs=1e-4)
            compared.add((times.get(w, 0), times.get(same[0], 0)))
    assert len(compared) > 3


def test_likelihood_finds_the_class_of_each_frequent_word():
    """Words whose numbers begin alike, the lowest and the highest number among them."""
    frequent = np.sort(np.array([-(1 << 63), -5, -1, 0, 3, 4, 1 << 50, (1 << 50) + 1, (1 << 63) - 1], np.int64))
    net = pseudo_likelihood.WindowNetwork(frequent, [])
    assert net.classes(frequent).tolist() == list(range(len(frequent)))
    others = np.array([-6, -2, 1, 5, (1 << 50) + 2, (1 << 63) - 2], np.int64)
    assert net.classes(others).tolist() == (pseudo_likelihood.OWN + others % pseudo_likelihood.SHARED).tolist()


def test_likelihood_learns_from_every_word(spark, monkeypatch):
    """Texts of one and two words count as well."""
    texts = ["one", "one two", "one two three four five six seven eight nine"]
    improve = pseudo_likelihood._improve

    def all_words(net, near, target, squares):
        assert len(target) == 12
        improve(net, near, target, squares)

    monkeypatch.setattr(pseudo_likelihood, "_improve", all_words)
    pseudo_likelihood.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))


@pytest.mark.parametrize("slots", [2, 1 << 20])
def test_likelihood_looks_up_common_words_and_joins_the_others(spark, monkeypatch, slots):
    """The scores are the same whether all words, some or none are common, and where common words share a slot."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(600)], k=n)) for n in (3000, 0, 500, 1, 40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(pseudo_likelihood, "SLOTS", slots)
    found, common = [], []
    for most in (1, 2000, 1 << 20):
        monkeypatch.setattr(pseudo_likelihood, "COMMON", most)
        model = pseudo_likelihood.train(table)
        common.append(len(model.common[0]))
        found.append([r.log_likelihood for r in pseudo_likelihood.score(table, model).orderBy("doc_id").collect()])
    assert common[0] == 0 < common[1] < common[2] == model.counts.count()
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])


def test_words_hashed_together_are_those_of_each_text():
    texts = ["One two", None, "", " ", "three", "x" * 40000 + " y", "\0 a\tb", "é ü", *["many short texts "] * 5000]
    parts = [*shingles.word_hashes_by_text(texts)]
    alone = [shingles.word_hashes(t) for t in texts]
    assert np.concatenate([n for _, n in parts]).tolist() == [len(w) for w in alone]
    assert np.array_equal(np.concatenate([w for w, _ in parts]), np.concatenate(alone))
    assert len(parts) < 10


PAGE = """<html><head><title>T</title><script>if (a < b) {{ x("</p>") }}</script></head><body><nav><a href="/">Home</a> <a>News</a></nav>
<{tag}><h1>A  title</h1><p>First&nbsp;part &amp; <b>mo</b>re words of it.</p><div class="ad">Buy this now</div><p>Second<br>part.</p></{tag}>
<div class="comments"><p>I liked reading this a lot, thanks for it</p></div><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    """Made-up pages: the marked ones teach the weights, the last one is unmarked."""
    pages = [(i, "u", PAGE.format(tag="article"), "x") for i in range(5)] + [(5, "u", PAGE.format(tag="div"), "x"), (6, "u", None, "x"), (7, None, "", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extraction.extract_text(table, extraction.learn_weights(table)).collect()}
    expected = "A title First part & more words of it. Second part."
    assert found == {**dict.fromkeys(range(6), expected), 6: "", 7: ""}


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><style>p {}</style><body><p>The whole text stays.</p></body></html>",
    "<body><svg width='1'/><p>The whole text stays.</p><svg><text>x</text></svg></body>",
    "<body><p>The whole <button>text stays.</p></body>",
    "<body><p>The whole text stays.</p><script>var x = '<p>no text</p>'",
])
def test_hidden_elements_without_end_tag_hide_no_text(page):
    """Made-up pages that leave out end tags."""
    assert extraction.main_text(page, {}) == "The whole text stays."


def test_many_element_names_leave_word_weights(spark):
    """A made-up page with 1,200 element names of its own."""
    odd = "".join(f"<a-{i}>x</a-{i}>" for i in range(1200))
    pages = spark.createDataFrame([(1, f"<body>{odd}<article><p>Some words</p></article></body>")], "page_id long, html string")
    weights = extraction.learn_weights(pages)
    assert weights["word p"] > 0 > weights["word other"] and len(weights) < 10


ARTICLE = "<h1>Title</h1><p>" + "Many words of the text. " * 9 + "</p><div class='comments'><p>I liked it a lot</p></div>"


@pytest.mark.parametrize("page", [
    f"<body><div class='content with-sidebar'><article>{ARTICLE}</article></div></body>",
    f"<body><div class='content with-sidebar'>{ARTICLE}</div><div class='sidebar'><p>Other pages</p></div></body>",
    f"<body><form action='/'><div class='menu'><p>Home</p></div><div class='has-sidebar'>{ARTICLE}</div></form></body>",
    f"<body><article>{ARTICLE}</article><div class='related'><article><p>{'Another page. ' * 99}</p></article></div></body>",
    f"<body>{ARTICLE}<div class='comments'><p>{'I think so too. ' * 99}</p></div></body>",
    f"<body>{ARTICLE.replace('Many', 'Many <span class=ad>Buy <span>now</span></span>', 1)}</body>",
])
def test_wrappers_stay_and_furniture_goes(page):
    """Made-up pages whose content lies in or beside elements named like page furniture."""
    assert extraction.main_text(page, {}) == "Title " + ("Many words of the text. " * 9).strip()


LONG = "Many words of the text. " * 9


@pytest.mark.parametrize("page, expected", [
    (f"<article><div class='alert-example'><p>{LONG}</p></div><p>Short end.</p></article>", f"{LONG}Short end."),
    (f"<article><div class='with-sidebar'><p>{LONG}</p></div><p>Short end.</p></article>", f"{LONG}Short end."),
    ("<article><h1>Today</h1><ul class='menu'><li>Soup</li><li>Fish and rice</li></ul></article>", "Today Soup Fish and rice"),
    (f"<article><ul class='menu'><li><a href='/'>Home</a></li></ul><p>{LONG}</p></article>", LONG),
    (f"<article><p>{LONG}</p><p class='notice-board'>The board.</p><p class='notice-box'>We use cookies.</p></article>", f"{LONG}The board."),
    (f"<article><p>A short text.</p><div class='comment-list'><p>{LONG * 9}</p></div></article>", "A short text."),
    (f"<body><div><a href='/'>Home</a> <a href='/n'>News</a></div><p>{LONG}</p><div><a href='/x'>Other page</a></div></body>", LONG),
    (f"<article><p><a href='/'>A linked paragraph.</a></p><p>{LONG}</p></article>", f"A linked paragraph. {LONG}"),
    ("<body><div>Only a div.</div></body>", "Only a div."),
    (f"<article><h1>Title</h1><div class='ad'>Buy this and that now, at once.</div><p>{LONG}</p></article>", f"Title {LONG}"),
])
def test_names_and_links_in_and_around_the_content(page, expected):
    """Made-up pages whose class names or links could be taken for page furniture, or for content."""
    for weights in ({}, {"word div": -4.0, "linked": -4.0}):
        assert extraction.main_text(page, weights) == expected.strip()


def test_furniture_names_are_learned_from_marked_pages(spark, monkeypatch):
    """Made-up pages with names that no list knows: `zq` always lies outside the content, `ad-story` always holds it."""
    monkeypatch.setattr(extraction, "FURNITURE", set())
    page = f"<body><nav><p>Home</p></nav><div class='zq'><p>{LONG}</p></div><article><div class='ad-story'><p>{LONG}</p></div><p>End.</p></article></body>"
    weights = extraction.learn_weights(spark.createDataFrame([(i, page) for i in range(30)], "page_id long, html string"))
    assert weights["name zq"] < 0 and weights["name nav"] < 0 < weights["name ad-story"]
    unmarked = f"<body><nav><p>Home</p></nav><p>The story starts here.</p><div class='zq'><p>Not this.</p></div><div class='ad-story'><p>{LONG}</p></div></body>"
    assert extraction.main_text(unmarked, weights) == f"The story starts here. {LONG}".strip()


def test_likelihood_of_a_text_in_pieces_and_in_company(spark, monkeypatch):
    """A text's score must not hang on how it is cut for scoring or on the texts beside it."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefgh", k=n)) for n in (1, 2, 5, 300, 0, 40)]
    table = spark.createDataFrame([*enumerate(texts), (6, texts[3]), (None, texts[2])], "doc_id long, text string").coalesce(1)
    model = pseudo_likelihood.train(table)
    whole = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score(table, model).collect()}
    monkeypatch.setattr(pseudo_likelihood, "PIECE", 7)
    monkeypatch.setattr(pseudo_likelihood, "BATCH", 11)
    for row in table.collect():
        alone = pseudo_likelihood.score(spark.createDataFrame([row], table.schema), model).first()
        assert alone.log_likelihood == pytest.approx(whole[row.doc_id], rel=1e-4)
    assert whole[3] == pytest.approx(whole[6]) and whole[4] == 0
