"""Fill-in-the-middle examples against a plain version over code points, and back to the text."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from dashlake.llm import infill

from .test_operators import SCHEMA, _rows

UNIT = {True: re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), False: re.compile("(?s).")}


def _plain(doc_id, text, by_words):
    text = text or ""
    units = UNIT[by_words].findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("by_words", [True, False])
def test_examples_match_a_plain_version_and_give_back_the_text(spark, by_words):
    rng = random.Random(2)
    texts = ["a <S> b", "<", "<P", "€", "é ", "𝄞𝄞 x", "\x0b\x0c", "word", " lead", "trail \n", "a b c"]
    texts += ["".join(rng.choices("aé€𝄞 \n\t<P>", k=rng.randrange(40))) for _ in range(300)]
    rows = [*_rows(), *((1000 + i, t, "en", "a", 1, "n", i, 1, "k") for i, t in enumerate(texts))]
    found = infill.fill_in_middle(spark.createDataFrame(rows, SCHEMA), by_words).withColumn("back", infill.restored()).collect()
    order = lambda row: [(v is None, v if v is not None else 0) for v in row]
    expected = [(r[0], *_plain(r[0], r[1], by_words), r[1] or "") for r in rows]
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_examples(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], SCHEMA)).withColumn("back", infill.restored()).count() == 0


def test_places_convert_both_ways():
    text = "a€b𝄞é" * 50 + "plain text"
    data = text.encode()
    index = infill.CodePointIndex(np.frombuffer(data, np.uint8))
    for chars in range(len(text) + 1):
        place = len(text[:chars].encode())
        assert (index.to_bytes(chars), index.to_chars(place)) == (place, chars)
    assert len(index.bytes_at) == 150
