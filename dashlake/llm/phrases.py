"""Phrase collocations: words that stand together far more often than chance would have it.

Phrases are counted exactly with counting quotient filters.  Words that occur
often enough get numbers, and a phrase of two or three numbers is one packed
key.  An invertible permutation spreads the keys evenly.  The first bits of a
permuted key (its quotient) say which shard and which slot of it the key belongs
to, so a filter stores only the remaining bits, sorted within each slot, and a
counter of one byte for most keys.  Nothing is lost: a quotient and a remainder
give back the key.  Each block of text makes its own filters, and those of a
shard are merged.

A phrase can't be more frequent than its words, so rare words are left out of
the keys without changing any result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashlake.llm.shingles import mix
from dashlake.llm.storage import ensure_checkpoint_dir, saved, saved_and_measured
from dashlake.operators.ranking import number_rows

LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP = 2_000
SCALE = 1_000_000
UNKNOWN = "und"
BLOCK_WORDS = 1 << 20
SHARD_KEYS = 1 << 21
_TEXT_PIECE = 1 << 20
# A byte that no UTF-8 text holds marks the end of a piece of text.
_MARK = b"\xff"
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * _MARK)
_ODD = 0x9E3779B97F4A7C15


class WordNumbers(dict):
    """Numbers words in the order they are met; the mark between pieces is 0."""

    def __init__(self) -> None:
        self[_MARK] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of_text(self, data: bytes) -> Iterator[np.ndarray]:
        """The numbers of a whole text's words and marks, in order."""
        data = data.translate(_NORMAL).replace(_MARK, b" " + _MARK + b" ")
        start = 0
        while start < len(data):
            end = data.find(b" ", start + _TEXT_PIECE)
            words = data[start : end if end >= 0 else len(data)].split()
            yield np.fromiter(map(self.__getitem__, words), np.uint32, len(words))
            start = end if end >= 0 else len(data)


def numbered_blocks(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Texts of one language as blocks of word numbers, with the block's own words and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        open_: dict[str, tuple[WordNumbers, list[np.ndarray]]] = {}
        size = 0

        def closed() -> pa.RecordBatch:
            nonlocal block
            rows = []
            for lang, (numbers, parts) in open_.items():
                ids = np.concatenate(parts)
                counts = np.bincount(ids, minlength=len(numbers))[1:]
                block += 1
                rows.append((block, lang, int(counts.sum()), list(numbers)[1:], counts, ids.tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary()))],
                ["block", "lang", "n", "words", "counts", "numbers"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers, parts = open_.setdefault(lang, (WordNumbers(), []))
                for found in numbers.of_text(text.as_buffer().to_pybytes()):
                    parts.append(found)
                    size += len(found)
                parts.append(np.zeros(1, np.uint32))
                if size >= BLOCK_WORDS:
                    yield closed()
                    open_, size = {}, 0
        if open_:
            yield closed()

    texts = docs.select(F.coalesce(docs[lang_col], F.lit(UNKNOWN)).alias("lang"), docs[text_col].alias("text")).where("text is not null")
    return texts.mapInArrow(run, "block long, lang string, n long, words array<binary>, counts array<long>, numbers binary")


class KeyLayout:
    """How the numbers of a phrase are packed, permuted and split into shard, slot and remainder."""

    def __init__(self, words: int, number_bits: int, shard_bits: int) -> None:
        self.words, self.number_bits, self.shard_bits = words, number_bits, shard_bits
        self.key_bits = words * number_bits - shard_bits
        self.mask = np.uint64((1 << self.key_bits) - 1)
        self.half = np.uint64(-(-self.key_bits // 2))
        self.back = np.uint64(pow(_ODD, -1, 1 << 64))

    def _shard_mask(self, key: np.ndarray) -> np.ndarray:
        return mix(key) & np.uint64((1 << self.shard_bits) - 1)

    def permuted(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The shard and the rest of the key of each phrase."""
        low = np.uint64(self.number_bits - self.shard_bits)
        shard, key = numbers[0] >> low, numbers[0] & ((np.uint64(1) << low) - np.uint64(1))
        for n in numbers[1:]:
            key = key << np.uint64(self.number_bits) | n
        key = key * np.uint64(_ODD) & self.mask
        key ^= key >> self.half
        key = key * np.uint64(_ODD) & self.mask
        return shard ^ self._shard_mask(key), key

    def numbers(self, shard: int, key: np.ndarray) -> list[np.ndarray]:
        """The phrases that `permuted` made these keys of."""
        first = np.uint64(shard) ^ self._shard_mask(key)
        key = key * self.back & self.mask
        key ^= key >> self.half
        key = key * self.back & self.mask
        found = []
        for _ in range(self.words - 1):
            found.append(key & np.uint64((1 << self.number_bits) - 1))
            key = key >> np.uint64(self.number_bits)
        return [first << np.uint64(self.number_bits - self.shard_bits) | key, *found[::-1]]


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and how often each occurs."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first)


def to_filter(keys: np.ndarray, counts: np.ndarray, key_bits: int) -> dict[str, int | bytes]:
    """Sorted keys and their counts as a counting quotient filter.

    `runs` says how many keys each slot holds, `remainders` has their other bits
    in as few bytes as they need, `counters` a byte for each; counts from 255 on
    are in `large`.
    """
    slot_bits = min(max(len(keys).bit_length() - 4, 0), key_bits)
    rest = np.uint64(key_bits - slot_bits)
    slots = keys >> rest if slot_bits else np.zeros(len(keys), np.uint64)
    width = -(-int(rest) // 8)
    remainders = keys & np.uint64((1 << int(rest)) - 1)
    return {"slot_bits": slot_bits, "runs": np.bincount(slots.astype(np.int64), minlength=1 << slot_bits).astype(np.uint32).tobytes(),
            "remainders": remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            "counters": np.minimum(counts, 255).astype(np.uint8).tobytes(), "large": counts[counts >= 255].astype(np.int64).tobytes()}


def from_filter(stored: dict[str, int | bytes], key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and their counts that `to_filter` stored."""
    rest = key_bits - stored["slot_bits"]
    runs = np.frombuffer(stored["runs"], np.uint32)
    counts = np.frombuffer(stored["counters"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(stored["large"], np.int64)
    keys = np.zeros((len(counts), 8), np.uint8)
    width = -(-rest // 8)
    keys[:, :width] = np.frombuffer(stored["remainders"], np.uint8).reshape(-1, width)
    keys = keys.view("<u8").ravel()
    if stored["slot_bits"]:
        keys |= np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << np.uint64(rest)
    return keys, counts


_FILTER = "words int, shard long, slot_bits int, runs binary, remainders binary, counters binary, large binary"


def phrase_counts(blocks: DataFrame, vocabulary: DataFrame, number_bits: int, shard_bits: int, least: int) -> DataFrame:
    """The phrases of two and three words that occur `least` times or more: a, b, c (word numbers; c null for two words), count.

    `vocabulary` has lang, word and number of the words to count.
    """
    layouts = {words: KeyLayout(words, number_bits, shard_bits) for words in (2, 3)}
    used = blocks.select("block", "lang", F.posexplode("words").alias("place", "word")).join(vocabulary, ["lang", "word"]).select(
        F.col("block").alias("in_block"), "place", "number")

    def count(texts: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        for numbers in texts.column("numbers"):
            numbers = np.frombuffer(numbers.as_buffer(), np.uint32)
            number_of = np.zeros(int(numbers.max(initial=0)) + 1, np.uint64)
            number_of[found.column("place").to_numpy() + 1] = found.column("number").to_numpy()
            numbers = number_of[numbers]
            whole = numbers > 0
            for words, layout in layouts.items():
                whole = whole[:-1] & (numbers[words - 1 :] > 0)
                at = np.flatnonzero(whole)
                shards, keys = layout.permuted([numbers[at + k] for k in range(words)])
                order = np.argsort(shards.astype(np.uint16 if shard_bits <= 16 else np.uint32), kind="stable")
                keys, ends = keys[order], np.cumsum(np.bincount(shards.astype(np.int64)))
                for shard, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
                    if end > start:
                        rows.append({"words": words, "shard": shard, **to_filter(*counted(keys[start:end]), layout.key_bits)})
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema([("words", pa.int32()), ("shard", pa.int64()), ("slot_bits", pa.int32()),
                        *((name, pa.binary()) for name in ("runs", "remainders", "counters", "large"))])
    filters = blocks.select("block", "numbers").groupBy("block").cogroup(used.groupBy("in_block")).applyInArrow(count, _FILTER)

    def merge(stored: pa.Table) -> pa.Table:
        layout, shard = layouts[stored.column("words")[0].as_py()], stored.column("shard")[0].as_py()
        keys, counts = zip(*(from_filter(row, layout.key_bits) for part in stored.to_batches() for row in part.to_pylist()))
        keys, counts = counted(np.concatenate(keys), np.concatenate(counts))
        frequent = counts >= least
        numbers = [n.astype(np.int64) for n in layout.numbers(shard, keys[frequent])]
        last = pa.array(numbers[2]) if len(numbers) > 2 else pa.nulls(int(frequent.sum()), pa.int64())
        return pa.table({"a": numbers[0], "b": numbers[1], "c": last, "count": counts[frequent]})

    return filters.groupBy("words", "shard").applyInArrow(merge, "a long, b long, c long, count long")


def _score(together: str, left: str, right: str) -> Column:
    """floor(SCALE x together^2 / (left x right)) in whole decimals, which hold products beyond 64 bits."""
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    square = (whole(together) * whole(together)).cast("decimal(38,0)")
    return F.call_function("div", (square * F.lit(SCALE)).cast("decimal(38,0)"), (whole(left) * whole(right)).cast("decimal(38,0)"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at punctuation and line breaks; A-Z count as a-z.  A phrase
    occurs `a` times, at least `least`; `l` and `r` count its two parts where it
    is cut so that the score is lowest, and `n` counts all words of the language.
    Phrases that mostly occur within a longer one are left out.  A null language
    is `und`; null and empty texts have no words.  Repeated rows count each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    blocks, totals = saved_and_measured(numbered_blocks(docs, text_col, lang_col), F.sum("n").alias("n"))
    counts = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")).agg(
        F.sum("w.counts").alias("f")).where(F.col("f") >= least)
    vocabulary, found = saved_and_measured(number_rows(counts, [F.col("lang"), F.col("word")], "number"), F.max("number").alias("last"))
    number_bits = max(int(found["last"] or 0).bit_length(), 1)
    # Shards of a bounded number of keys, and enough of them for the rest of a key to fit 64 bits.
    shard_bits = min(max(int((totals["n"] or 0) // SHARD_KEYS).bit_length(), 3 * number_bits - 64), number_bits)
    phrases = saved(phrase_counts(blocks, vocabulary.select("lang", "word", "number"), number_bits, shard_bits, least))

    word = lambda name: vocabulary.select(F.col("number").alias(name), F.col("word").cast("string").alias(f"{name}_word"), F.col("f").alias(f"{name}_f"))
    pairs = saved(phrases.where("c is null").select("a", "b", F.col("count").alias("ab")).join(
        word("a").join(vocabulary.select(F.col("number").alias("a"), "lang"), "a"), "a").join(word("b"), "b"))
    after = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("ab").alias("bc"), F.col("b_word").alias("c_word"), F.col("b_f").alias("c_f"))
    triples = phrases.where("c is not null").select("a", "b", "c", F.col("count").alias("abc"))
    longer = triples.select("a", "b", "abc").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "abc")).groupBy("a", "b").agg(F.max("abc").alias("abc"))
    of_two = pairs.join(longer, ["a", "b"], "left").where(F.coalesce(100 * F.col("abc") < COVERED_PERCENT * F.col("ab"), F.lit(True))).select(
        "lang", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), F.struct(
            _score("ab", "a_f", "b_f").alias("score"), F.lit(1).alias("cut"), F.col("a_f").alias("l"), F.col("b_f").alias("r")).alias("best"), F.col("ab").alias("count"))
    of_three = triples.join(pairs, ["a", "b"]).join(after, ["b", "c"]).select(
        "lang", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), F.least(
            F.struct(_score("abc", "a_f", "bc").alias("score"), F.lit(1).alias("cut"), F.col("a_f").alias("l"), F.col("bc").alias("r")),
            F.struct(_score("abc", "ab", "c_f").alias("score"), F.lit(2).alias("cut"), F.col("ab").alias("l"), F.col("c_f").alias("r"))).alias("best"), F.col("abc").alias("count"))
    order = [F.desc("best.score"), F.desc("count"), F.col("phrase")]
    # The best of each part first, so that no task sorts all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    first = of_two.unionByName(of_three).withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", F.col("count").alias("a"), "best.l", "best.r", "n", F.col("best.score").alias("score"))
