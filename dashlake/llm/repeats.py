"""Removing passages that repeat across documents, with sharded suffix arrays.

Equal 50-byte strings are brought together by content: each string is filed
under its anchor, the 20 bytes in it with the least hash.  Only anchors found in
several documents go on.  Of each, the distinct surroundings are gathered into
shards, and a suffix array of the shard puts equal strings side by side: suffixes
are classified, the leftmost-smaller ones sorted, and the rest induced from them
bucket by bucket.  Common prefixes are then compared in text order.  A string is
removed where it also starts in a document with a smaller id.

An anchor with more surroundings than a shard should hold is cut into slices.
Each slice lists its distinct strings, and gets back those that another slice
has from a smaller id, so no task grows with how often a passage is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dashlake.llm import shingles
from dashlake.llm.storage import saved, saved_with_count

LENGTH = 50
ANCHOR = 20
SHARD_ROWS = 20_000
# Fewer, since a slice can get back each of the up to 31 strings in each of its parts.
SLICE_ROWS = 2_000
_PIECE = 1 << 18
_POSITION = np.uint64(2 * _PIECE - 1)
_ROWS_AT_ONCE = 1 << 18


def anchors(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, first and last start of each run of strings with the same anchor, for a text piece by piece."""
    reach = LENGTH - ANCHOR + 1
    up, down = shingles.powers_up_to(_PIECE + LENGTH)
    for start in range(0, len(data) - LENGTH + 1, _PIECE):
        codes = np.frombuffer(data[start : start + _PIECE + LENGTH - 1], np.uint8).astype(np.uint64)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
        hashes = shingles.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(codes) - ANCHOR + 1])
        # The low bits give way to the position, so that a minimum tells where it stands.
        least, width = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < reach:
            further = min(width, reach - width)
            least = np.minimum(least[:-further], least[further:])
            width += further
        at = (least & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        yield hashes[at[first]].view(np.int64), first + start, np.append(first[1:], len(at)) - 1 + start


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of `text` (bytes; 0 ends each part), in the order of their first 56 bytes or more."""
    n = len(text)
    step = np.diff(text.astype(np.int16), append=-1)
    # A suffix is smaller than its successor if the next differing byte is larger.
    following = np.where(step != 0, np.arange(n), n - 1)
    following = np.minimum.accumulate(following[::-1])[::-1]
    smaller = step[following] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    padded = np.concatenate([text, np.zeros(64, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    keys = [np.ascontiguousarray(words[leftmost + 8 * k]).view(">u8")[:, 0].astype(np.uint64) for k in range(7)]
    leftmost = leftmost[np.lexsort(keys[::-1])]

    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads, tails = ends - counts, ends.copy()
    order = np.full(n, -1, np.int64)

    def deal(items: np.ndarray, places: np.ndarray, direction: int) -> None:
        """Put items, in order, to the next free places of their first bytes."""
        by = text[items]
        sorting = np.argsort(by, kind="stable")
        got = np.bincount(by, minlength=256)
        rank = np.arange(len(items)) - np.repeat(np.cumsum(got) - got, got)
        place = places[by[sorting]]
        order[place + rank if direction > 0 else place - 1 - rank] = items[sorting]
        places += direction * got

    marks = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, 256)))
    # The last suffix has no successor, so it starts the larger ones.
    deal(np.array([n - 1]), heads, 1)
    for c in np.flatnonzero(counts):
        done = ends[c] - counts[c]
        while done < heads[c]:
            part = order[done : heads[c]]
            done = heads[c]
            part = part[part > 0] - 1
            deal(part[~smaller[part]], heads, 1)
        if len(marks[c]):
            before = marks[c] - 1
            deal(before[~smaller[before]], heads, 1)
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c]
        while done > tails[c]:
            part = order[tails[c] : done][::-1]
            done = tails[c]
            part = part[part > 0] - 1
            deal(part[smaller[part]], tails, -1)
        part = order[ends[c] - counts[c] : heads[c]][::-1]
        part = part[part > 0] - 1
        deal(part[smaller[part]], tails, -1)
    return order


@dataclass
class _Strings:
    """All 50-byte strings of some parts (bytes moved up by one, 0 ends each part), equal ones side by side in `order`."""

    text: np.ndarray
    starts: np.ndarray
    part_of: np.ndarray
    whole: np.ndarray
    order: np.ndarray
    group: np.ndarray

    def least(self, owner: np.ndarray) -> np.ndarray:
        """The least owner of each group of equal strings."""
        return np.minimum.reduceat(owner[self.part_of[self.order]], self.group) if len(self.order) else np.zeros(0, np.int64)


def _sorted_strings(parts: list[bytes]) -> _Strings:
    text = np.frombuffer(b"\0".join(p.translate(_SHIFTED) for p in parts) + b"\0", np.uint8)
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    part_of = np.repeat(np.arange(len(parts)), sizes + 1)
    whole = np.arange(len(text)) + LENGTH <= (starts + sizes)[part_of]
    order = suffix_array(text)
    order = order[whole[order]]
    # Common prefixes in text order: whether each string equals the one before it in the array.
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    words = np.lib.stride_tricks.sliding_window_view(text, 2).copy().view(np.uint16)[:, 0] if len(text) > 1 else text
    for k in range(0, LENGTH, 2):
        at = at[words[at + k] == words[before[at] + k]]
    same = np.zeros(len(text), bool)
    same[at] = True
    return _Strings(text, starts, part_of, whole, order, np.flatnonzero(~same[order]))


def least_owners(parts: list[bytes], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each 50-byte string of each part, the least owner of any part that holds the string.

    Neighbouring strings with the same least owner form a run: returns each
    run's part, first start, end of the starts, and least owner.
    """
    strings = _sorted_strings(parts)
    text, starts, part_of, whole, order = strings.text, strings.starts, strings.part_of, strings.whole, strings.order
    least = np.zeros(len(text), np.int64)
    least[order] = np.repeat(strings.least(owner), np.diff(strings.group, append=len(order)))
    # The last 49 starts of a part hold no whole string, so no run crosses into the next part.
    cut = np.flatnonzero(np.diff(least, prepend=0) | np.diff(whole.astype(np.int8), prepend=0))
    ends = np.append(cut[1:], len(text))
    cut, ends = cut[whole[cut]], ends[whole[cut]]
    part = part_of[cut]
    return part, cut - starts[part], ends - starts[part], least[cut]


# No UTF-8 text has the byte 255, so every byte can move up by one and leave 0 free.
_SHIFTED = bytes([*range(1, 256), 255])


_RUN = "anchor long, part_hash long, start long, end long, least long"


def _owners(table: pa.Table) -> pa.Table:
    """The runs of a shard's parts that some holder of the part has to remove."""
    part, start, end, least = least_owners(table.column("part").to_pylist(), table.column("owner").to_numpy())
    late = least < table.column("last_owner").to_numpy()[part]
    keys = table.select(["anchor", "part_hash"]).take(pa.array(part[late]))
    return pa.table({"anchor": keys.column(0), "part_hash": keys.column(1), "start": start[late], "end": end[late], "least": least[late]})


def _distinct_strings(table: pa.Table) -> pa.Table:
    """The distinct 50-byte strings of a slice, each with its least owner in the slice."""
    strings = _sorted_strings(table.column("part").to_pylist())
    at = strings.order[strings.group]
    data = (strings.text[at[:, None] + np.arange(LENGTH)] - 1).tobytes()
    return pa.table({
        "anchor": pa.repeat(table.column("anchor")[0], len(at)), "slice": pa.repeat(table.column("slice")[0], len(at)),
        "string": pa.array([data[i : i + LENGTH] for i in range(0, len(data), LENGTH)], pa.binary()), "least": strings.least(table.column("owner").to_numpy())})


def _owners_in_slices(parts: DataFrame) -> DataFrame:
    """Like `_owners`, for anchors whose parts are cut into slices (column `slice`)."""
    strings = parts.groupBy("anchor", "slice").applyInArrow(_distinct_strings, "anchor long, slice long, string binary, least long")
    # A string comes once from each slice at most, so no window is larger than the number of an anchor's slices.
    elsewhere = strings.withColumn("owner", F.min("least").over(Window.partitionBy("string"))).where("owner < least")
    # As parts of their own, these strings bring the smaller id; nothing is removed from them.
    known = elsewhere.select("anchor", F.lit(0).cast("long").alias("part_hash"), F.col("string").alias("part"), "owner", F.col("owner").alias("last_owner"), "slice")
    return parts.select(known.columns).unionByName(known).groupBy("anchor", "slice").applyInArrow(_owners, _RUN)


def _runs(removed: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


def remove_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Remove every byte in a 50-byte string that also starts in a document with a smaller doc_id.

    Strings are judged on the input texts as UTF-8 bytes, and overlaps count.
    Returns doc_id, n_bytes, n_removed, spans (array of removed [start, end)
    runs) and kept (the remaining bytes) for each row.  A null text counts as
    empty; a null doc_id is larger than all others; rows sharing a doc_id don't
    remove each other's text.
    """
    last_id = (1 << 63) - 1
    # Two independent hashes stand for a text. Only its first owner's copy is compared with other texts.
    key = ["text_a", "text_b"]
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[id_col].cast("long"), F.lit(last_id)).alias("owner"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text")).withColumns(
        {name: F.xxhash64(F.lit(seed), "text") for seed, name in enumerate(key)})

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*key, "anchor", "first", "last"]
        for batch in batches:
            rows, held = [], 0
            for a, b, text in zip(*(c.to_pylist() for c in batch.columns)):
                for anchor, first, last in anchors(text.encode("utf-8", "surrogatepass")):
                    rows.append((np.full(len(anchor), a), np.full(len(anchor), b), anchor, first.astype(np.int32), last.astype(np.int32)))
                    held += len(anchor)
                    if held > _ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)

    listed = texts.select(*key, "text").mapInArrow(list_anchors, "text_a long, text_b long, anchor long, first int, last int")
    shared = saved(listed.groupBy("anchor").agg(F.min("text_a").alias("a"), F.max("text_a").alias("b")).where("a < b").select("anchor"))
    of_text = saved(listed.join(shared, "anchor", "left_semi").groupBy(*key).agg(
        F.collect_set(F.struct("anchor", "first", "last")).alias("at")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.select([*key, "owner"]), batch.column("at")
            offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
            anchor, first, last = lists.flatten().flatten()
            ends, done, parts = last.to_numpy() + LENGTH, 0, []
            for i, text in enumerate(batch.column("text").to_pylist(), 1):
                data, rows = text.encode("utf-8", "surrogatepass"), slice(offsets[i - 1], offsets[i])
                parts += [data[start:end] for start, end in zip(first.to_numpy()[rows].tolist(), ends[rows].tolist())]
                if len(parts) >= _ROWS_AT_ONCE or i == len(batch):
                    of = ids.take(pa.array(np.repeat(np.arange(done, i), np.diff(offsets[done : i + 1]))))
                    yield pa.RecordBatch.from_arrays([*of.columns, *(c.slice(offsets[done], len(parts)) for c in (anchor, first)), pa.array(parts, pa.binary())],
                                                     [*key, "owner", "anchor", "first", "part"])
                    done, parts = i, []

    different = texts.groupBy(*key).agg(F.min("owner").alias("owner"), F.first("text").alias("text"))
    parts = saved(different.join(of_text, key).select(*key, "owner", "text", "at").mapInArrow(
        cut, "text_a long, text_b long, owner long, anchor long, first int, part binary").withColumn("part_hash", F.xxhash64(F.lit(2), "part")))
    distinct, rows = saved_with_count(parts.groupBy("anchor", "part_hash", "part").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")))
    shards = max(1, rows // SHARD_ROWS)
    crowded, many = saved_with_count(distinct.groupBy("anchor").agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices"), F.count("*").alias("n")).where(
        F.col("n") > SHARD_ROWS).select("anchor", "slices"))
    single = distinct.join(crowded, "anchor", "left_anti") if many else distinct
    owners = single.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(_owners, _RUN)
    if many:
        owners = owners.unionByName(_owners_in_slices(distinct.join(crowded, "anchor").withColumn("slice", F.pmod("part_hash", "slices"))))
    owners = saved(owners)
    found = parts.select(*key, "owner", "anchor", "part_hash", "first").join(owners, ["anchor", "part_hash"]).where("least < owner")
    starts = found.groupBy(*key).agg(F.collect_list(F.array(F.col("first") + F.col("start"), F.col("first") + F.col("end"))).alias("starts"))
    copied = texts.groupBy(*key).agg(F.min("owner").alias("first_owner"), F.max("owner").alias("last_owner")).where(
        "first_owner < last_owner").drop("last_owner")
    # Saved, so that a text with very many copies can be split in the join.
    marks = saved(starts.join(copied, key, "full"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copy, lists in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                data = text.encode("utf-8", "surrogatepass")
                change = np.zeros(len(data) + 1, np.int32)
                if copy and len(data) >= LENGTH:
                    change[0] = 1
                elif lists.is_valid:
                    at = lists.values.flatten().to_numpy().reshape(-1, 2)
                    np.add.at(change, at[:, 0], 1)
                    np.add.at(change, at[:, 1] + LENGTH - 1, -1)
                removed = np.cumsum(change)[:-1] > 0
                out.append((len(data), int(removed.sum()), _runs(removed).tolist(), np.frombuffer(data, np.uint8)[~removed].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[i] for x in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())))], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return texts.join(marks, key, "left").select(
        "doc_id", "text", F.coalesce(F.col("owner") > F.col("first_owner"), F.lit(False)).alias("copy"), "starts").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")
