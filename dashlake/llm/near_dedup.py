"""Near-duplicate detection: a multi-index Hamming join of MinHash signatures.

A document is the set of its five-word shingles.  Its signature holds 32
MinHash symbols of 16 bits, cut into 8 chunks of 4 symbols.  If two signatures
differ in at most 15 symbols, some chunk differs in at most one (pigeonhole),
so both documents share a key made of a chunk without one of its symbols.  All
such keys are joined, and each candidate pair is confirmed on the full sets.

Equal sets are joined into one class first.  A bucket whose members are many
is not expanded into pairs: its members are compared with one hub after
another, and only what is still unconnected after that is compared with each
other.  Those last comparisons cover every remaining pair that shares a key, so
no document is left out for standing in a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashlake.llm.components import component_of
from dashlake.llm.shingles import mix, shingle_set
from dashlake.llm.storage import saved, saved_and_measured, saved_with_count

SYMBOLS = 32
CHUNK = 4
SIMILAR_PERCENT = 75
HUB_ROUNDS = 3
SKETCH_BINS = 256
PARITY_BITS = 1024
TILE = 256
SLICE = 2048
# So many ids and hashes (24 bytes each) fit any executor; more are joined by a shuffle.
BROADCAST_ROWS = 300_000
_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the mixed minimum under each of 32 hash orders, as eight 64-bit integers."""
    least = np.full(SYMBOLS, ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        np.minimum(least, (_FACTORS[:, None] * part[None, :]).min(axis=1), out=least)
    return mix(least).astype(np.uint16).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A byte of the least shingle in each of 256 hash ranges (0: none there), as 32 integers; `shingles` is sorted."""
    bins = np.arange(SKETCH_BINS, dtype=np.uint64)
    at = np.minimum(np.searchsorted(shingles, bins << np.uint64(56)), len(shingles) - 1)
    found = shingles[at] if len(shingles) else bins + np.uint64(1)
    return np.where(found >> np.uint64(56) == bins, found % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles fell on each of 1024 places, as 16 integers.

    Shingles that two sets share cancel out, so the places in which the sets
    differ are never more than the shingles that only one of them has.
    """
    places = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_ids, signatures, sketches, parities = [], [], [], [], []
        for text in batch.column("text").to_pylist():
            s = shingle_set(text)
            sizes.append(len(s))
            # Two independent sums identify the set whatever its order.
            set_ids.append(np.array([mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes())
            signatures.append(signature(s))
            sketches.append(sketch(s))
            parities.append(parity(s))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_shingles": pa.array(sizes, pa.int64()),
            "set_id": pa.array(set_ids, pa.binary()), "signature": pa.array(signatures, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.list_(pa.int64())),
            "parity": pa.array(parities, pa.list_(pa.int64()))})


def _confirm(pairs: pa.Table, texts: pa.Table) -> pa.Table:
    """Of a tile's pairs, those whose full shingle sets are similar enough; each text is read once."""
    sets = {node: shingle_set(text) for node, text in zip(texts.column("node").to_pylist(), texts.column("text").to_pylist())}
    linked = []
    for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
        x, y = sets.get(a), sets.get(b)
        if x is None or y is None or 100 * min(len(x), len(y)) < SIMILAR_PERCENT * max(len(x), len(y)):
            linked.append(False)
            continue
        both = len(np.intersect1d(x, y, assume_unique=True))
        linked.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
    return pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _few_apart(differing, size_a, size_b):
    """Whether sets that differ in at least so many shingles can be similar; no similar pair fails this.

    With s as the least similarity, the sets have at most (1 - s) / (1 + s) of
    size_a + size_b shingles apart.  Works on columns and on numpy arrays.
    """
    return (100 + SIMILAR_PERCENT) * differing <= (100 - SIMILAR_PERCENT) * (size_a + size_b)


def _most_differing(either, size_a, size_b, sqrt, least, greatest):
    """In how many of `either` filled ranges the sketches of similar sets can differ, up to four deviations.

    Sets with a similarity of 0.75 or more have at most (size_a + size_b) / 1.75
    shingles between them and differ in a quarter of these.  A range shows one
    of them, so the more of them the ranges show, the less is left to chance.
    Works on columns and on numpy arrays, with the functions of either.
    """
    union = (size_a + size_b) / 1.75
    unseen = greatest(1 - either / union, 0.0 * union)
    return least(0.25 * union, 0.25 * either + 4 * sqrt(0.1875 * either * unseen) + 1)


def _could_be_similar(a: str, b: str) -> Column:
    """False when the sizes, parities or sketches of the classes aliased `a` and `b` rule out a similarity of 0.75."""
    def filled(x: Column) -> Column:
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    add = lambda total, x: total + x
    either = F.aggregate(F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: filled(x.bitwiseOR(y))), F.lit(0), add)
    differing = F.aggregate(F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: filled(x.bitwiseXOR(y))), F.lit(0), add)
    odd = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), add)
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(x, y) >= SIMILAR_PERCENT * F.greatest(x, y)) & _few_apart(odd, x, y) & (
        differing <= _most_differing(either, x, y, F.sqrt, F.least, F.greatest))


def _keys(classes: DataFrame) -> DataFrame:
    """A row for each class, chunk and left-out symbol: `node`, `which` (the two numbers in one), `key`."""
    symbol = lambda i: F.shiftrightunsigned(F.col("signature")[i // 4], 16 * (i % 4)).bitwiseAND(F.lit(0xFFFF))
    keys = [F.xxhash64(F.lit(c * CHUNK + out), *[symbol(c * CHUNK + i) for i in range(CHUNK) if i != out])
            for c in range(SYMBOLS // CHUNK) for out in range(CHUNK)]
    return classes.select("node", F.posexplode(F.array(*keys)).alias("which", "key"))


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Node and text of the documents that stand for the wanted classes."""
    t, w = docs.alias("t"), wanted.alias("w")
    return t.join(w, F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_hash") == F.col("w.text_hash"))).select("w.node", "t.text")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group documents linked by a shingle similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links), kept (the document is that one) and text_hash for each row.  A
    text without words, or null, has no shingles and stands alone.  Rows that
    repeat a doc_id or text are all returned; a null doc_id never names a
    component with other ids in it.  Other columns are ignored.
    """
    source = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"),
                         F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("text_hash"))
    sketches = saved(source.mapInArrow(
        _sketch, "doc_id long, text_hash long, n_shingles long, set_id binary, signature array<long>, sketch array<long>, parity array<long>"))
    classes, at_once = saved_with_count(sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "n_shingles", "signature", "sketch", "parity")).alias("first")).select(
        F.monotonically_increasing_id().alias("node"), "set_id", "first.doc_id", "first.text_hash", "first.n_shingles", "first.signature", "first.sketch", "first.parity"))

    entries = _keys(classes)
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = saved(entries.join(shared, "key", "left_semi"))
    part = classes.select("node", F.col("node").alias("component"))
    for round_no in range(HUB_ROUNDS + 1):
        # Of each bucket that still spans several components: its size and one member as the hub.
        placed = members.join(part, "node")
        order = F.xxhash64(F.lit(round_no), "node") if round_no else F.col("node")
        open_buckets, spread = saved_and_measured(placed.groupBy("key").agg(
            F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"),
            F.min(F.struct(order.alias("order"), "node", "component")).alias("hub"))
            .where("least <> most" if round_no == 0 else "least <> most and n > 2").select("key", "n", "hub.node", "hub.component"),
            F.sum("n").alias("members"), F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"))
        if not spread["members"]:
            break
        members = saved(members.join(open_buckets.select("key"), "key", "left_semi"))
        placed = members.join(part, "node")
        last = round_no == HUB_ROUNDS or round_no and spread["pairs"] <= 8 * at_once
        if last:
            pairs = _near_pairs(placed, open_buckets.select("key", "n"), spread["members"], classes)
        else:
            hubs = open_buckets.select("key", F.col("node").alias("a"), F.col("component").alias("component_a"))
            pairs = placed.join(hubs, "key").where("component <> component_a").select(
                F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
        # New links join whole components, so only these are linked, not their members again.
        of_a, of_b = (part.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}")) for end in "ab")
        linked = _links(pairs, classes, source).join(of_a, "a").join(of_b, "b").select(
            F.col("component_a").alias("a"), F.col("component_b").alias("b"))
        reached = component_of(linked).withColumnRenamed("node", "reached").withColumnRenamed("component", "to")
        part = saved(part.join(reached, F.col("component") == F.col("reached"), "left").select(
            "node", F.coalesce("to", "component").alias("component")))
        if last:
            break

    grouped = classes.select("node", "set_id", "doc_id").join(part, "node")
    named = saved(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    of_set = saved(grouped.join(named, "component").select("set_id", "component_id"))
    return sketches.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_hash")


def _near_pairs(placed: DataFrame, sizes: DataFrame, members: int, classes: DataFrame) -> DataFrame:
    """All pairs that share a key, lie in different components and are near by size and sketch.

    Large buckets are cut into slices, and each two slices meet in a task.
    """
    cut = placed.join(sizes, "key").join(classes.select("node", "n_shingles", "signature", "sketch", "parity"), "node").withColumn(
        "slices", F.ceil(F.col("n") / SLICE)).withColumn("slice", F.pmod(F.xxhash64(F.lit(7), "node"), "slices"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).select(
        F.xxhash64("key", F.least("slice", "other"), F.greatest("slice", "other")).alias("bucket"), "which", "slice", "node", "component",
        "n_shingles", "signature", "sketch", "parity")
    tasks = max(1, members // SLICE)
    return met.groupBy(F.pmod("bucket", F.lit(tasks)).alias("batch")).applyInArrow(_compare, "a long, b long")


def _matrix(column: pa.ChunkedArray, rows: int, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1).view(kind)


def _compare(table: pa.Table) -> pa.Table:
    """Compare the members of each bucket in the table, block by block, and return the near pairs.

    A pair that shares several keys is returned for the first of them only.
    """
    table = table.sort_by([("bucket", "ascending"), ("slice", "ascending")])
    bucket, which, slice_, node, component, size = (
        table.column(c).to_numpy() for c in ("bucket", "which", "slice", "node", "component", "n_shingles"))
    signatures, sketches = _matrix(table.column("signature"), len(node), np.uint16), _matrix(table.column("sketch"), len(node), np.uint8)
    parities = _matrix(table.column("parity"), len(node), np.uint64)
    # One bit of each range and whether it is filled: a fast first comparison.
    packed = [np.packbits(x, axis=1).view(np.uint64) for x in (sketches & 1, sketches > 0)]
    found = [np.empty((0, 2), np.int64)]
    bounds = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1 if len(bucket) else 0, append=bucket[-1] + 1 if len(bucket) else 0))
    for start, end in zip(bounds, bounds[1:]):
        if (component[start:end] == component[start]).all():
            continue
        split = start + int(np.searchsorted(slice_[start:end], slice_[start], side="right"))
        right = slice(start, end) if split == end else slice(split, end)
        for top in range(start, split, 256):
            left = slice(top, min(top + 256, split))
            differing, either = (np.bitwise_count(f(x[left, None], x[None, right])).sum(2, dtype=np.int32) for f, x in zip((np.bitwise_xor, np.bitwise_or), packed))
            near = (differing <= 0.125 * either + 4 * np.sqrt(0.11 * either)) & (component[left, None] != component[None, right])
            if split == end:
                near &= node[left, None] < node[None, right]
            i, j = np.nonzero(near)
            for k in range(0, len(i), 1 << 15):
                x, y = i[k : k + (1 << 15)] + left.start, j[k : k + (1 << 15)] + right.start
                few = _few_apart(np.bitwise_count(parities[x] ^ parities[y]).sum(1, dtype=np.int64), size[x], size[y])
                x, y = x[few], y[few]
                same = signatures[x] == signatures[y]
                chunks = same.reshape(len(x), SYMBOLS // CHUNK, CHUNK)
                first = (chunks.sum(2) >= CHUNK - 1).argmax(1)
                key = first * CHUNK + chunks[np.arange(len(x)), first].argmin(1)
                filled = ((sketches[x] | sketches[y]) > 0).sum(1)
                keep = (key == which[x]) & (
                    100 * np.minimum(size[x], size[y]) >= SIMILAR_PERCENT * np.maximum(size[x], size[y])) & (
                    (sketches[x] != sketches[y]).sum(1) <= _most_differing(filled, size[x], size[y], np.sqrt, np.minimum, np.maximum))
                found.append(np.stack([np.minimum(node[x], node[y])[keep], np.maximum(node[x], node[y])[keep]], 1))
    pairs = np.concatenate(found)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _links(pairs: DataFrame, classes: DataFrame, source: DataFrame) -> DataFrame:
    """The candidate pairs whose full shingle sets are similar enough.

    Pairs are dealt into tiles, by the smaller node's group and a slice of the
    partners, and a tile gets each of its texts once: in a group of many similar
    texts, texts travel far less often than they are compared.
    """
    a, b = (classes.select("node", "n_shingles", "sketch", "parity").alias(end) for end in ("a_", "b_"))
    near, found = saved_with_count(pairs.join(a, F.col("a") == F.col("a_.node")).join(b, F.col("b") == F.col("b_.node")).where(
        _could_be_similar("a_", "b_")).select("a", "b"))
    partners = near.groupBy("b").agg(F.min("a").alias("lead"), F.count("*").alias("n"))
    slices = partners.groupBy("lead").agg(F.ceil(F.greatest(F.count("*"), F.max("n")) / TILE).alias("slices"))
    many = max(1, found // TILE)
    part = lambda c: F.pmod(F.xxhash64(c), "slices")
    tiled = saved(near.join(partners.select("b", "lead"), "b").join(slices, "lead").select("a", "b", F.xxhash64(
        F.pmod(F.xxhash64("lead"), F.lit(many)), part("a"), part("b")).alias("tile")))
    ends = tiled.select(F.col("tile").alias("in_tile"), F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = classes.join(ends.select("node").distinct(), "node").select("node", "doc_id", "text_hash")
    if 2 * found <= BROADCAST_ROWS or wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = _texts_of(source, wanted).dropDuplicates(["node"]).join(ends, "node").select("in_tile", "node", "text")
    return saved(tiled.groupBy("tile").cogroup(texts.groupBy("in_tile")).applyInArrow(_confirm, "a long, b long"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` that stay, with all their columns: the smallest doc_id of each group."""
    kept = near_duplicates(docs, text_col, id_col).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs[id_col].eqNullSafe(kept["_id"]) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == kept["_hash"])
    return docs.join(kept, same, "left_semi")
