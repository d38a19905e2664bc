"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's words, in a seeded order, form a stream of equal blocks.  The
mix's blocks go to the sources, and within a source to its shards, by highest
quotients; every shard then takes its integer quota of blocks, spread evenly
from a seeded start.  A quota above the number of blocks takes each block once
and some twice.  Which words of a document are taken follows from its place in
the stream by arithmetic, so blocks are never listed and no shard is gathered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashlake.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = Fraction(3, 2)
MOST_REPEATS = 2
MOST_SOURCES = 100_000
SHARD_WORDS = 1 << 20
MOST_SHARDS = 1024
MOST_BLOCK_WORDS = 1024


def sainte_lague(votes: Sequence[float], seats: int, most: Sequence[int] | None = None) -> list[int]:
    """Give out `seats` one by one to the highest quotient votes / (2 x seats held + 1).

    `most` limits the seats of each; ties go to the earlier one.  Starts from
    each one's whole share and then adds or moves seats until no quotient is
    out of order, which is the same result as counting from zero.
    """
    most = most or [seats] * len(votes)
    total = sum(votes)
    held = [min(m, int(Fraction(v) * seats / Fraction(total))) if total else 0 for v, m in zip(votes, most)]
    add = [(-Fraction(v) / (2 * h + 1), i) for i, (v, h, m) in enumerate(zip(votes, held, most)) if h < m and v]
    heapq.heapify(add)
    left = seats - sum(held)
    while left > 0 and add:
        _, i = heapq.heappop(add)
        held[i] += 1
        left -= 1
        if held[i] < most[i]:
            heapq.heappush(add, (-Fraction(votes[i]) / (2 * held[i] + 1), i))
    take = [(Fraction(v) / (2 * h - 1), -i) for i, (v, h) in enumerate(zip(votes, held)) if h]
    heapq.heapify(take)
    while add and take and -add[0][0] > take[0][0]:
        (_, i), (_, j) = heapq.heappop(add), heapq.heappop(take)
        held[i], held[-j] = held[i] + 1, held[-j] - 1
        for k in (i, -j):
            if held[k] < most[k]:
                heapq.heappush(add, (-Fraction(votes[k]) / (2 * held[k] + 1), k))
            if held[k]:
                heapq.heappush(take, (Fraction(votes[k]) / (2 * held[k] - 1), -k))
        # Entries made stale by the move are dropped.
        while add and add[0][0] != -Fraction(votes[add[0][1]]) / (2 * held[add[0][1]] + 1):
            heapq.heappop(add)
        while take and (not held[-take[0][1]] or take[0][0] != Fraction(votes[-take[0][1]]) / (2 * held[-take[0][1]] - 1)):
            heapq.heappop(take)
    return held


def target_sizes(sizes: Sequence[int], weights: Sequence[int], total: Fraction, most_repeats: int = MOST_REPEATS) -> list[Fraction]:
    """Share `total` by weight; what a source can't take (over `most_repeats` of its size) is shared among the others."""
    targets = [Fraction(0)] * len(sizes)
    open_, left = set(range(len(sizes))), Fraction(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = Fraction(most_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _selected_before(x: Column) -> Column:
    """Words of extra blocks before stream position x of a shard."""
    b = F.floor(x / F.col("block"))
    count = lambda k: F.floor((k * F.col("extra") + F.col("phase")) / F.col("blocks"))
    return count(b) * F.col("block") + (count(b + 1) - count(b)) * (x - b * F.col("block"))


def plan_mix(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """How much of each document the mix takes.

    Returns a row per document: doc_id, text_hash, size (words), source_size,
    target (its source's share of the mix), taken (words taken, repeats
    counted), and the place in its shard that tells which words those are.
    Sources by code point, null last, weigh 5, 2, 1 in turn.  A null text has
    size 0.  Raises ValueError beyond 100,000 sources: their totals are handled
    where the job is started.
    """
    spark = docs.sparkSession
    text = docs[text_col]
    sized = saved(docs.select(docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"),
                              F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
                              F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = [(r[0], r[1]) for r in sized.groupBy("source").agg(F.sum("size")).limit(MOST_SOURCES + 1).collect()]
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    totals.sort(key=lambda t: (t[0] is None, (t[0] or "").encode("utf-8", "surrogatepass")))
    sizes = [n for _, n in totals]
    targets = target_sizes(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], SHARE * sum(sizes))
    block = max(1, min(MOST_BLOCK_WORDS, min((n for n in sizes if n), default=1) // 200))

    sources = spark.createDataFrame(
        [(s, i, n, float(t), max(1, min(MOST_SHARDS, n // SHARD_WORDS))) for i, ((s, n), t) in enumerate(zip(totals, targets))],
        "source string, source_no int, source_size long, target double, shards int")
    placed = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "text_hash", "size", "source_no", "source_size", "target",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.col("shards")).cast("int").alias("shard"))

    shards = sorted(tuple(r) for r in placed.groupBy("source_no", "shard").agg(F.sum("size")).where("sum(size) > 0").collect())
    blocks = [-(-n // block) for _, _, n in shards]
    most: list[int] = [0] * len(sizes)
    for (source, _, _), n in zip(shards, blocks):
        most[source] += MOST_REPEATS * n
    of_source = sainte_lague(targets, min(sum(most), round(sum(targets) / block)), most)
    plan = []
    for source, quota in enumerate(of_source):
        own = [(s, n, b) for (k, s, n), b in zip(shards, blocks) if k == source]
        for (shard, _, n), taken in zip(own, sainte_lague([x[1] for x in own], quota, [MOST_REPEATS * x[2] for x in own])):
            plan.append((source, shard, n, block, taken // n, taken % n, hash((seed, source, shard)) % n))
    quotas = spark.createDataFrame(plan, "source_no int, shard int, blocks long, block long, whole long, extra long, phase long")

    from pyspark.sql import Window

    order = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "text_hash")
    stream = placed.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    part = _selected_before(F.col("start") + F.col("size")) - _selected_before(F.col("start"))
    return stream.join(F.broadcast(quotas), ["source_no", "shard"], "left").select(
        "doc_id", "text_hash", "size", "source_size", "target",
        F.coalesce(F.col("whole") * F.col("size") + part, F.lit(0)).cast("long").alias("taken"),
        "start", "blocks", "block", "whole", "extra", "phase")


def _taken_part(text: str, start: int, size: int, blocks: int, block: int, extra: int, phase: int) -> str:
    """The words of a document that lie in its shard's extra blocks; neighbouring blocks stay one passage."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    runs: list[list[int]] = []
    for b in range(start // block, (start + size - 1) // block + 1):
        if ((b + 1) * extra + phase) // blocks > (b * extra + phase) // blocks:
            first, end = max(b * block - start, 0), min((b + 1) * block - start, size)
            if runs and runs[-1][1] == first:
                runs[-1][1] = end
            else:
                runs.append([first, end])
    return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in runs)


def mix_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """The mixed rows, with the columns of `docs`.

    A document comes once for each time it is taken whole, and once more with
    the words taken beyond that; one that isn't taken doesn't come.  Where
    `docs` has n_chars, it is counted anew.  Documents without words aren't taken.
    """
    place = ["start", "size", "blocks", "block", "extra", "phase"]
    plan = plan_mix(docs, text_col, id_col, source_col, seed).where("taken > 0").dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("whole").alias("_whole"),
        (F.col("taken") > F.col("whole") * F.col("size")).alias("_part"), *[F.col(c).alias(f"_{c}") for c in place])
    same = docs[id_col].eqNullSafe(plan["_id"]) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == plan["_hash"])
    names = docs.columns
    # The plan's columns stand behind those of `docs` and are read by position, whatever the others are called.
    joined = docs.join(plan, same).select(*[docs[c] for c in names], *[plan[c] for c in ("_whole", "_part", *(f"_{c}" for c in place))])
    text_at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for i, (text, whole, part, *at) in enumerate(zip(batch.column(text_at).to_pylist(), *(c.to_pylist() for c in batch.columns[len(names) :]))):
                pieces = [text] * whole + ([_taken_part(text, *at)] if part else [])
                rows += [i] * len(pieces)
                texts += pieces
            taken = batch.take(pa.array(rows, pa.int64()))
            columns = [taken.column(i) for i in range(len(names))]
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    mixed = joined.mapInArrow(run, docs.schema)
    if "n_chars" in names:
        mixed = mixed.withColumn("n_chars", F.char_length(text_col).cast(docs.schema["n_chars"].dataType))
    return mixed
