"""Document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once.  The hash's top bits choose
one of 256 bins and each bin keeps its least hash, of which the low four bits
are stored.  A bin without a shingle borrows from a filled one: each bin tries
the others in an order of its own, the same for all texts, so that similar
texts borrow alike.  The share of equal bins, corrected for the bits that match
by chance, estimates how many shingles two texts have in common.

Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 256
BITS = 4
WORDS_PER_SHINGLE = 5
DIRECT_TRIES = 16
_LOW = (1 << 56) - 1
_LAST = (1 << 63) - 1


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _numbers(values: list[int], kind: str = "int") -> Column:
    return F.expr(f"array({', '.join(str(v) for v in values)})").cast(f"array<{kind}>")


# Bin i tries bin first[i], then first[i] + step[i], and so on round the bins; odd steps reach them all.
_FIRST = [(i * 167 + 91) * (i + 13) // 3 % BINS for i in range(BINS)]
_STEP = [(i * 2654435761 >> 11) % BINS | 1 for i in range(BINS)]


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add `name`, the fingerprint as 16 integers of 16 packed bins each.

    Texts with fewer than five words are one shingle; a null text counts as
    empty and has the fingerprint of an empty word list.
    """
    keep = df.columns
    words = F.array_remove(F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    df = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    at = lambda i: F.get("_words", i)
    shingles = F.when(F.size("_words") < WORDS_PER_SHINGLE, F.array(F.xxhash64("_words"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - WORDS_PER_SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[at(i + k) for k in range(WORDS_PER_SHINGLE)])))
    # A mark opens each bin in the sorted list, so the value after a mark is its bin's least, or the next mark if the bin is empty.
    marks = F.expr(f"array({', '.join(f'{_signed(b << 56)}L' for b in range(BINS) if b != 128)}, {_LAST}L, -{_LAST}L - 1)")
    df = df.select(*keep, F.size("_words").alias("_count"), F.sort_array(F.concat(shingles, marks)).alias("_sorted"))
    after_mark = F.filter("_sorted", lambda x, i: F.get("_sorted", i - 1).bitwiseAND(F.lit(_LOW)) == 0)
    df = df.select(*keep, "_count", F.transform(after_mark, lambda x: F.when(
        (x.bitwiseAND(F.lit(_LOW)) != 0) & (x != _LAST), x.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int"))).alias("_bins"))
    filled = F.filter(F.transform("_bins", lambda v, j: j * 16 + v), lambda x: x.isNotNull())

    first, step, back = _numbers(_FIRST), _numbers(_STEP), _numbers([pow(s, -1, BINS) for s in _STEP])
    wrap = lambda x: x.bitwiseAND(F.lit(BINS - 1))
    tries = lambda i: [F.get("_bins", wrap(F.get(first, i) + F.get(step, i) * t)) for t in range(DIRECT_TRIES)]
    # When few bins are filled, the one that comes first in bin i's order is found from their side.
    search = lambda i, known: F.array_min(F.transform(known, lambda x: wrap(
        (F.shiftright(x, 4) - F.get(first, i)) * F.get(back, i)) * 16 + x.bitwiseAND(F.lit(15)))).bitwiseAND(F.lit(15))
    # The list of filled bins is made once for short texts; long ones hardly ever need it.
    dense = F.transform(F.array(F.when(F.col("_count") < BINS, filled)), lambda known: F.transform(
        "_bins", lambda v, i: F.coalesce(v, *tries(i), search(i, known), search(i, filled)).cast("long")))
    df = df.select(*keep, F.get(dense, F.lit(0)).alias("_dense"))

    def packed(k: Column) -> Column:
        out = F.get("_dense", k * 16)
        for i in range(1, 16):
            out = out.bitwiseOR(F.shiftleft(F.get("_dense", k * 16 + i), BITS * i))
        return out

    return df.select(*keep, F.transform(F.sequence(F.lit(0), F.lit(BINS // 16 - 1)), packed).alias(name))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles of two fingerprints, 0 to 1."""
    differing = F.lit(0)
    for i in range(BINS // 16):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differing += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), 1 - differing / F.lit(BINS * (1 - chance)))


def as_text(fingerprint: str) -> Column:
    """The fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, id_col: str, tie: str, columns: list[str]) -> DataFrame:
    """Add next_<column>: the value in the row with the next smaller id; after the smallest comes the largest.

    Ids are cut into ranges that end at ids of the table, and the row at an end
    also goes to the range above, so each range finds its rows' successors
    alone.  Rows that share an id follow each other by `tie`; null ids come last.
    """
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx(id_col, [(k + 1) / ranges for k in range(ranges)], 100 * ranges)).first()[0] or []
    ends = sorted(set(ends))
    largest = ends[-1] if ends else None
    # Two steps of comparisons find the range: first the group of ends, then the end in it.
    width = max(1, round(len(ends) ** 0.5))
    groups = [ends[i : i + width] for i in range(0, len(ends), width)]
    listed = lambda xs: "array(" + ", ".join(f"{x}L" for x in xs) + ")"
    id_ = F.col(id_col)
    below = lambda xs: F.size(F.filter(xs, lambda e: e < id_))
    if ends:
        group = F.coalesce(below(F.expr(listed(g[-1] for g in groups))), F.lit(0))
        inner = F.coalesce(below(F.get(F.expr(f"array({', '.join(map(listed, groups))})"), group)), F.lit(0))
        range_ = F.when(id_.isNull(), 0).otherwise(group * width + F.greatest(inner, F.lit(0)))
    else:
        range_ = F.lit(0)
    placed = docs.withColumn("_range", range_)
    at_end = F.coalesce(F.get(F.expr(listed(ends)), F.col("_range")), F.lit(0)) == id_ if ends else F.lit(False)
    nothing = F.lit(None).cast("struct<at:int,extra:boolean>")
    place = lambda at, extra: F.struct(at.cast("int").alias("at"), F.lit(extra).alias("extra"))
    spread = placed.withColumn("_place", F.explode(F.array_compact(F.array(
        place(F.col("_range"), False), F.when(at_end, place(F.col("_range") + 1, True)).otherwise(nothing),
        F.when(id_.eqNullSafe(F.lit(largest)), place(F.lit(0), True)).otherwise(nothing)))))
    order = Window.partitionBy("_place.at").orderBy("_place.extra", id_.desc_nulls_last(), tie)
    return spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not _place.extra").drop("_place", "_range")


def fingerprint_edits(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Fingerprint every whole text and an edited version of it, and compare them.

    The edit replaces the last third of a text's characters by the start of the
    next document's text (next smaller doc_id; the largest follows the
    smallest).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the edited
    text and to the next document.  A null text counts as empty; repeated rows
    are each returned and follow each other.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    marked = with_fingerprint(texts, "text", "print").withColumn("text_hash", F.xxhash64("text"))
    third = F.expr("n_chars div 3").cast("int")
    paired = with_next(marked, "doc_id", "text_hash", ["text", "print"]).select(
        "doc_id", F.char_length("text").alias("n_chars"), "text", "next_text", "print", "next_print")
    edited = paired.select("doc_id", "n_chars", "print", "next_print", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars") - third), F.substring("next_text", F.lit(1), third)).alias("edited"))
    both = with_fingerprint(edited.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_print")
    return both.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", as_text("print").alias("fingerprint"),
                       as_text("edited_print").alias("edited_fingerprint"), likeness("print", "edited_print").alias("near_edited"),
                       likeness("print", "next_print").alias("near_next"))
