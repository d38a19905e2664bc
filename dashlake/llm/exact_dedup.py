"""Exact duplicate detection by naming fixed-size blocks.

A text without its white space is cut into blocks of a fixed size.  Every
distinct block gets an integer name (two 64-bit integers), then every distinct
pair of adjacent names gets one, and so on until each document has a single
name.  Names are proposed from the block's content and then proven: all blocks
are sorted by name, and a name under which two different blocks meet rejects
the whole naming, which starts again with the next seed.  So equal names mean
equal texts, with no collision left to chance, while a block's text crosses the
network once and copies are combined before they do.

Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashlake.llm.storage import saved

BLOCK_BYTES = 4096
WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def _name(seed: int, *content: Column) -> Column:
    """The proposed integer name of a content: two integers from differently seeded hashes."""
    return F.struct(F.xxhash64(F.lit(2 * seed), *content).alias("hi"),
                    F.xxhash64(F.lit(2 * seed + 1), *content).alias("lo"))


def _clash(contents: DataFrame) -> bool:
    """True when two different contents carry the same name (columns `name`, `content`)."""
    sorted_by_name = contents.groupBy("name").agg(F.min("content").alias("least"), F.max("content").alias("most"))
    return not sorted_by_name.where("least <> most").isEmpty()


def name_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", seed: int = 0,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with its identity: doc_id, row_id, n_chars, text_sha256, n_blocks, name.

    Two documents have the same (n_blocks, name) exactly when their texts are
    equal without white space.  `row_id` tells apart rows that repeat a doc_id.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("n_chars"),
                        without_white_space(F.col(text_col)).cast("binary").alias("bytes"))
    last_block = F.expr(f"greatest(octet_length(bytes) - 1, 0) div {block_bytes}")
    cut = texts.select("doc_id", "n_chars", F.sha2("bytes", 256).alias("text_sha256"), F.transform(
        F.sequence(F.lit(0).cast("long"), last_block),
        lambda i: F.substring(F.col("bytes"), (i * block_bytes + 1).cast("int"), F.lit(block_bytes))).alias("blocks"))
    while True:
        named = saved(cut.select("doc_id", F.monotonically_increasing_id().alias("row_id"), "n_chars", "text_sha256",
                                 F.size("blocks").alias("n_blocks"),
                                 F.transform("blocks", lambda b: _name(seed, b)).alias("names")))
        blocks = cut.select(F.explode("blocks").alias("content")).select(_name(seed, F.col("content")).alias("name"), "content")
        clash = _clash(blocks)
        longest = named.agg(F.max("n_blocks")).first()[0] or 1
        while longest > 1 and not clash:
            pairs = F.transform(F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)), lambda i: F.struct(
                F.get("names", i).alias("left"), F.get("names", i + 1).alias("right")))
            paired = named.withColumn("pairs", pairs)
            rename = F.transform("pairs", lambda p: _name(
                seed, p["left"]["hi"], p["left"]["lo"], p["right"]["hi"], p["right"]["lo"]))
            # A document with one name is done; only the longer ones are named further.
            named = saved(paired.withColumn("names", F.when(F.size("names") > 1, rename).otherwise(F.col("names"))))
            content = named.where("size(pairs) > 1 or pairs[0].right is not null").select(
                F.explode(F.arrays_zip("names", "pairs")).alias("x")).select(
                F.col("x.names").alias("name"), F.col("x.pairs").alias("content"))
            clash = _clash(content)
            named = named.drop("pairs")
            longest = (longest + 1) // 2
        if not clash:
            return named.select("doc_id", "row_id", "n_chars", "text_sha256", "n_blocks", F.col("names")[0].alias("name"))
        seed += 1


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each document the one that stays of its group of equal texts.

    Texts are equal when they match after deleting ASCII white space; a null
    text counts as empty.  The row with the most characters stays, then the one
    with the smallest doc_id (a null id comes last); of rows that agree in both,
    one stays.  Returns doc_id, keep_id, group_size, kept, text_sha256 and
    n_chars; an empty table gives no rows, and other columns are ignored.
    """
    named = name_documents(docs, text_col, id_col)
    key = ["n_blocks", "name"]
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
    # Saved, so that a group holding a large part of the table can be split in the join.
    groups = saved(named.groupBy(*key).agg(F.count("*").alias("group_size"), best.alias("best")).where("group_size > 1"))
    out = named.join(groups, key, "left")
    alone = F.col("group_size").isNull()
    return out.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("best.row_id") == F.col("row_id"))).alias("kept"), "text_sha256", "n_chars")


def drop_exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` that stay, with all their columns; one row of each group of equal texts."""
    key = ["_id", "_sha", "_n"]
    kept = exact_duplicates(docs, text_col, id_col).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), F.col("n_chars").alias("_n"), (F.col("group_size") > 1).alias("_copied"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs[id_col].alias("_id"),
                        F.sha2(without_white_space(docs[text_col]).cast("binary"), 256).alias("_sha"),
                        F.coalesce(F.char_length(docs[text_col]), F.lit(0)).cast("long").alias("_n"))
    same = [keyed[c].eqNullSafe(kept[c]) for c in key]
    staying = saved(keyed.join(kept, same[0] & same[1] & same[2]).select(*[keyed[c] for c in key], "_copied", "_row"))
    # Rows that repeat both id and text still stand side by side; they are rare and one of them stays.
    repeated = staying.where("_copied").dropDuplicates(key)
    return staying.where("not _copied").unionByName(repeated).select("_row.*")
