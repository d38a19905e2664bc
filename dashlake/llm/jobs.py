"""The training-text operators applied to the tables of a data folder.

Each job takes the session and the folder, reads the whole table it works on,
and returns a row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashlake.llm import (
    bpe, exact_dedup, extraction, fingerprints, infill, language, mixing, near_dedup, phrases, pseudo_likelihood, quality, repeats, toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and its edited text, and how alike they are."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document and whether it stays."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents")).drop("text_hash")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document: its number of tokens and checksums of ids and decoded text."""
    tokens = bpe.encode(_table(spark, data_dir, "documents"), tokenizer_file())
    return bpe.decode(tokens, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that repeat an earlier document."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by a language model trained on all of them."""
    docs = _table(spark, data_dir, "documents")
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train(docs, _table(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.plan_mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, data_dir, "pages")
    return extraction.extract_text(pages, extraction.learn_weights(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts each document belongs to and the document that stays of it."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from a network trained on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return language.identify(docs, language.train(docs))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of each document: its form, cuts, and checksums of the output and of the text rebuilt from it."""
    examples = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(infill.restored(), 256).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that stand together far more often than chance would have it, for each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
