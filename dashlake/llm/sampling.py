"""Choosing bounded training samples and the rows held out from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column | str) -> Column:
    """True for the fourth of documents no model is trained on, by the checksum of the id; a null id is not held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")), F.lit(4)) == 2, F.lit(False))


def training_rows(labelled: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most `rows` labelled rows, always the same ones: those whose ids hash lowest and aren't held out."""
    return labelled.where(~held_out(id_col)).orderBy(F.xxhash64(id_col), id_col).limit(rows)
