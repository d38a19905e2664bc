"""Readers for the raw tables and flat files the jobs start from."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def all_text_schema(columns: Sequence[str]) -> T.StructType:
    """A schema reading every listed column as text, so no value is guessed at."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_flat_file(spark: SparkSession, path: str, columns: Sequence[str], file_name_col: str) -> DataFrame:
    """CSV files with a header, every column read as text and found by its name in the file's own header.

    Files may order their columns differently, lack some (read as NULL) or hold
    any number of others (left out); a file without a header row fails the read
    with its name.  `file_name_col` falls back to the name of the row's file.
    Typing happens afterwards with the strict converters, so a malformed value
    becomes NULL and is counted by the quality checks rather than failing the
    read or being coerced.
    """
    names = F.array(*[F.lit(c) for c in columns])
    is_header = lambda row: F.size(F.array_intersect(row, names)) > len(columns) // 2
    cells = F.split(F.translate("value", '"', ""), ",")
    width = spark.read.text(path).where(is_header(cells)).agg(F.max(F.size(cells))).first()[0] or len(columns)
    places = [f"_c{i}" for i in range(width)]
    rows = (
        spark.read.schema(all_text_schema(places)).option("header", False).option("mode", "PERMISSIVE").csv(path)
        .select(F.array(*places).alias("row"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"))
    )
    headers = rows.filter(is_header("row")).groupBy("path").agg(F.first("row").alias("header"))
    named = F.coalesce("header", F.raise_error(F.concat(F.lit("no header row in "), "path")).cast("array<string>"))
    value = lambda c: F.get("row", (F.array_position("header", F.lit(c)) - 1).cast("int"))
    found = rows.filter(~is_header("row")).join(headers, "path", "left").withColumn("header", named).select(
        *[value(c).alias(c) for c in columns], "file")
    return found.withColumn(file_name_col, F.coalesce(file_name_col, "file")).drop("file")


def stream_glob(path: str) -> str:
    """A glob matching exactly one file or folder, for file-stream sources.

    File streams watch folders or globs; wrapping the last character in a
    character class turns a single file path into a glob of itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A Parquet folder or glob read as a stream of files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
