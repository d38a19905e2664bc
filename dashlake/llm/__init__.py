"""Operators for preparing language-model training text with Spark.

Each module holds one operator that works on any DataFrame with the columns it
names: fingerprints, duplicate removal, tokenising, scoring, mixing and
extraction.  `dashlake.llm.jobs` applies them to the tables of a data folder.
"""
