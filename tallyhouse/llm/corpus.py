"""Helpers for the corpus tables, stored in one directory as Parquet datasets named ``<table>.parquet``.

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality) and benchmark (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every lower-cased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
