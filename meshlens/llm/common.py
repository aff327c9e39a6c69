"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meshlens.session import checkpoint_root
from meshlens.sources.tables import read_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back.  This cuts the lineage: an executor lost later costs no more than
    reading the files again."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/meshlens/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents", columns or ("doc_id", "text"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, drawn from its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_bytes(text: Column) -> Column:
    """UTF-8 size of a text; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
