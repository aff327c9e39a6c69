"""Lengths of the documents in flat token files that have no index.

A file is one run of token ids with a separator after each document, read in
blocks that know nothing of documents.  Each block is searched for separators
on its own.  A running sum over the blocks' totals then tells where each block
starts, how many documents ended before it and where the last one did, so that
documents that span blocks get their right length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F


def document_lengths(blocks: DataFrame, separator: int, width: int = 4) -> DataFrame:
    """Every document of the token files in ``blocks`` (file, block, tokens), where
    ``tokens`` holds little-endian unsigned integers of ``width`` bytes and
    ``block`` orders the blocks of a file.

    Returns file, document (its number in the file, from 0), first (place of its
    first token), n_tokens (without the separator) and ended (false for tokens
    after the last separator).  Null or empty blocks hold no tokens; two
    separators in a row enclose an empty document.
    """
    @F.pandas_udf("size long, ends array<int>")
    def scan(tokens: pd.Series) -> pd.DataFrame:
        ids = [np.frombuffer(t or b"", f"<u{width}") for t in tokens]
        return pd.DataFrame({"size": [len(x) for x in ids], "ends": [np.flatnonzero(x == separator).astype(np.int32) for x in ids]})

    found = blocks.select("file", "block", scan("tokens").alias("s")).select("file", "block", "s.size", "s.ends")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    found = found.withColumn("final", F.when(F.size("ends") > 0, F.col("start") + F.element_at("ends", -1)))
    found = found.withColumns({"number": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)), "open": F.coalesce(F.max("final").over(before), F.lit(-1)) + 1,
                               "last": F.lead("block").over(order).isNull()})
    # Each document starts after the separator before it, which for the first in a block lies in an earlier one.
    places = F.transform("ends", lambda e: F.col("start") + e)
    firsts = F.concat(F.array("open"), F.transform(places, lambda e: e + 1))
    whole = F.transform(places, lambda e, i: F.struct((F.col("number") + i).alias("document"), firsts[i].alias("first"), (e - firsts[i]).alias("n_tokens"), F.lit(True).alias("ended")))
    tail = F.struct((F.col("number") + F.size("ends")).alias("document"), F.element_at(firsts, -1).alias("first"),
                    (F.col("start") + F.col("size") - F.element_at(firsts, -1)).alias("n_tokens"), F.lit(False).alias("ended"))
    documents = F.when(F.col("last") & (tail["n_tokens"] > 0), F.concat(whole, F.array(tail))).otherwise(whole)
    return found.select("file", F.explode(documents).alias("d")).select("file", "d.*")
