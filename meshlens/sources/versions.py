"""Tables kept in versions under one folder.

A version is written once and never changed.  A log beside the versions says
which one a name stands for; naming a version is a single small append, so
readers see either the old or the new one, and a failed write leaves no trace in
the log.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from meshlens.sources.tables import table_location

LOG_SCHEMA = "name string, version string, columns string, named_at long"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Write a new version under ``name`` and return it."""
        version = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/versions/{version}")
        self._log(name, version, df.schema.json())
        return version

    def give_name(self, version: str, name: str) -> None:
        """Let ``name`` stand for a version that is already there."""
        known = self._entries().filter(F.col("version") == version).first()
        if known is None:
            raise ValueError(f"no version {version} in {self.path}")
        self._log(name, version, known["columns"])

    def version(self, name: str) -> str | None:
        """The version that ``name`` stands for."""
        entry = self._newest(name)
        return entry and entry.version

    def read(self, name: str) -> DataFrame | None:
        entry = self._newest(name)
        if entry is None:
            return None
        schema = StructType.fromJson(json.loads(entry["columns"]))
        return self.spark.read.schema(schema).parquet(f"{self.path}/versions/{entry.version}")

    def _newest(self, name: str):
        return self._entries().filter(F.col("name") == name).orderBy(F.desc("named_at"), "version").first()

    def _entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _log(self, name: str, version: str, columns: str) -> None:
        row = self.spark.createDataFrame([(name, version, columns, time.time_ns())], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")


def files_digest(spark: SparkSession, root: str, name: str) -> str:
    """A digest of a table's files (place, size, time of change), without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_location(root, name))
    row = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")), F.count("*")).first()
    return f"{row[0]}-{row[1]}"
