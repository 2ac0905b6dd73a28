"""Tables of one folder that are updated by key and switch to their new content together.

Each table is Parquet cut into buckets by a hash of its key. An update rewrites only the buckets
it touches, into new folders, and is visible once one small file joins the list of versions. A
stopped update leaves the tables as they were. Readers keep the files they began with: nothing
is deleted here, and `unused_folders` names what a clean-up may remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS_SCHEMA = "version long, name string, bucket int, folder string"


class KeyedTables:
    """The tables below `path`. Choose `buckets` (fixed for the folder) so that a bucket suits one task."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self._pending: list[tuple[str, int, str | None]] = []

    def _versions(self) -> DataFrame:
        log = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        if not log.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(log):
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.path}/versions")

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, name: str, schema: T.StructType | str, keys: DataFrame | None = None) -> DataFrame:
        """The committed rows of a table; with `keys` (one column), only the buckets that may hold them."""
        return self._rows(self._versions(), name, schema, keys)

    def pending(self, name: str, schema: T.StructType | str, keys: DataFrame | None = None) -> DataFrame:
        """As `read`, with the updates made here since the last commit."""
        later = [(2**62 + k, *p) for k, p in enumerate(self._pending)]
        return self._rows(self._versions().unionByName(self.spark.createDataFrame(later, VERSIONS_SCHEMA)), name, schema, keys)

    def _rows(self, versions: DataFrame, name: str, schema: T.StructType | str, keys: DataFrame | None) -> DataFrame:
        latest = F.max_by(F.struct("folder"), "version")["folder"]  # a bucket without rows has no folder
        current = versions.where(F.col("name") == name).groupBy("bucket").agg(latest.alias("folder"))
        if keys is not None:
            current = current.join(keys.select(self.bucket_of(keys.columns[0]).alias("bucket")).distinct(), "bucket")
        folders = [r["folder"] for r in current.where("folder IS NOT NULL").collect()]
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.createDataFrame([], schema).where(F.lit(False))  # seen to be empty, so that joins with it are left out

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """The rows shuffled by their bucket, named `_bucket`. Grouping by `_bucket` and the key then takes no further shuffle."""
        return rows.withColumn("_bucket", self.bucket_of(key)).repartition("_bucket")

    def update(self, name: str, schema: T.StructType | str, key: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets that hold `keys` by change(their rows), at the next commit. Rows that come back `dealt` stay so."""
        touched = {r[0] for r in keys.select(self.bucket_of(keys.columns[0])).distinct().collect()}
        if not touched:
            return
        old = self.read(name, schema, keys)
        folder = f"{self.path}/data/{name}-{uuid.uuid4().hex}"
        rows = change(old)
        rows = rows if "_bucket" in rows.columns else self.dealt(rows, key)
        rows.select(*old.columns, "_bucket").write.partitionBy("_bucket").parquet(folder)
        filled = {r[0] for r in self.spark.read.schema("_bucket int").parquet(folder).distinct().collect()}
        self._pending += [(name, b, f"{folder}/_bucket={b}" if b in filled else None) for b in sorted(touched | filled)]

    def commit(self) -> None:
        """Make all updates since the last commit visible at once."""
        if self._pending:
            version = (self._versions().agg(F.max("version")).first()[0] or 0) + 1
            rows = self.spark.createDataFrame([(version, *p) for p in self._pending], VERSIONS_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
            self._pending = []

    def unused_folders(self) -> DataFrame:
        """Bucket folders that a later version has replaced."""
        versions = self._versions()
        latest = versions.groupBy("name", "bucket").agg(F.max("version").alias("version"))
        return versions.join(latest, ["name", "bucket", "version"], "left_anti").where("folder IS NOT NULL").select("folder")
