"""Auditing a delivered release against its own manifest.

Everything is counted anew from what is stored: the files' digests, the tables' rows and, where
the dump lines are at hand, the extraction record.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.plans.release import MANIFEST, file_digests
from timeloom.sources import dump

AUDIT_SCHEMA = "section string, item string, recorded bigint, found bigint, ok boolean"


def read_manifest(spark: SparkSession, release_dir: str) -> dict:
    return json.loads(spark.read.text(f"{release_dir}/{MANIFEST}").first()[0])


def _rows(spark: SparkSession, section: str, figures: dict[str, tuple[int | None, int | None]]) -> DataFrame:
    rows = [(section, item, recorded, found, recorded == found) for item, (recorded, found) in figures.items()]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def changed_files(spark: SparkSession, release_dir: str) -> DataFrame:
    """(path, fault) of each file that is not as the manifest lists it: `altered` (another
    digest), `missing`, or `unlisted`. The manifest itself is not judged."""
    listed = list(read_manifest(spark, release_dir)["files_sha256"].items())
    stored = file_digests(spark, release_dir, spark.createDataFrame(listed, "path string, sha256 string"))
    fault = F.when(F.col("ok").isNull(), "unlisted").when(F.col("sha256").isNull(), "missing").when(~F.col("ok"), "altered")
    return stored.where(~F.col("path").startswith(f"{MANIFEST}/")).select("path", fault.alias("fault")).where("fault IS NOT NULL")


def verify_files(spark: SparkSession, release_dir: str) -> DataFrame:
    """Number of altered, missing and unlisted files; each should be 0."""
    found = {r["fault"]: r["count"] for r in changed_files(spark, release_dir).groupBy("fault").count().collect()}
    return _rows(spark, "files", {fault: (0, found.get(fault, 0)) for fault in ("altered", "missing", "unlisted")})


def verify_rows(spark: SparkSession, release_dir: str) -> DataFrame:
    """Rows of each published table, as recorded and as read back."""
    recorded = read_manifest(spark, release_dir)["rows"]
    return _rows(spark, "rows", {name: (n, spark.read.parquet(f"{release_dir}/tables/{name}").count()) for name, n in recorded.items()})


def verify_extraction(spark: SparkSession, release_dir: str, lines: DataFrame) -> DataFrame:
    """The manifest's extraction record against a recount of the dump lines. A figure that the
    manifest lacks is NULL and not ok."""
    recorded = read_manifest(spark, release_dir)["inputs"]["extraction"] or {}
    return _rows(spark, "extraction", {item: (recorded.get(item), n) for item, n in dump.line_counts(lines).items()})


def verify_release(spark: SparkSession, release_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """All figures of a release: (section, item, recorded, found, ok)."""
    out = verify_files(spark, release_dir).unionByName(verify_rows(spark, release_dir))
    return out if lines is None else out.unionByName(verify_extraction(spark, release_dir, lines))
