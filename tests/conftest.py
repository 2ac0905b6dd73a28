"""Shared fixtures: one local Spark session and builders for tiny synthetic catalogues."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from timeloom.plans.build import RawInputs, build
from timeloom.schemas import CORRECTIONS, RAW_ARTISTS, RAW_RELEASE_GROUPS
from timeloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("local[4]", shuffle_partitions=4, driver_memory="4g",
                         checkpoint_dir=tempfile.mkdtemp(prefix="timeloom-test-ckpt-"))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def uuid_of(n: int) -> str:
    """A canonical lowercase UUID made from a small integer (test ids)."""
    return f"00000000-0000-4000-8000-{n:012d}"


def artist(mbid, begin=None, end=None, type="Group", genres=(), members=(), name=None, ended=None, country=None):
    """A raw_artists row; genres as (mbid, name, votes), members as (person, begin, end)."""
    return (
        mbid, name or f"band {mbid[-4:]}", type, begin, end, (end is not None) if ended is None else ended, country, None,
        [dict(mbid=g[0], name=g[1], votes=g[2]) for g in genres],
        [dict(mbid=m[0], begin=m[1], end=m[2]) for m in members],
    )


def release(mbid, date, artists, secondary=()):
    return (mbid, f"title {mbid}", date, list(secondary), list(artists))


def make_inputs(spark, artists, releases=(), corrections=()) -> RawInputs:
    return RawInputs(
        spark.createDataFrame(list(artists), RAW_ARTISTS),
        spark.createDataFrame(list(releases), RAW_RELEASE_GROUPS),
        spark.createDataFrame(list(corrections), CORRECTIONS),
    )


def make_build(spark, artists, releases=(), corrections=(), params=None, stage_dir=None):
    from timeloom.params import DEFAULT_PARAMS

    return build(make_inputs(spark, artists, releases, corrections), params or DEFAULT_PARAMS, stage_dir)


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
