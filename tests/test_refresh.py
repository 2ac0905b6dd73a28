"""A release kept up to date by batches equals a full build over the records so far."""

import tempfile

import pytest
from timeloom.plans import refresh
from timeloom.plans.build import build
from timeloom.sources import records
from timeloom.sources.keyed import KeyedTables


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_the_state_grows_with_memberships_not_with_pairs_of_bands(spark):
    member = "struct<type:string,begin:string,end:string,artist:struct<id:string>>"
    bands = spark.range(60).selectExpr(
        "printf('00000000-0000-4000-8000-%012d', id) AS id", "concat('band ', id) AS name", "'Group' AS type", "timestamp '2026-01-01' AS last_updated",
        "named_struct('begin', string(1900 + id), 'end', string(null), 'ended', false) AS life_span", "string(null) AS country",
        "named_struct('name', string(null)) AS begin_area", "array(named_struct('id', 'g', 'name', 'rock', 'count', 1)) AS genres",
        f"array(cast(named_struct('t', 'member of band', 'b', null, 'e', null, 'a', named_struct('id', 'drummer')) AS {member})) AS relations")
    releases = spark.sql("SELECT '' AS id, '' AS title, '' AS first_release_date, array('') AS secondary_types, array(named_struct('artist', named_struct('id', ''))) "
                         "AS artist_credit, '' AS primary_type, timestamp '2026-01-01' AS last_updated").limit(0)
    tables = KeyedTables(spark, tempfile.mkdtemp(prefix="state-"), buckets=2)
    refresh.refresh(tables, bands, releases, records.read_corrections(spark, None))
    assert refresh.current_tables(tables)["lineage"].count() == 60 * 59 / 2
    assert max(tables.read(n, s).count() for n, s in refresh.SCHEMAS.items() if n != "cells") == 60
