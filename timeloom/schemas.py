"""Explicit schemas of every input and staged table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()

# Parsed artist records as the record tables carry them (dump keys with '-' spelled '_').
ARTIST_RECORD = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("sort_name", S),
    T.StructField("type", S),
    T.StructField("country", S),
    T.StructField("life_span", T.StructType([
        T.StructField("begin", S), T.StructField("end", S), T.StructField("ended", B)])),
    T.StructField("begin_area", T.StructType([T.StructField("id", S), T.StructField("name", S)])),
    T.StructField("genres", T.ArrayType(T.StructType([
        T.StructField("id", S), T.StructField("name", S), T.StructField("count", I)]))),
    T.StructField("relations", T.ArrayType(T.StructType([
        T.StructField("type", S), T.StructField("direction", S), T.StructField("begin", S),
        T.StructField("end", S), T.StructField("ended", B),
        T.StructField("artist", T.StructType([T.StructField("id", S), T.StructField("name", S)]))]))),
    T.StructField("last_updated", T.TimestampType()),
])

RELEASE_GROUP_RECORD = T.StructType([
    T.StructField("id", S),
    T.StructField("title", S),
    T.StructField("primary_type", S),
    T.StructField("first_release_date", S),
    T.StructField("secondary_types", T.ArrayType(S)),
    T.StructField("artist_credit", T.ArrayType(T.StructType([
        T.StructField("name", S), T.StructField("joinphrase", S),
        T.StructField("artist", T.StructType([T.StructField("id", S), T.StructField("name", S)]))]))),
    T.StructField("last_updated", T.TimestampType()),
])

GENRE = T.StructType([T.StructField("mbid", S), T.StructField("name", S), T.StructField("votes", I)])
MEMBER = T.StructType([T.StructField("mbid", S), T.StructField("begin", S), T.StructField("end", S)])

# The projected artist table every build step reads.
RAW_ARTISTS = T.StructType([
    T.StructField("mbid", S), T.StructField("name", S), T.StructField("type", S),
    T.StructField("begin", S), T.StructField("end", S), T.StructField("ended", B),
    T.StructField("country", S), T.StructField("begin_area", S),
    T.StructField("genres", T.ArrayType(GENRE)),
    T.StructField("members", T.ArrayType(MEMBER)),
])

RAW_RELEASE_GROUPS = T.StructType([
    T.StructField("mbid", S), T.StructField("title", S), T.StructField("date", S),
    T.StructField("secondary", T.ArrayType(S)), T.StructField("artists", T.ArrayType(S)),
])

CORRECTIONS = T.StructType([
    T.StructField("mbid", S), T.StructField("field", S), T.StructField("value", S),
    T.StructField("justification", S), T.StructField("source", S),
])

DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("archive", S),
    T.StructField("member", S), T.StructField("line", S),
])

# Dump record lines, keys as the dump spells them. Only fields the projections read.
DUMP_ARTIST = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("type", S),
    T.StructField("country", S),
    T.StructField("life-span", T.StructType([
        T.StructField("begin", S), T.StructField("end", S), T.StructField("ended", B)])),
    T.StructField("begin-area", T.StructType([T.StructField("name", S)])),
    T.StructField("genres", T.ArrayType(T.StructType([
        T.StructField("id", S), T.StructField("name", S), T.StructField("count", I)]))),
    T.StructField("relations", T.ArrayType(T.StructType([
        T.StructField("type", S), T.StructField("begin", S), T.StructField("end", S),
        T.StructField("artist", T.StructType([T.StructField("id", S)]))]))),
])

DUMP_RELEASE_GROUP = T.StructType([
    T.StructField("id", S), T.StructField("title", S), T.StructField("primary-type", S),
    T.StructField("first-release-date", S),
    T.StructField("secondary-types", T.ArrayType(S)),
    T.StructField("artist-credit", T.ArrayType(T.StructType([
        T.StructField("artist", T.StructType([T.StructField("id", S)]))]))),
])

EXTRACTION_COUNTS = T.StructType([
    T.StructField("artists_kept", T.LongType()), T.StructField("artists_dropped", T.LongType()),
    T.StructField("release_groups_kept", T.LongType()),
    T.StructField("release_groups_dropped", T.LongType()),
])
