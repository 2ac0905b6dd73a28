"""Judge URLs by a list of host and path rules, and by a model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path. It learns
from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # fits this host and its subdomains
    path: str  # fits paths that start so


def with_parts(df: DataFrame, url: str) -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path`; both are empty for null and for text without ://."""
    body = F.coalesce(F.col(url), F.lit(""))
    return df.withColumns({"host": F.translate(F.regexp_extract(body, PARTS, 1), UPPER, LOWER),
                           "path": F.regexp_extract(body, PARTS, 2)})


def matched_rule(rules: Sequence[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits columns host and path, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def ngram_features(sizes: Sequence[int] = (3, 4), buckets: int = 1 << 14) -> list:
    """Pipeline stages from column `address` to hashed n-gram counts in `features`."""
    stages: list = [RegexTokenizer(inputCol="address", outputCol="chars", pattern=r"(?s).", gaps=False, toLowercase=False)]
    for n in sizes:
        stages += [NGram(n=n, inputCol="chars", outputCol=f"grams{n}"),
                   HashingTF(numFeatures=buckets, binary=True, inputCol=f"grams{n}", outputCol=f"tf{n}")]
    return [*stages, VectorAssembler(inputCols=[f"tf{n}" for n in sizes], outputCol="features")]


def judge_urls(pages: DataFrame, key: str, url: str, labelled: DataFrame, rules: Sequence[Rule] = (),
               default: str = "allow", threshold: float = 0.5) -> DataFrame:
    """Verdict on every URL: that of the longest fitting rule, else the model's.

    labelled: (host, path, verdict), small; verdict is allow or block. With labels of one kind
    only, there is nothing to learn: that kind is the model's verdict, and `default` is with no
    labels at all. Returns key, host, path, rule (null if none fits), verdict, block_score (of
    the model; null where it has none). One row per input row.
    """
    rows = with_parts(pages.select(F.col(key).alias("key"), F.col(url).alias("url")), "url").select(
        "key", "host", "path", F.concat("host", F.lit(" "), "path").alias("address"), matched_rule(rules).alias("found"))
    examples = labelled.select(F.concat("host", F.lit(" "), "path").alias("address"),
                               (F.col("verdict") == "block").cast("double").alias("label"))
    kinds = {r[0] for r in examples.select("label").distinct().collect()}
    if len(kinds) < 2:
        scored = rows.withColumn("block_score", F.lit(None).cast("double"))
        own = F.lit({0.0: "allow", 1.0: "block"}[kinds.pop()] if kinds else default)
    else:
        model = Pipeline(stages=[*ngram_features(), LogisticRegression(maxIter=30, regParam=1e-3)]).fit(examples)
        scored = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
        own = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select("key", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", own).alias("verdict"), "block_score")
