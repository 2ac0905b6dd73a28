"""Score texts for toxicity by weak supervision.

Many crude voters look at a text: word lists and word patterns, some written down here, some
found in labelled examples. A generative model estimates how accurate each voter is and how
far voters repeat one another, and turns their votes into a probability for each example. A
linear classifier on words learns these probabilities and scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeloom.llm.common import in_pieces, split_words
from timeloom.operators.joins import bounded_broadcast
from timeloom.session import staged

#: Common insults by language, one voter each.
INSULTS = (
    "idiot idiots idiotic moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown jerk fool imbecile",
    "idiot dummkopf trottel blödmann abschaum versager arschloch depp widerlich erbärmlich wertlos",
    "idiot idiote imbécile crétin connard abruti débile ordure minable raclure salaud",
    "idiota imbécil estúpido estúpida basura escoria inútil patético asqueroso payaso gilipollas",
)
#: Letters hidden behind signs, as in id*ot.
MASKED = re.compile(r"[^\W\d_]+[*@$!]+[^\W\d_]+")
#: Voters that share the words found in labelled examples.
FOUND_VOTERS = 8
VOTERS = len(INSULTS) + 1 + FOUND_VOTERS
EDGES = ".,;:!?\"'`()[]{}<>|&%$#*+=~^_-/\\…«»„“”‚‘’¡¿"


def distinct_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct lower-case words of each text, without signs at their ends."""
    offsets, codes, vocabulary = split_words(texts, lower="utf8")
    bare = np.array([w.strip(EDGES) for w in vocabulary], dtype=object)
    names, same = np.unique(bare, return_inverse=True) if len(bare) else (bare, np.empty(0, np.int64))
    for start, end in zip(offsets[:-1], offsets[1:]):
        found = names[np.unique(same[codes[start:end]])]
        yield found[found != ""] if len(found) else found


def _words(rows: DataFrame) -> DataFrame:
    """(key, text, label) as (label, words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(distinct_words(batch.column(0))), pa.list_(pa.string()))],
                                             names=["label", "words"])

    return rows.select("text", "label").mapInArrow(run, "label int, words array<string>")


def voter_words(examples: DataFrame, most: int = 4000) -> list[list[str]]:
    """Words found in examples with label 1 far more often than elsewhere, dealt to FOUND_VOTERS lists.

    A word counts when at least 4 examples with label 1 hold it and these are 80 percent of all
    that do. The `most` most frequent ones are used.
    """
    words = examples.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
    found = words.where("toxic >= 4 and toxic >= 0.8 * n").orderBy(F.desc("toxic"), "word").limit(most).collect()
    return [[r["word"] for r in found[k::FOUND_VOTERS]] for k in range(FOUND_VOTERS)]


def label_model(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of class 1 for each pattern of votes, by expectation maximisation.

    votes: (patterns, voters) of 0 or 1; counts: rows with each pattern. Each voter has a rate of
    voting in either class. Where the votes of two voters go together within a class, they
    say the same thing twice, so each counts less by the sum of its correlations.
    """
    votes, counts = votes.astype(float), counts.astype(float)
    posterior = np.where(votes.sum(1) > 0, 0.9, 0.5 * prior)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        logit = np.zeros(len(votes))
        spread = np.zeros((votes.shape[1],) * 2)
        for p, sign in ((posterior, 1), (1 - posterior, -1)):
            w = p * counts
            rate = (w @ votes + 0.5) / (w.sum() + 1)
            off = votes - rate
            covariance = (off * w[:, None]).T @ off / max(w.sum(), 1e-9)
            spread += 0.5 * covariance / np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate)))
            logit += sign * (weight * (votes * np.log(rate) + (1 - votes) * np.log(1 - rate))).sum(1)
        np.fill_diagonal(spread, 0)
        weight = 1 / (1 + np.clip(spread, 0, None).sum(1))
        posterior = 1 / (1 + np.exp(-np.clip(logit + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def _train(examples: DataFrame) -> tuple[dict[str, float], float]:
    """Weight of each word and the intercept."""
    lists = [line.split() for line in INSULTS] + voter_words(examples)
    votes = [F.arrays_overlap("words", F.lit(words)) if words else F.lit(False) for words in lists]
    votes.append(F.exists("words", lambda w: w.rlike(MASKED.pattern)))
    voted = staged(examples.select("label", "words", F.array(*[v.cast("int") for v in votes]).alias("votes")), "toxicity-votes")
    patterns = voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).collect()  # 2^VOTERS at most
    counts = np.array([r["n"] for r in patterns])
    prior = min(max(sum(r["toxic"] for r in patterns) / counts.sum(), 0.01), 0.99)
    posterior = label_model(np.array([r["votes"] for r in patterns]), counts, prior)
    spark = examples.sparkSession
    table = spark.createDataFrame([(list(r["votes"]), float(p)) for r, p in zip(patterns, posterior)], "v array<int>, p double")
    soft = voted.join(bounded_broadcast(table), F.col("votes") == F.col("v")).select(
        "words", F.explode(F.array(F.struct(F.lit(1.0).alias("y"), F.col("p").alias("w")),
                                   F.struct(F.lit(0.0).alias("y"), (1 - F.col("p")).alias("w")))).alias("o")).select("words", "o.y", "o.w").where("w > 0.001")
    vectors = CountVectorizer(inputCol="words", outputCol="features", minDF=3, vocabSize=1 << 16, binary=True).fit(examples)
    model = LogisticRegression(labelCol="y", weightCol="w", regParam=1e-4, elasticNetParam=0.5, maxIter=50, standardization=False).fit(
        # Every task sends a table of coefficients in each iteration, so there are only as many as run at once.
        vectors.transform(soft).select("features", "y", "w").coalesce(spark.sparkContext.defaultParallelism))
    coefficients = model.coefficients.toArray()
    return {w: float(c) for w, c in zip(vectors.vocabulary, coefficients) if c}, float(model.intercept)


def score_toxicity(docs: DataFrame, key: str, text: str, labels: DataFrame) -> DataFrame:
    """Probability that each text is toxic: (key, score), one row per input row.

    labels: (key, label 0 or 1) to learn from. All labelled documents train the model, and all
    texts are scored whole. Null and empty texts get the score of a text without any known word.
    If fewer than four examples carry one of the labels, nothing can be learnt and all scores are 0.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labels = labels.select(F.col(labels.columns[0]).alias("l"), F.col(labels.columns[1]).cast("int").alias("label")).where("label in (0, 1)")
    examples = staged(_words(docs.join(bounded_broadcast(labels), F.col("key") == F.col("l"))), "toxicity-examples")
    kinds = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if min(kinds.get(0, 0), kinds.get(1, 0)) < 4:
        return docs.select("key", F.lit(0.0).alias("score"))
    weights, intercept = _train(examples)
    type_of_key = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            offsets, codes, vocabulary = split_words(batch.column(1), lower="utf8")
            # Forms of one word that differ in signs at the ends count once.
            known = [w if (w := v.strip(EDGES)) in weights else None for v in vocabulary]
            number = {w: i for i, w in enumerate(dict.fromkeys(known))}
            place = np.array([number[w] for w in known], np.int64)
            value = np.array([weights.get(w, 0.0) for w in number])
            sums = [value[np.unique(place[codes[s:e]])].sum() if e > s else 0.0 for s, e in zip(offsets[:-1], offsets[1:])]
            score = 1 / (1 + np.exp(-np.clip(np.array(sums) + intercept, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["key", "score"])

    return docs.mapInArrow(run, f"key {type_of_key}, score double")
