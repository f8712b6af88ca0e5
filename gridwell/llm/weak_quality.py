"""A quality classifier learned without labels, from heuristics that vote on every document.

Expectation-maximisation over the counts of vote patterns estimates how reliable each heuristic
is. The posterior of each pattern then labels a bounded sample, on which a linear scorer over
hashed character n-grams is trained; the scorer judges every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm import linear
from gridwell.llm.common import count_characters, words
from gridwell.llm.quality_rules import once
from gridwell.sources.tables import read_table

ABSTAIN, GOOD, BAD = 0, 1, 2
SAMPLE = 3000
KEPT_FROM = 0.3


def votes(text: Column) -> Column:
    """One vote per heuristic on a text without nulls; a text without words gets abstentions.

    Each kind of junk is seen by at least two heuristics, so their agreement can be measured.
    """
    symbols = "#*$%&|<>{}\\^~="

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def judge(w: Column) -> list[Column]:
        bad = [
            count_characters(text, symbols) > 0.2 * F.size(w),
            matches(r" [|*#%&=~_.-]+ ") > 0.15 * F.size(w),
            matches(r"[*%$&#!?]{2,}") > 0.2 * F.size(w),
            matches(r"\p{Lu}{2,}") > 0.4 * F.size(w),
            count_characters(text, "!?") > 0.2 * F.size(w),
            F.size(F.filter(w, lambda word, i: (i > 0) & (word == w[F.greatest(i - 1, F.lit(0))]))) > 0.1 * F.size(w),
            (F.size(w) > 50) & (F.size(F.array_distinct(w)) < 0.1 * F.size(w)),
        ]
        return [F.when(F.size(w) == 0, ABSTAIN).when(b, BAD).otherwise(GOOD) for b in bad]

    return once(words(text), lambda w: F.array(*judge(w)))


def vote_marks(text: Column) -> Column:
    """A mark for each heuristic that votes against a text. The scorer sees them after the text, as
    further n-grams."""
    marks = F.transform(votes(text), lambda vote, i: F.when(vote == BAD, F.concat(F.lit("\x01junk-"), i.cast("string"))))
    return F.concat(F.lit(" "), F.array_join(marks, " "))


def with_votes(text: Column) -> Column:
    """A text followed by its marks."""
    return F.concat(text, vote_marks(text))


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and each labeller's chance of each vote given the class."""

    good: float
    chances: np.ndarray  # class (good, bad) x labeller x vote

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are good."""
        which = np.arange(patterns.shape[1])
        score = [np.log(self.chances[c][which, patterns]).sum(1) for c in (0, 1)]
        margin = score[0] - score[1] + np.log(self.good / (1 - self.good))
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many documents show each.

    It starts from the belief that documents with a bad vote are mostly bad and others mostly good.
    """
    belief = np.where((patterns == BAD).any(1), 0.1, 0.95)
    model = None
    for _ in range(rounds):
        share = float(np.clip((belief * counts).sum() / max(1, counts.sum()), 0.01, 0.99))
        chances = np.ones((2, patterns.shape[1], 3))
        for c, weight in enumerate((belief * counts, (1 - belief) * counts)):
            for vote in (ABSTAIN, GOOD, BAD):
                chances[c, :, vote] += ((patterns == vote) * weight[:, None]).sum(0)
        model = VoteModel(share, chances / chances.sum(2, keepdims=True))
        belief = model.posterior(patterns)
    return model


def train(docs: DataFrame, sample: int = SAMPLE) -> linear.LinearModel:
    """Fit the vote model on the votes of all documents, then the scorer on ``sample`` of them.

    There are at most 3**7 vote patterns, whose counts are gathered on the driver.
    """
    texts = docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text"))
    found = texts.select(votes(F.col("text")).alias("votes")).groupBy("votes").count().collect()
    if not found:
        return linear.fit([], np.empty(0))
    found.sort(key=lambda r: r["votes"])
    patterns = np.array([r["votes"] for r in found])
    model = estimate(patterns, np.array([r["count"] for r in found], float))

    order = F.xxhash64("text")
    chosen = texts.select(order.alias("order")).distinct().orderBy("order").limit(sample)
    chosen = texts.join(F.broadcast(chosen), order == F.col("order")).dropDuplicates(["order"])
    known = F.create_map(*[F.lit(x) for pair in starmap(lambda p, b: ("".join(map(str, p)), float(b)), zip(patterns, model.posterior(patterns), strict=True)) for x in pair])
    labelled = chosen.select(with_votes(F.col("text")).alias("text"), known[F.array_join(votes(F.col("text")), "")].alias("label"))
    features, labels = linear.sample_features(labelled, fold_case=False)
    return linear.fit(features, labels, fold_case=False, least_evidence=6.0)


def score_quality(docs: DataFrame, model: linear.LinearModel) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1, higher is better) and ``kept`` of every document.

    A null text scores like an empty one; repeated rows each get a row; other columns are not
    looked at; an empty table gives an empty result.
    """
    marked = with_votes(F.coalesce(F.col("text"), F.lit("")))
    scored = linear.with_score(docs.select("doc_id", marked.alias("quality")), model)
    return scored.withColumn("kept", F.col("quality") >= KEPT_FROM)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with their own columns."""
    marks = vote_marks(F.coalesce(F.col("text"), F.lit("")))
    return linear.with_score(docs.select("*", marks.alias("marks of votes")), train(docs), least=KEPT_FROM, after="text")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by the weakly supervised classifier."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, train(docs))
