"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm import linear
from gridwell.sources.tables import read_table

TOXIC_FROM = 0.7
MAX_PER_CLASS = 2000


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are kept for measuring and never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_per_class: int) -> DataFrame:
    """Texts with their 0/1 label: at most ``max_per_class`` of each class, chosen by a hash of
    the id, so the same tables always give the same sample."""
    marked = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label"))
    chosen = None
    for value in (0.0, 1.0):
        ids = marked.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(max_per_class)
        chosen = ids if chosen is None else chosen.unionByName(ids)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return texts.join(F.broadcast(chosen), "id").select("text", "label")


def train(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> linear.LinearModel:
    """Fit the classifier on a bounded sample of the labelled documents (``doc_id``, ``toxic``)."""
    sample = labelled_sample(docs, labels, "toxic", max_per_class)
    return linear.fit(*linear.sample_features(sample, fold_case=True))


def score_toxicity(docs: DataFrame, model: linear.LinearModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7) of every document.

    Whole texts are read; a null text scores like an empty one. Repeated rows each get a row, and
    other columns of ``docs`` are not looked at. An empty table gives an empty result.
    """
    scored = linear.with_score(docs.select("doc_id", F.col("text").alias("score")), model)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model trained on the labelled documents not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
