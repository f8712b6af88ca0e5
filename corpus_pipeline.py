"""Turns raw documents into encoded training text, one stage after another.

Every stage takes the documents that the stage before kept, and its result is written to the
shared folder before the next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridwell.llm.common import small_batches, temporary_tables
from gridwell.llm.line_dedup import drop_repeated_lines
from gridwell.llm.mixing import take_mix
from gridwell.llm.pieces import PieceModel, encode_pieces
from gridwell.llm.simhash import keep_one_of_each_group
from gridwell.llm.weak_quality import keep_good
from gridwell.sources import sinks
from gridwell.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts runs of lines that an earlier document already holds."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents until each source meets its share of the mix."""
    return take_mix(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts as piece ids."""
    model = PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(docs, model, keep_text=False)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near duplicates", near_duplicates),
    ("mix", mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder.

    Of the tables written on the way, only the result stays in the shared folder.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        with temporary_tables(spark), small_batches(spark):
            docs, written = sinks.stage(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
        if folder:
            sinks.remove_own_folder(spark, folder)
        folder = written
    return docs
