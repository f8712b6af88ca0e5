"""Removal of runs of lines that an earlier document, or an earlier place, already holds.

A repeat reaches as far as the lines around it agree, and counts if it holds enough words. It is
found by winnowing: of every shortest run of lines with enough words, the line with the smallest hash
is the run's fingerprint. A repeat holds such a run, so its fingerprints recur wherever it does.

Recurring fingerprints are extended both ways without pairing their places, which may be very many:
the shortest runs around a fingerprint, from each line on and up to each line, are compared by their
hash. Together those inside a repeat cover all of it, and none reaches beyond it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.common import BLANKS, staged, words
from gridwell.llm.quality_rules import once
from gridwell.sources.tables import read_table

#: A repeat holds at least so many words.
RUN_WORDS = 20
_BASE = 0x9E3779B97F4A7C15


def shortest_runs(sizes: np.ndarray, ends: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the shortest runs of ``least_words`` words from and up to each line.

    ``sizes`` holds the words of each line, one or more, text after text; ``ends`` where the text
    of each line ends.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    lines = np.arange(len(sizes))
    stop = np.searchsorted(before, before[:-1] + least_words)
    start = np.searchsorted(before, before[1:] - least_words, "right") - 1
    from_line = stop <= ends
    up_to_line = (start >= 0) & (ends[start] == ends) & (stop[start] != lines + 1)
    return np.concatenate([lines[from_line], start[up_to_line]]), np.concatenate([stop[from_line], lines[up_to_line] + 1])


def _find_runs(least_words: int):
    def find(batches):
        for batch in batches:
            counts = batch["lines"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = batch["lines"].flatten()
            hashes, sizes = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            text, ends = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts)
            first, stop = shortest_runs(sizes, ends[text], least_words)
            powers = np.cumprod(np.full(len(flat), _BASE, np.uint64))
            inverse = np.cumprod(np.full(len(flat), pow(_BASE, -1, 1 << 64), np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * powers)])
            run = (sums[stop] - sums[first]) * inverse[first]
            start = first - (ends - counts)[text[first]]
            bounds = np.stack([first, stop], 1).ravel()
            least = np.minimum.reduceat(np.append(hashes, np.iinfo(np.int64).max), bounds)[::2] if len(first) else hashes[:0]
            keys = batch.select(["doc_id", "version"]).take(pa.array(text[first]))
            columns = [pa.array(start.astype(np.int32)), pa.array((stop - first).astype(np.int32)), pa.array(run.view(np.int64)), pa.array(least)]
            yield pa.RecordBatch.from_arrays([*keys.columns, *columns], ["doc_id", "version", "start", "lines", "run", "fingerprint"])

    return find


def without_lines(text: Column, cut: Column) -> Column:
    """The lines of ``text`` but for those with words whose sorted numbers are in ``cut``."""

    def keep(lines: Column) -> Column:
        numbered = F.transform(lines, lambda line, i: F.when(F.btrim(line, F.lit(BLANKS)) != "", i))
        places = once(F.filter(numbered, lambda i: i.isNotNull()), lambda p: F.transform(cut, lambda n: p[n]))
        return once(F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines))), lambda p: between(lines, p))

    def between(lines: Column, places: Column) -> Column:
        gaps = F.transform(F.sequence(F.lit(1), F.size(places) - 1), lambda i: F.slice(lines, places[i - 1] + 2, places[i] - places[i - 1] - 1))
        return F.flatten(gaps)

    return once(F.split(text, "\n"), keep)


def remove_repeated_lines(docs: DataFrame, least_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with later occurrences of repeated runs of lines cut from ``text``, and a last
    column ``lines removed``.

    A run is any number of neighbouring lines with words (lines without words between them don't
    count) that hold ``least_words`` words or more together. The first occurrence, by ``doc_id``
    and place in the text, stays. Null texts stay null; rows that repeat a whole row are treated
    alike, so neither loses what the other has; a null ``doc_id`` comes first. Other columns are
    kept as they are.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(F.xxhash64(F.btrim(line, F.lit(BLANKS))).alias("hash"), F.size(words(line)).alias("words")),
    )
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.filter(hashed, lambda line: line["words"] > 0).alias("lines"))
    found = lines.mapInArrow(_find_runs(least_words), f"doc_id {kind}, version long, start int, lines int, run long, fingerprint long")
    found = staged(found, "runs-of-lines")
    place = F.struct("doc_id", "version", "start")
    recurring = found.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    found = found.join(recurring.select("fingerprint"), "fingerprint")
    first = found.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(first, "run").where(place > F.col("first"))
    cuts = later.select(
        F.col("doc_id").alias("cut id"), F.col("version").alias("cut version"),
        F.explode(F.sequence("start", F.col("start") + F.col("lines") - 1)).alias("line"),
    )
    cuts = cuts.groupBy("cut id", "cut version").agg(F.array_sort(F.collect_set("line")).alias("cut lines"))

    same = docs["doc_id"].eqNullSafe(cuts["cut id"]) & (F.xxhash64(docs["text"]) == cuts["cut version"])
    kept = F.array_join(without_lines(docs["text"], F.col("cut lines")), "\n")
    kept = F.when(F.col("cut lines").isNull(), docs["text"]).otherwise(kept)
    columns = [kept.alias("text") if c == "text" else docs[c] for c in docs.columns]
    return docs.join(cuts, same, "left").select(*columns, F.coalesce(F.size("cut lines"), F.lit(0)).alias("lines removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated runs of lines; documents that lose all their words are left out."""
    cut = remove_repeated_lines(docs)
    emptied = (F.col("lines removed") > 0) & (F.btrim("text", F.lit(BLANKS)) == "")
    return cut.where(~emptied).select(*docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated runs of lines, and how many lines it lost."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).withColumnRenamed("lines removed", "n_removed")
