"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints are close.

Two fingerprints within ``radius`` bits agree on at least two of ``radius + 2`` blocks of bits, so
each fingerprint is dealt to one shard for every pair of blocks. Every shard gets a BK-tree, which
stays with the task that holds the shard: broadcast trees would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridwell.llm.common import staged
from gridwell.llm.components import components
from gridwell.sources.tables import read_table

SHINGLE, RADIUS, SEED = 4, 4, 42
#: Shards with more fingerprints are dealt out in blocks of this size, every two blocks together.
SHARD = 2000
_PIECE = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit fingerprint; a bit is set if most shingle hashes have it. No words: zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for start in range(0, total, _PIECE):
        part = words[start : min(start + _PIECE, total) + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part])
        starts = np.concatenate([[0], ends[:-1]])[: len(part) - shingle + 1].tolist()
        stops = (ends[shingle - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, stops, strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


@F.pandas_udf(LongType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([simhash(t) for t in texts], np.uint64).view(np.int64))


class BKTree:
    """Fingerprints keyed, under each parent, by their Hamming distance to it."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a fingerprint and return those already present within ``radius`` bits."""
        if self.root is None:
            self.root = [value, {}]
            return []
        near, open_nodes = [], [self.root]
        while open_nodes:
            other, children = open_nodes.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                near.append(other)
            open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        node = self.root
        while (distance := (value ^ node[0]).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = [value, {}]
        return near


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the distinct fingerprints of a shard as all links within ``radius`` do."""
    tree, root = BKTree(), {}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for value in values:
        root[value] = value
        for near in tree.add(value, radius):
            root[find(near)] = find(value)
    return ((x, r) for x in values if (r := find(x)) != x)


def _link_shards(radius: int):
    """For Arrow batches sorted by shard: the links within each shard."""

    def link(batches):
        shard, members = None, []

        def close():
            found = list(shard_links([m & 0xFFFFFFFFFFFFFFFF for m in members], radius)) if len(members) > 1 else []
            columns = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])

        for batch in batches:
            keys, values = batch["shard"].to_numpy(), batch["value"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if start == stop:
                    continue
                if keys[start] != shard:
                    if len(members) > 1:
                        yield close()
                    shard, members = keys[start], []
                members += values[start:stop].tolist()
        if len(members) > 1:
            yield close()

    return link


def block_masks(radius: int) -> list[int]:
    """Masks (as signed longs) of every two blocks out of ``radius + 2`` that split 64 bits."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: DataFrame, radius: int = RADIUS, shard_size: int = SHARD) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct longs of ``value`` just as all pairs within
    ``radius`` bits would."""
    value = F.col("value")
    shards = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(radius))]
    dealt = fingerprints.select("value", F.explode(F.array(*shards)).alias("shard"))
    large = dealt.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > shard_size)
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / shard_size).cast("int")
    mine = F.pmod(F.xxhash64(value, F.lit(1)), F.col("blocks")).cast("int")
    pair = lambda other: F.xxhash64("shard", F.least(other, F.col("mine")), F.greatest(other, F.col("mine")))
    dealt = dealt.join(large, "shard", "left").withColumn("blocks", blocks).withColumn("mine", mine)
    several = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)
    dealt = dealt.select("value", F.explode(F.when(F.col("blocks") > 1, several).otherwise(F.array("shard"))).alias("shard"))
    grouped = dealt.repartition("shard").sortWithinPartitions("shard", "value")
    return grouped.mapInArrow(_link_shards(radius), "a long, b long")


def with_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``fingerprints``, with distinct longs in ``value``, and the ``component`` of each."""
    groups = components(near_links(fingerprints, radius)).withColumnRenamed("node", "value")
    return fingerprints.join(groups, "value", "left").withColumn("component", F.coalesce("component", "value"))


def simhash_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits; a component is named
    by its smallest ``doc_id``. Texts without words, null ones included, have fingerprint zero and
    link like any other. Every row gets a row, also repeated ones; other columns are not looked
    at; an empty table gives an empty result.
    """
    marked = staged(docs.select("doc_id", _fingerprint("text").alias("value")), "simhash")
    distinct = marked.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    grouped = with_components(distinct, radius)
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.select("value", "component").join(first, "component").select("value", "component_id")
    return marked.join(named, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with its own columns.

    It is the row with the smallest ``doc_id``; rows without one come last. Groups are told apart by
    their texts, so different texts stay even if they share an id or have none.
    """
    version = F.xxhash64("text")
    marked = staged(docs.select("doc_id", version.alias("version"), _fingerprint("text").alias("value")), "simhash")
    rows = marked.groupBy("value", "doc_id", "version").agg(F.count("*").alias("rows"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "rows")
    grouped = with_components(rows.groupBy("value").agg(F.min(place).alias("first")), radius)
    first = grouped.groupBy("component").agg(F.min("first").alias("first"))
    first = staged(first.select(*[F.col(f"first.{c}").alias(f"kept {c}") for c in ("doc_id", "version", "rows")]), "kept-rows")
    same = docs["doc_id"].eqNullSafe(first["kept doc_id"]) & (F.xxhash64(docs["text"]) == first["kept version"])
    kept = docs.join(first, same)
    once = kept.where(F.col("kept rows") == 1).select(*docs.columns)
    repeated = kept.where(F.col("kept rows") > 1).dropDuplicates(["kept doc_id", "kept version"])
    return once.unionByName(repeated.select(*docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash_groups(read_table(spark, folder, "documents"))
