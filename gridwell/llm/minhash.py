"""Near duplicates by the Jaccard similarity of word shingles.

Every text gets a fast similarity sketch: in each round all of its shingles fall into hashed bins, a
bin keeps the smallest value of the first round that reaches it, and later rounds visit every bin in
turn, so none stays empty however short the text is. Texts that agree on a band of bins are
candidates. Candidates that hang together are gathered once and linked by their full sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.common import staged
from gridwell.llm.components import components
from gridwell.sources.tables import read_table

SHINGLE, PERCENT = 5, 85
#: Two texts with 85% of their shingles in common share no band in 3 of a million cases.
BANDS, ROWS = 40, 8
BINS = BANDS * ROWS
#: Shingles that one task compares at once.
GROUP = 1 << 19
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_random = np.random.default_rng(5)
_ODD = _random.integers(1 << 62, 1 << 63, SHINGLE * 4, dtype=np.uint64) | np.uint64(1)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ROUNDS = _random.integers(0, 1 << 63, 2 * BINS, dtype=np.uint64) | np.uint64(1)
_BAND = _random.integers(1 << 62, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, in order; a text is read piece by piece."""
    found, begin, size = [], 0, _PIECE
    while begin < len(text):
        piece = np.frombuffer(text[begin : begin + size], np.uint8)
        blank = _BLANK[piece]
        if begin + size < len(text):  # the last word may go on in the next piece
            whole = len(piece) - int(blank[::-1].argmax()) if blank.any() else 0
            if not whole:
                size *= 2
                continue
            piece, blank = piece[:whole], blank[:whole]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
        start, stop = edges[::2], edges[1::2]
        power, inverse = _powers(1 << max(12, len(piece).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[piece] * power[: len(piece)])])
        found.append(_mixed((sums[stop] - sums[start]) * inverse[start]))
        begin, size = begin + len(piece), _PIECE
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; with fewer words, the whole sequence is one."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    width = min(shingle, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for i in range(width):
        joined += words[i : i + count] * _ODD[i % len(_ODD)]
    return np.unique(_mixed(joined))


def sketch(members: np.ndarray) -> np.ndarray:
    """The similarity sketch of a set that is not empty: one value for each bin."""
    bins = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < 2 * BINS and (bins == np.iinfo(np.uint64).max).any():
        # As many rounds at once as usually fill every bin; a later round never changes a full bin.
        rounds = np.arange(done, min(2 * BINS, done + -(-7 * BINS // len(members))))
        values = members * _ROUNDS[rounds][:, None]
        places = (((values >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
        places[rounds >= BINS] = rounds[rounds >= BINS, None] - BINS
        # The round stands in the high bits, then a hash that does not depend on the bin.
        values = (values * np.uint64(_BASE) >> np.uint64(10)) | (rounds.astype(np.uint64)[:, None] << np.uint64(54))
        np.minimum.at(bins, places.ravel(), values.ravel())
        done = int(rounds[-1]) + 1
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    return _mixed((bins.reshape(BANDS, ROWS) * _BAND).sum(1, dtype=np.uint64))


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set, the number of one that stands for all sets it hangs together with.

    Sets link if ``percent`` of their union or more lies in both. Full intersections are counted,
    through the list of sets that hold each member.
    """
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(member, kind="stable")]
    ends = np.cumsum(held)
    at = np.concatenate([[0], np.cumsum(sizes)])
    for x in range(1, len(sets)):
        mine = member[at[x] : at[x + 1]]
        mine = mine[held[mine] > 1]
        if 100 * len(mine) < percent * sizes[x]:
            continue
        lists = [holders[ends[m] - held[m] : ends[m]] for m in mine.tolist()]
        both = np.bincount(np.concatenate(lists), minlength=len(sets))[:x]
        for y in np.flatnonzero(100 * both >= percent * (sizes[:x] + sizes[x] - both)).tolist():
            root[find(x)] = find(y)
    return [find(x) for x in range(len(sets))]


def _describe(shingle: int):
    """For each text: the size and hash of its shingle set, and its band keys."""

    def describe(batches):
        for batch in batches:
            counts, values, keys = [], [], []
            for text in batch["text"]:
                members = shingle_set(text.as_py(), shingle)
                counts.append(len(members))
                values.append(_mixed(members * _ODD[0]).sum(dtype=np.uint64))
                keys.append(band_keys(sketch(members)).view(np.int64) if len(members) else np.empty(0, np.int64))
            columns = [pa.array(counts, pa.int64()), pa.array(np.array(values, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], *columns], ["doc_id", "version", "n_shingles", "value", "bands"])

    return describe


def _link_groups(shingle: int, percent: int):
    """For rows sorted by group: links that connect the texts of each group as all their links do."""

    def close(members: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = list(members)
        roots = link_sets(list(members.values()), percent) if len(members) > 1 else []
        links = [(values[x], values[r]) for x, r in enumerate(roots) if x != r]
        return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    def link(batches):
        group, members = None, {}
        for batch in batches:
            for at, value, text in zip(batch["group"].to_pylist(), batch["value"].to_pylist(), batch["text"], strict=True):
                if at != group:
                    yield close(members)
                    group, members = at, {}
                members[value] = shingle_set(text.as_py(), shingle)
        yield close(members)

    return link


def _compared_together(sets: DataFrame, candidates: DataFrame, group: int) -> DataFrame:
    """``value`` and ``group``: texts that may link share a group.

    A group is a component of candidates. Where that holds too many shingles, its bands take its
    place, and a band that still does is split into blocks, every two of which form a group.
    """
    members = sets.join(candidates.withColumnRenamed("node", "value"), "value")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    shards = F.when(F.col("size") <= group, F.array("component")).otherwise(F.col("bands"))
    dealt = members.join(sizes, "component").select("value", "n_shingles", F.explode(shards).alias("shard"))
    large = dealt.groupBy("shard").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > group)
    dealt = dealt.join(large, "shard", "left").withColumn("blocks", F.ceil(2 * F.coalesce("size", F.lit(0)) / group).cast("int"))
    mine = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    pair = lambda other: F.xxhash64("shard", F.least(other, "mine"), F.greatest(other, "mine"))
    several = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)
    groups = F.when(F.col("blocks") > 1, several).otherwise(F.array("shard"))
    return dealt.withColumn("mine", F.when(F.col("blocks") > 1, mine)).select("value", F.explode(groups).alias("group"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, group: int = GROUP) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link if ``percent`` of all distinct shingles of both, or more, are in both; a
    component is named by its smallest ``doc_id``. Documents without words, null texts among them,
    link with nothing and name their own component. Repeated rows each get a row; other columns are
    not looked at; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    described = f"doc_id {kind}, version long, n_shingles long, value long, bands array<long>"
    marked = staged(rows.mapInArrow(_describe(shingle), described), "sketches")
    place = F.struct("doc_id", "version")
    sets = marked.where("n_shingles > 0").groupBy("value").agg(F.min(place).alias("place"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sets = staged(sets, "distinct-sets")

    dealt = sets.select("value", F.explode("bands").alias("band"))
    shared = dealt.groupBy("band").agg(F.min("value").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = staged(components(dealt.join(shared, "band").select(F.col("value").alias("a"), F.col("hub").alias("b"))), "candidates")
    groups = _compared_together(sets, candidates, group)
    wanted = groups.join(sets.select("value", "place"), "value").select("group", "value", "place.*").withColumnsRenamed({"doc_id": "id of", "version": "version of"})
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["id of"]) & (rows["version"] == wanted["version of"]))
    texts = texts.select("group", "value", "text").repartition("group").sortWithinPartitions("group")
    linked = components(texts.mapInArrow(_link_groups(shingle, percent), "a long, b long")).withColumnRenamed("node", "value")

    grouped = sets.select("value", "place.doc_id").join(linked, "value", "left").withColumn("component", F.coalesce("component", "value"))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(first, "component").select("value", "component_id")
    found = marked.where("n_shingles > 0").join(named, "value").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, and which one of each group to keep."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
