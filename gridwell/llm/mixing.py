"""Mix overlapping sources to target weights.

A text may stand in several sources. Documents are counted by the set of sources that share their
text; a minimum-cost flow routes words from those sets to the sources' quotas, where each further
repetition of a text costs more than the last. Seeded documents then fill every route.
"""

from __future__ import annotations

from collections import deque
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.common import WORD, staged
from gridwell.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BUCKETS = 1024


def targets(sizes: list[int], weights: list[float], share: float = SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words wanted from each source: ``share`` of all words, split by weight.

    No target exceeds ``most`` times its source's size; the excess is split again by weight.
    """
    wanted, left, open_sources = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        over = {i for i in open_sources if left * weights[i] / total > most * sizes[i]}
        for i in over or open_sources:
            wanted[i] = float(most * sizes[i]) if over else left * weights[i] / total
        if not over:
            break
        left -= sum(wanted[i] for i in over)
        open_sources -= over
    return wanted


def route(supply: np.ndarray, room: np.ndarray, quotas: np.ndarray) -> np.ndarray:
    """Words from each set of documents (rows) to each source (columns) that meet the quotas.

    ``supply`` holds the words of a set's distinct texts. Each pass over them costs more than the
    one before, so a pass is used up, by rerouting where that helps, before the next is opened.
    ``room`` bounds each route.
    """
    flow, spare, unmet = np.zeros(room.shape), np.zeros(len(supply)), quotas.astype(float).copy()
    for _ in range(ceil((room.sum(1) / np.maximum(supply, 1)).max(initial=0)) + 1):
        if (unmet < 0.5).all():
            break
        spare = spare + supply
        for source in np.argsort(-unmet):
            free = np.minimum(spare, room[:, source] - flow[:, source])
            used = free * min(1.0, unmet[source] / max(free.sum(), 1e-9))
            flow[:, source] += used
            spare -= used
            unmet[source] -= used.sum()
            while unmet[source] >= 0.5 and (path := _path(source, flow, room, spare)):
                amount = min(unmet[source], spare[path[-1][0]], *(room[p, s] - flow[p, s] for p, s, _ in path), *(flow[p, t] for p, _, t in path[:-1]))
                for p, s, t in path:
                    flow[p, s] += amount
                    if t is not None:
                        flow[p, t] -= amount
                spare[path[-1][0]] -= amount
                unmet[source] -= amount
    return flow


def _path(source: int, flow: np.ndarray, room: np.ndarray, spare: np.ndarray):
    """Steps (set, source that gains, source that gives way) from ``source`` to spare words."""
    came, todo = {source: None}, deque([source])
    while todo:
        at = todo.popleft()
        usable = room[:, at] - flow[:, at] > 0.5
        end = np.flatnonzero(usable & (spare > 0.5))
        if len(end):
            path = [(int(end[0]), at, None)]
            while came[at] is not None:
                p, gains = came[at]
                path.insert(0, (p, gains, at))
                at = gains
            return path
        for other in range(flow.shape[1]):
            if other not in came and len(via := np.flatnonzero(usable & (flow[:, other] > 0.5))):
                came[other] = (int(via[np.argmax(flow[via, other])]), at)
                todo.append(other)
    return None


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 7) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted).

    Sources, in order of their names with null last, get ``weights`` in turn. No document gives
    more than twice its words. Per route, documents are taken in the order of a seeded hash, and
    those where the quota ends give a part of their words. A null or empty text has size 0 and
    gives nothing; repeated rows each get a row; other columns are not looked at. The driver sees
    one row per source and per set of sources that share texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("key"), F.octet_length(text).alias("bytes")), "mix")
    spark = docs.sparkSession
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share)
    table = [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(found, wanted, strict=True))]
    sources = spark.createDataFrame(table, "at int, name string, source_size long, target double")
    rows = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")

    shared = rows.where("size > 0").groupBy("key", "bytes").agg(F.array_sort(F.collect_set("at")).alias("set"), F.first("size").alias("once"))
    shared = shared.where(F.size("set") > 1)
    rows = rows.join(shared.select("key", "bytes", "set"), ["key", "bytes"], "left").withColumn("set", F.coalesce("set", F.array("at")))
    bucket = F.pmod(F.xxhash64("doc_id", "key", F.lit(seed)), F.lit(BUCKETS)).cast("int")
    rows = rows.withColumn("bucket", bucket)
    filled = rows.groupBy("set", "at", "bucket").agg(F.sum("size").alias("words")).groupBy("set", "at")
    filled = filled.agg(F.sum("words").alias("words"), F.array_sort(F.collect_list(F.struct("bucket", "words"))).alias("buckets"))
    filled = staged(filled, "routes")

    routes = filled.select("set", "at", "words").collect()
    once = {tuple(r["set"]): r["once"] for r in shared.groupBy("set").agg(F.sum("once").alias("once")).collect()}
    sets = sorted({tuple(r["set"]) for r in routes})
    place = {s: i for i, s in enumerate(sets)}
    room = np.zeros((len(sets), len(sizes)))
    for r in routes:
        room[place[tuple(r["set"])], r["at"]] = MOST_REPEATS * r["words"]
    supply = np.array([once.get(s, room[i].sum() / MOST_REPEATS) for i, s in enumerate(sets)], float)
    flow = route(supply, room, np.array(wanted))
    given = [(list(r["set"]), r["at"], float(flow[place[tuple(r["set"])], r["at"]])) for r in routes]
    given = spark.createDataFrame(given, "set array<int>, at int, flow double")

    # Whole passes over a route's documents, then whole buckets, then a part of the last bucket.
    quotas = filled.join(given, ["set", "at"])
    passes = F.least(F.floor(F.col("flow") / F.greatest("words", F.lit(1))), F.lit(MOST_REPEATS))
    zero = F.struct(F.col("extra").alias("left"), F.lit(-1).alias("last"), F.lit(0.0).alias("part"))
    step = lambda s, b: F.when(s["left"] <= 0, s).otherwise(
        F.struct((s["left"] - b["words"]).alias("left"), b["bucket"].alias("last"), F.least(F.lit(1.0), s["left"] / F.greatest(b["words"], F.lit(1))).alias("part"))
    )
    quotas = quotas.withColumn("passes", passes).withColumn("extra", (F.col("flow") - F.col("passes") * F.col("words")).cast("double"))
    quotas = quotas.select("set", "at", "passes", F.aggregate("buckets", zero, step).alias("end"))
    more = F.when(F.col("bucket") < F.col("end.last"), 1.0).when(F.col("bucket") == F.col("end.last"), F.col("end.part")).otherwise(0.0)
    taken = F.least(F.col("passes") * F.col("size") + F.round(more * F.col("size")), MOST_REPEATS * F.col("size"))
    return rows.join(quotas, ["set", "at"]).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes from, with their own columns; one that gives more than all
    its words comes twice. Rows that share a ``doc_id`` are taken alike."""
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    taken = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("taken id")).agg(F.max(times).alias("times taken"))
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken id"]))
    return rows.withColumn("times taken", F.explode(F.array_repeat(F.lit(1), F.col("times taken")))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))
