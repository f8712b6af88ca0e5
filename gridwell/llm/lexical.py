"""Ranked search for the words of a query, through bit-sliced Bloom signatures.

Each document's terms are marked in a Bloom signature, once more for each doubling of their number.
Signatures are stored by bit: one bitmap tells which of a block's documents have that bit. The
bitmaps of a term show all documents that hold it, and perhaps a few others, so weighted sums over
them bound every score from above. The likeliest documents are scored first; then every other one
whose bound reaches the lowest of their scores is scored too, from its whole text.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.llm.common import staged
from gridwell.sources.tables import read_table

TOP = 10
#: Bits of a signature for each mark, bits set by a mark, and doublings of a term's number marked.
BITS, HASHES, LEVELS = 10, 4, 6
#: Size in bits of a block of signatures, and queries answered in one pass over the documents.
BLOCK_BITS, QUERIES = 1 << 23, 1000
_PIECE = 1 << 20
_SPLIT = [c for c in range(128) if not chr(c).isalnum()]
_FOLD = bytes(0x20 if c in _SPLIT else c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = np.random.default_rng(13).integers(1 << 62, 1 << 63, (LEVELS, HASHES), dtype=np.uint64) | np.uint64(1)


def count_terms(text: str | None) -> Counter:
    """How often each term stands in a text: runs of ASCII letters, digits and all characters
    beyond ASCII, with A-Z lower-cased. Long texts are read piece by piece."""
    data, found, begin = (text or "").encode().translate(_FOLD), Counter(), 0
    while begin < len(data):
        end = data.find(b" ", begin + _PIECE)
        end = len(data) if end < 0 else end
        found.update(data[begin:end].split())
        begin = end
    return found


def term_hashes(terms) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t) for t in terms], np.uint64)


def marks(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits, in a signature of ``width`` bits, of terms that occur ``2**level`` times."""
    return ((hashes[:, None] * _ODD[level]) >> np.uint64(65 - width.bit_length())).astype(np.int64)


def signature(found: Counter) -> np.ndarray:
    """The marked bits of a text, as bytes; their number is a power of two that suits its terms."""
    hashes, counts = term_hashes(found), np.fromiter(found.values(), np.int64, len(found))
    reached = [hashes[counts >= 1 << level] for level in range(LEVELS)]
    width = max(512, 1 << (BITS * sum(map(len, reached)) - 1).bit_length())
    bits = np.zeros(width, bool)
    for level, terms in enumerate(reached):
        bits[marks(terms, level, width)] = True
    return np.packbits(bits)


def _block(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    """Documents with signatures of one width, stored bit by bit."""
    ids, versions, sizes, signatures = zip(*rows, strict=True)
    slices = np.packbits(np.unpackbits(np.array(signatures), axis=1).T.copy(), axis=1)
    lists = [pa.array([ids], pa.list_(kind)), pa.array([versions], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays([*lists, pa.array([slices.tobytes()], pa.binary())], ["ids", "versions", "sizes", "slices"])


def _index(batches):
    held: dict[int, list[tuple]] = {}
    kind = pa.int64()
    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for doc_id, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"], strict=True):
            if not (found := count_terms(text.as_py())):
                continue
            bits = signature(found)
            rows = held.setdefault(len(bits), [])
            rows.append((doc_id, version, found.total(), bits))
            if len(rows) * len(bits) * 8 >= BLOCK_BITS:
                yield _block(held.pop(len(bits)), kind)
    for rows in held.values():
        yield _block(rows, kind)


@dataclass
class Query:
    """Terms of one query with the weight of each, repeats included."""

    key: int
    terms: list[bytes]
    weights: np.ndarray
    hashes: np.ndarray
    least: int = 1


@dataclass
class Corpus:
    """Documents with terms, and the number of all their terms."""

    documents: int
    terms: int

    def length(self, size):
        """A document's length against the mean, as the score uses it."""
        return 25 + 75 * size * self.documents // self.terms


def gain(count, length):
    """What a term adds for its number in a document of that length, before weighting."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


def bounds(query: Query, slices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each document of a block, a number that its score does not exceed."""
    width, total = len(slices), np.zeros(len(lengths), np.int64)
    for start in range(0, len(query.terms), 1024):
        hashes, weights = query.hashes[start : start + 1024], query.weights[start : start + 1024].astype(float)
        held, before = None, np.zeros(len(lengths), np.int64)
        for level in range(LEVELS):
            marked = np.bitwise_and.reduce(slices[marks(hashes, level, width)], axis=1)
            held = marked if held is None else held & marked
            if not held.any():
                break
            sums = weights @ np.unpackbits(held, axis=1, count=len(lengths))
            # Below the next mark a term occurs less than twice as often; beyond the last, any number.
            most = gain((2 << level) - 1, lengths) if level < LEVELS - 1 else np.full(len(lengths), 1_000_000)
            total += sums.astype(np.int64) * (most - before)
            before = most
    return total


def _likely(index: DataFrame, corpus: Corpus, queries: list[Query], kind: str, most: int | None) -> DataFrame:
    """``query``, ``bound`` and document for the ``most`` likeliest documents of each block, or for
    all whose bound reaches the query's ``least`` score."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches):
        for batch in batches:
            for i, block in enumerate(batch["slices"]):
                sizes = batch["sizes"][i].values.to_numpy()
                slices = np.frombuffer(block.as_buffer(), np.uint8).reshape(-1, -(-len(sizes) // 8))
                lengths, places, keys, found = corpus.length(sizes), [], [], []
                for query in shared.value:
                    bound = bounds(query, slices, lengths)
                    near = np.flatnonzero(bound >= query.least)
                    if most is not None and len(near) > most:
                        near = near[np.argpartition(-bound[near], most)[:most]]
                    places.append(near)
                    keys.append(np.full(len(near), query.key))
                    found.append(bound[near])
                at = pa.array(np.concatenate(places))
                columns = [pa.array(np.concatenate(keys)), pa.array(np.concatenate(found)), batch["ids"][i].values.take(at), batch["versions"][i].values.take(at)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "bound", "doc_id", "version"])

    return index.mapInArrow(search, f"query long, bound long, doc_id {kind}, version long")


def _scored(docs: DataFrame, likely: DataFrame, corpus: Corpus, queries: list[Query], kind: str) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the documents in ``likely``, from their whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast({q.key: q for q in queries})
    # Once written, a short list of documents is known to be short, and the texts stay where they are.
    asked = staged(likely, "likely-documents").groupBy(F.col("doc_id").alias("id of"), F.col("version").alias("version of")).agg(F.collect_set("query").alias("queries"))
    texts = docs.join(asked, docs["doc_id"].eqNullSafe(asked["id of"]) & (docs["version"] == asked["version of"]))

    def score(batches):
        for batch in batches:
            rows, keys, scores = [], [], []
            for row, (text, asking) in enumerate(zip(batch["text"], batch["queries"].to_pylist(), strict=True)):
                found = count_terms(text.as_py())
                length = corpus.length(found.total())
                for key in asking:
                    query = shared.value[key]
                    held = ((w, found[t]) for t, w in zip(query.terms, query.weights.tolist(), strict=True) if t in found)
                    rows.append(row)
                    keys.append(key)
                    scores.append(sum(w * gain(n, length) for w, n in held))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    return texts.select("doc_id", "text", "queries").mapInArrow(score, f"query long, doc_id {kind}, score long").where("score > 0")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _document_counts(docs: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the terms of a bounded set of queries."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(shared.value & count_terms(text.as_py()).keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r["term"]): r["n"] for r in counts.collect()}


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents of each item.

    Rare terms weigh more, and a term's repeats add less and less, the sooner the shorter the text.
    Equal scores are ranked by ``doc_id``, rows without one last; documents that share no term with
    an item are not returned. Null and empty texts hold no terms. Repeated rows of ``items`` count
    once, those of ``docs`` each by itself; other columns are not looked at; an empty table on
    either side gives an empty result. Items are answered in blocks of ``QUERIES``.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    items = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("query")).dropDuplicates(["item_id", "text"])
    layout = f"ids array<{kind}>, versions array<long>, sizes array<long>, slices binary"
    index = staged(docs.mapInArrow(_index, layout), "signatures")
    total = index.select(F.explode("sizes").alias("n")).agg(F.count("*"), F.sum("n")).first()
    corpus = Corpus(total[0], total[1] or 1)

    answers = spark.createDataFrame([], f"query long, doc_id {kind}, score long, rank int")
    blocks = -(-items.count() // QUERIES)
    for block in range(blocks):
        texts = items.where(F.pmod("query", F.lit(blocks)) == block).select("query", "text").collect()
        asked = {r["query"]: count_terms(r["text"]) for r in texts}
        held = _document_counts(docs, set().union(*asked.values()))
        queries = []
        for key, found in asked.items():
            terms = [t for t in found if t in held]
            weights = [found[t] * math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * held[t] + 1))) for t in terms]
            if terms:
                queries.append(Query(key, terms, np.array(weights, np.int64), term_hashes(terms)))
        if not queries:
            continue
        first = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id", "version")
        first = _likely(index, corpus, queries, kind, 2 * top).withColumn("place", F.row_number().over(first)).where(F.col("place") <= 2 * top)
        for row in _ranked(_scored(docs, first, corpus, queries, kind), top).where(F.col("rank") == top).select("query", "score").collect():
            next(q for q in queries if q.key == row["query"]).least = row["score"]
        likely = _likely(index, corpus, queries, kind, None)
        answers = answers.unionByName(_ranked(_scored(docs, likely, corpus, queries, kind), top))
    return answers.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
