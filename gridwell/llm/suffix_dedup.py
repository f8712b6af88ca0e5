"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes is dealt by an anchor, the smallest hash among its shorter grams,
so equal strings meet under one anchor. Strings that share an anchor in one text overlap and are
held as one passage. Passages that occur twice as a whole are settled by their hash. The others
are cut at fixed distances from the anchor into pieces, whose strings all share most of their bytes;
only pieces that agree on those bytes can still hold equal strings. Where many such pieces differ,
they are cut again into halves. The few left are indexed together: the boundaries between suffixes of a Burrows-Wheeler
transform are found breadth first, by backward extension, in order of their common prefix. The
search stops at ``LENGTH``; suffixes without a boundary between them start equal strings.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.common import staged
from gridwell.sources.tables import read_table

LENGTH, GRAM = 400, 64
#: Texts are hashed in pieces of so many string starts, and passages indexed by so many bytes.
PIECE, INDEX_BYTES = 1 << 20, 1 << 18
#: String starts in a piece of a passage, halved where more than ``ALIKE`` different pieces agree.
WIDTHS, ALIKE = (48, 24, 12, 6, 3, 1), 400
#: Positions between the stored counts of an index.
STEP = 32
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(PIECE + LENGTH, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(PIECE + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def passages(text: bytes) -> tuple[np.ndarray, ...]:
    """First and last string start, place and hash of the anchor, and hash of the whole, for the
    passages that cover a text."""
    found = []
    for begin in range(0, len(text) - LENGTH + 1, PIECE):
        piece = np.frombuffer(text[begin : begin + PIECE + LENGTH - 1], np.uint8)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[piece] * _POWERS[: len(piece)])])
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSE[: len(piece) - GRAM + 1])
        # The smallest gram of each window, the first of equal ones: its place is in the low bits.
        width, low = LENGTH - GRAM + 1, np.uint64((1 << 21) - 1)
        keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        rows = -(-len(keys) // width)
        padded = np.full(rows * width, np.iinfo(np.uint64).max)
        padded[: len(keys)] = keys
        blocks = padded.reshape(rows, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, 1).ravel()
        starts = len(piece) - LENGTH + 1
        anchor = (np.minimum(ahead[:starts], behind[width - 1 : width - 1 + starts]) & low).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.concatenate([first[1:] - 1, [starts - 1]])
        whole = (sums[last + LENGTH] - sums[first]) * _INVERSE[first]
        shape = ((last - first) << 10 | (anchor[first] - first)).astype(np.uint64)
        found.append((first + begin, last + begin, anchor[first] + begin, grams[anchor[first]], _mixed(whole + shape * np.uint64(_BASE))))
    if not found:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols at least, by prefix doubling."""
    rank, size = symbols.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-size] = rank[size:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        size *= 2
        if size >= depth or size >= len(rank) or new[-1] == len(rank) - 1:
            return order


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, the starts of strings of ``length`` bytes found elsewhere in ``texts``."""
    joined = np.concatenate([part for t in texts for part in (np.frombuffer(t, np.uint8).astype(np.int16) + 1, np.zeros(1, np.int16))])
    alphabet, symbols = np.unique(joined, return_inverse=True)
    order = suffix_order(symbols, length)
    transform = symbols[order - 1]
    below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(alphabet)))])
    # counts[k, c]: how many of the first k * STEP symbols of the transform are c.
    padded = np.concatenate([transform, np.zeros(-len(transform) % STEP + STEP, transform.dtype)])
    blocks = np.arange(len(padded)) // STEP
    counts = np.bincount(blocks * len(alphabet) + padded, minlength=(blocks[-1] + 1) * len(alphabet)).reshape(-1, len(alphabet))
    counts = below[:-1] + np.concatenate([np.zeros((1, len(alphabet)), np.int64), np.cumsum(counts, axis=0)[:-1]])

    def extend(places: np.ndarray) -> np.ndarray:
        """Where boundaries go when each symbol in turn is put before all suffixes."""
        found = counts[places // STEP]
        rest = places % STEP
        at = np.repeat(np.arange(len(places)), rest)
        within = np.arange(len(at)) - np.repeat(np.cumsum(rest) - rest, rest)
        np.add.at(found.reshape(-1), at * len(alphabet) + padded[(places - rest)[at] + within], 1)
        return found.ravel()

    apart = np.zeros(len(order) + 1, bool)
    boundaries = np.array([0, len(order)])
    apart[boundaries] = True
    for _ in range(length):
        extended = extend(boundaries)
        extended = extended[~apart[extended]]
        if not len(extended):
            break
        apart[extended] = True
        boundaries = np.unique(extended)
    together = ~apart[1:-1]
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][together]] = repeated[order[:-1][together]] = True
    found, at = [], 0
    for t in texts:
        found.append(np.flatnonzero(repeated[at : at + max(0, len(t) - length + 1)]))
        at += len(t) + 1
    return found


def _find_passages(batches):
    for batch in batches:
        for i, text in enumerate(batch["text"]):
            first, last, at, anchor, whole = passages((text.as_py() or "").encode())
            keys = batch.select(["doc_id", "version"]).take(pa.array(np.full(len(first), i)))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(first), pa.array(last), pa.array(at), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                ["doc_id", "version", "first", "last", "at", "group", "content"],
            )


def _cut_passages(batches):
    for batch in batches:
        for i, (text, spans) in enumerate(zip(batch["text"], batch["spans"], strict=True)):
            data, spans = text.as_py().encode(), spans.as_py()
            keys = batch.select(["doc_id", "version"]).take(pa.array(np.full(len(spans), i)))
            columns = [pa.array([s[c] for s in spans], pa.int64()) for c in ("first", "at", "group")]
            cut = pa.array([data[s["first"] : s["last"] + LENGTH] for s in spans], pa.binary())
            yield pa.RecordBatch.from_arrays([*keys.columns, *columns, cut], ["doc_id", "version", "first", "at", "group", "bytes"])


def _compare_passages(table: pa.Table) -> pa.Table:
    """Repeated spans among pieces; those of one group are indexed together."""
    table = table.sort_by("group")
    groups, texts = table["group"].to_numpy(), table["bytes"].to_pylist()
    ends = [*(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    row, first, last, start, size, at = [], [], [], 0, 0, 0
    offsets = table["first"].to_numpy()
    for end in ends:
        size += sum(map(len, texts[at:end]))
        at = end
        if size < INDEX_BYTES and end < len(texts):
            continue
        for i, starts in enumerate(repeated_starts(texts[start:end]), start):
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > 1)
                first += (starts[np.concatenate([[0], breaks + 1])] + offsets[i]).tolist()
                last += (starts[np.concatenate([breaks, [len(starts) - 1]])] + offsets[i]).tolist()
                row += [i] * (len(breaks) + 1)
        start, size = end, 0
    keys = table.select(["doc_id", "version"]).take(pa.array(row, pa.int64()))
    return keys.append_column("first", pa.array(first, pa.int64())).append_column("last", pa.array(last, pa.int64()))


def _remove(batches):
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data, merged = (text.as_py() or "").encode(), []
            for start, end in sorted((s["first"], s["last"] + LENGTH) for s in spans.as_py() or []):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(edge for span in merged for edge in span.values()), len(data)]
            kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(merged)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def _settle(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans that occur more than once as a whole, and one of each kind where kinds still have to be
    compared, with the number of ``kinds`` in its group."""
    place = F.struct("doc_id", "version", "first", "last", "at")
    kinds = found.groupBy("group", "content").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    kinds = staged(kinds, "kinds-of-passages")
    whole = found.join(kinds.where("n > 1").select("group", "content"), ["group", "content"]).select("doc_id", "version", "first", "last")
    mixed = kinds.groupBy("group").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    return whole, kinds.join(mixed.select("group", "kinds"), "group").select("place.*", "group", "kinds")


def _pieces(cut: DataFrame, width: int) -> DataFrame:
    """Passages (``bytes`` from ``first`` on) cut into pieces of ``width`` string starts.

    Cuts lie at multiples of ``width`` before the anchor, so equal strings stand in pieces of the
    same number. All strings of a piece hold the same LENGTH + 1 - width bytes, which give its group.
    """
    start, stop = F.col("at") - F.col("first"), F.octet_length("bytes") - LENGTH
    number = F.explode(F.sequence(F.floor((start - stop) / width), F.floor(start / width)))
    numbered = cut.select("*", number.alias("number"))
    nearest = start - F.col("number") * width
    from_start, to_start = F.greatest(F.lit(0), nearest - width + 1), F.least(stop, nearest)
    held = lambda begin, size: F.substring(F.col("bytes"), (begin + 1).cast("int"), size.cast("int"))
    piece = held(from_start, to_start - from_start + LENGTH)
    return numbered.select(
        "doc_id", "version", (F.col("first") + from_start).alias("first"), (F.col("first") + to_start).alias("last"), "at",
        F.xxhash64("group", "number", held(nearest, F.lit(LENGTH + 1 - width))).alias("group"),
        F.xxhash64(nearest - from_start, piece).alias("content"), piece.alias("bytes"),
    )


def _repeats_among(cut: DataFrame, kind: str) -> list[DataFrame]:
    """Spans of repeated strings among different passages that share an anchor."""
    found, span = [], f"doc_id {kind}, version long, first long, last long"
    for width in WIDTHS:
        pieces = _pieces(cut, width)
        whole, mixed = _settle(pieces.drop("bytes"))
        found.append(whole)
        mixed = mixed.withColumnsRenamed({"doc_id": "id of", "version": "version of"}).drop("at")
        same = pieces["doc_id"].eqNullSafe(mixed["id of"]) & (pieces["version"] == mixed["version of"])
        same = same & (pieces["group"] == mixed["group"]) & (pieces["first"] == mixed["first"])
        left = pieces.join(mixed, same).select(pieces["doc_id"], pieces["version"], pieces["first"], pieces["at"], pieces["group"], "bytes", "kinds")
        left = staged(left, "pieces")
        few = left.where(F.col("kinds") <= ALIKE).drop("kinds", "at")
        shards = max(1, few.count() // 2000)
        found.append(few.groupBy(F.pmod(F.xxhash64("group"), F.lit(shards))).applyInArrow(_compare_passages, span))
        cut = left.where(F.col("kinds") > ALIKE).drop("kinds")
        if cut.isEmpty():
            break
    return found


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``removed`` and ``kept`` of every document, once each byte covered by a 400-byte
    string that starts anywhere else too is removed.

    ``removed`` lists the byte ranges (``start``, ``end``) in order, without overlap; ``kept`` holds
    the other bytes, as a cut may split a character. Null texts count as empty; repeated rows each
    get a row and are copies of each other; other columns are not looked at; an empty table gives an
    empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    key = [F.col("doc_id").alias("id of"), F.col("version").alias("version of")]
    found = rows.where(F.octet_length("text") >= LENGTH).mapInArrow(
        _find_passages, f"doc_id {kind}, version long, first long, last long, at long, group long, content long"
    )

    def with_spans(spans: DataFrame, how: str) -> DataFrame:
        same = rows["doc_id"].eqNullSafe(spans["id of"]) & (rows["version"] == spans["version of"])
        return rows.join(spans, same, how).select("doc_id", "version", "text", "spans")

    whole, mixed = _settle(staged(found, "passages"))
    mixed = mixed.groupBy(*key).agg(F.collect_list(F.struct("first", "last", "at", "group")).alias("spans"))
    cut = with_spans(mixed, "inner").mapInArrow(_cut_passages, f"doc_id {kind}, version long, first long, at long, group long, bytes binary")
    spans = reduce(DataFrame.unionByName, _repeats_among(staged(cut, "cut-passages"), kind), whole)
    spans = spans.groupBy(*key).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return with_spans(staged(spans, "repeated-spans"), "left").mapInArrow(_remove, f"doc_id {kind}, removed array<struct<start: long, end: long>>, kept binary")


def string_counts(cut: DataFrame) -> DataFrame:
    """Sizes in bytes, number of removed ranges and SHA-256 of what is kept, for each document."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of every document, in counts and a digest."""
    return string_counts(remove_repeated_strings(read_table(spark, folder, "documents")))
