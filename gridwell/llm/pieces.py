"""SentencePiece encoding and decoding with a byte-pair model.

Encoding is relational: the substrings of each distinct word are joined with the pieces of their
length, and the matches of a word (its lattice) are folded into a segmentation. The path with the
best total score would be wrong, since the scores of such a model are merge ranks, not
log-probabilities. A word is segmented by merging its best-ranked neighbours until none is left.
What happens inside a piece's span does not depend on the text around it, so the table of pieces
says for each piece where its last merge joins and when it happens. One pass over the lattice in that
order gives the ids of the library itself.

Texts are never shuffled. A task passes the new words of each megabyte of text on ahead of the
texts themselves, so that the segmented words are known when the texts arrive.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridwell.sources.tables import read_table

SPACE = "▁"
#: A word's cuts are bits of a long; the library itself encodes longer words.
LONGEST_WORD = 60
#: Words are passed on ahead of about so many bytes of text.
CHUNK_BYTES = 1 << 20
#: A task segments each distinct word once, until it remembers so many.
KNOWN_WORDS = 300_000
#: Words whose lattices are built together; their numbers have 15 bits.
WORDS_AT_ONCE = 20_000
EDGES = "array<struct<cuts: bigint, inner: bigint>>"


@dataclass(frozen=True)
class PieceTable:
    """Pieces of one length, with the columns that ``last_merge`` gives."""

    pieces: pa.Array
    middle: np.ndarray
    time: np.ndarray
    since: np.ndarray
    after: np.ndarray


def last_merge(piece: str, ranks: dict[str, int]) -> tuple[int, int, int, int] | None:
    """Where the last merge of a piece joins, and when it happens; None if merges end before it.

    A merge happens at the time of the worst rank among all merges within the piece. The start of
    the last merge of that rank, and the worst rank after it (plus one), order merges of one time.
    """
    parts, done, middle = list(piece), [], 0
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(pairwise(parts)))
        if rank == len(ranks):
            return None
        middle = len(parts[0])
        done.append((rank, sum(map(len, parts[:at]))))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    time = max(rank for rank, _ in done)
    worst = max(i for i, (rank, _) in enumerate(done) if rank == time)
    return middle, time, done[worst][1], max((rank + 1 for rank, _ in done[worst + 1 :]), default=0)


@dataclass(frozen=True)
class PieceModel:
    """A serialized byte-pair model with byte fallback, as read from a ``.model`` file."""

    data: bytes

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            return cls(file.read())

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.data)

    @cached_property
    def pieces(self) -> list[str]:
        return [self.processor.id_to_piece(i) for i in range(len(self.processor))]

    @cached_property
    def ids(self) -> dict[str, int]:
        p = self.processor
        special = {i for i in range(len(p)) if p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)}
        return {piece: i for i, piece in enumerate(self.pieces) if i not in special}

    @cached_property
    def byte_ids(self) -> list[int]:
        return [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        plain = [b""] * len(self.pieces)
        for piece, i in self.ids.items():
            plain[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            plain[i] = bytes([b])
        return plain

    @cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each character, and whether some piece joins the characters of two numbers."""
        pairs = {pair for piece in self.ids for pair in pairwise(piece)}
        numbers = np.zeros(sys.maxunicode + 1, np.uint16)
        characters = sorted({ord(c) for pair in pairs for c in pair})
        numbers[characters] = np.arange(1, len(characters) + 1)
        joined = np.zeros((len(characters) + 1,) * 2, bool)
        for a, b in pairs:
            joined[numbers[ord(a)], numbers[ord(b)]] = True
        return numbers, joined

    def word_sizes(self, text: str) -> np.ndarray:
        """The bytes of the parts of a text that no piece crosses: they end where no piece joins two
        characters."""
        numbers, joined = self.joins
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        found = numbers[codes]
        ends = np.flatnonzero(~joined[found[:-1], found[1:]])
        size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        return np.add.reduceat(size, np.concatenate([[0], ends + 1])) if len(codes) else codes

    def words(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text, without Python objects for them; a null or empty text has none."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts.to_pylist()]
        sizes = [self.word_sizes(t) for t in marked]
        ends = np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64)
        words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer("".join(marked).encode()))
        return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, sizes))], pa.int32()), words)

    @cached_property
    def merges(self) -> dict[int, PieceTable]:
        """The pieces of each length from 2 that merges can reach."""
        several = [(piece, self.processor.get_score(i)) for piece, i in self.ids.items() if len(piece) > 1]
        _, places = np.unique([-score for _, score in several], return_inverse=True)
        ranks = dict(zip((piece for piece, _ in several), places.tolist(), strict=True))
        rows: dict[int, list[tuple]] = {}
        for piece in ranks:
            if found := last_merge(piece, ranks):
                rows.setdefault(len(piece), []).append((piece, *found))
        return {size: PieceTable(pa.array([r[0] for r in found]), *np.array([r[1:] for r in found]).T) for size, found in rows.items()}

    def cut(self, word: str, cuts: int | None) -> list[int]:
        """Ids of a word that is cut at the set bits of ``cuts``, or after every character."""
        if len(word) > LONGEST_WORD:
            # A leading letter and line end keep the library's own leading space off the word.
            return self.processor.encode("\n" + word.replace(SPACE, " "))[2:]
        found = []
        for start, stop in pairwise(range(len(word) + 1) if cuts is None else _places(cuts)):
            piece = word[start:stop]
            known = self.ids.get(piece)
            found += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return found

    def cut_all(self, words: pa.Array, cuts: pa.Array) -> pa.Array:
        """The ids of each word, as lists."""
        found, ends = [], [0]
        for word, left in zip(words.to_pylist(), cuts.to_pylist(), strict=True):
            found += self.cut(word, left)
            ends.append(len(found))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))

    def decode(self, ids: list[int]) -> str:
        table = self.piece_bytes
        return b"".join([table[i] for i in ids]).decode(errors="replace")[1:]


@lru_cache(1 << 16)
def _places(cuts: int) -> list[int]:
    """The places of the set bits."""
    return [i for i in range(cuts.bit_length()) if cuts >> i & 1]


def lattices(words: pa.Array, merges: dict[int, PieceTable]) -> pa.Array:
    """For each word, its substrings that are pieces, in the order of their merges.

    Such a match has the bits of its two ends and of the place where its last merge joins
    (``cuts``), and those of all places between its ends (``inner``).
    """
    lengths = pc.utf8_length(words).to_numpy()
    lengths = np.where(lengths > LONGEST_WORD, 0, lengths)
    by_length = np.argsort(lengths, kind="stable")
    words, lengths = words.take(pa.array(by_length)), lengths[by_length]
    keys, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size, table in merges.items():
        starts = np.arange(max(0, int(lengths.max(initial=0)) - size + 1))
        first = np.searchsorted(lengths, starts + size)
        parts = [pc.utf8_slice_codeunits(words[f:], s, s + size) for s, f in zip(starts.tolist(), first.tolist(), strict=True)]
        match = pc.index_in(pa.chunked_array(parts, pa.string()), value_set=table.pieces)
        hit, row = np.flatnonzero(match.is_valid()), match.drop_null().to_numpy()
        ends = np.cumsum(len(words) - first)
        start = np.searchsorted(ends, hit, "right")
        # The slices of each start end with the last word.
        word = by_length[hit - ends[start] + len(words)] if len(hit) else hit
        # One number orders the matches: 15 bits of the word, 18 of either rank, 6 of a place.
        keys.append((word << 48) + (table.time[row] << 30) + (table.since[row] + start << 24) + (table.after[row] << 6) + size)
        places.append((1 << start) + (1 << start + table.middle[row]) + (1 << start + size))
    key = np.concatenate(keys)
    order = np.argsort(key)
    key, cuts = key[order], np.concatenate(places)[order]
    first = cuts & -cuts
    inner = (first << (key & 63)) - 2 * first
    offsets = np.searchsorted(key >> 48, np.arange(len(words) + 1))
    edges = pa.StructArray.from_arrays([pa.array(cuts), pa.array(inner)], ["cuts", "inner"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), edges)


def _merge(edges: Column, size: Column) -> Column:
    """Fold a word's lattice into the cuts left after all merges, as bits of a long."""

    def step(cuts: Column, edge: Column) -> Column:
        joins = cuts.bitwiseAND(edge["cuts"].bitwiseOR(edge["inner"])) == edge["cuts"]
        return F.when(joins, cuts - cuts.bitwiseAND(edge["inner"])).otherwise(cuts)

    return F.aggregate(edges, F.call_function("shiftleft", F.lit(1).cast("long"), size + 1) - 1, step)


def _lists(rows: list[pa.Array]) -> pa.Array:
    """An array of lists of integers."""
    values = pa.concat_arrays(rows) if rows else pa.array([], pa.int32())
    return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, rows))], pa.int32()), values)


def _number_words(texts: pa.ListArray, known: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Each word's place among the known ones and the new ones after them; and the new ones."""
    found = texts.values.dictionary_encode()
    distinct = found.dictionary.cast(pa.string())
    place = pc.index_in(distinct, value_set=known)
    is_new = place.is_null().to_numpy(zero_copy_only=False)
    number = np.where(is_new, len(known) - 1 + np.cumsum(is_new), place.fill_null(0).to_numpy()).astype(np.int32)
    numbers = pa.array(number[found.indices.to_numpy()])
    return pa.ListArray.from_arrays(texts.offsets, numbers), distinct.filter(pa.array(is_new))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``CHUNK_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    chunk = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    ends = [*(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(chunk)]
    for start, stop in pairwise([0, *ends]):
        yield batch.slice(start, stop - start)


def encode_pieces(docs: DataFrame, model: PieceModel, keep_text: bool = True) -> DataFrame:
    """``doc_id``, ``text`` and ``ids`` of every document: the ids that the library would give.

    A null or empty text has no ids; repeated rows each get a row; other columns are not looked at;
    an empty table gives an empty result. Tasks get the model by broadcast. Without ``keep_text``
    the result has no ``text``, and no step after the first holds the texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.data, model.merges))
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text", "numbers", "number", "word", "edges"]

    def with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's new words with their lattices, then its texts as numbers of words."""
        data, merges = shared.value
        own = PieceModel(data)
        known = pa.array([], pa.string())
        for chunk in (chunk for batch in batches for chunk in _chunks(batch)):
            if len(known) > KNOWN_WORDS:
                known = known[:0]
            before = len(known)
            numbers, words = _number_words(own.words(chunk["text"]), known)
            known = pa.concat_arrays([known, words])
            for start in range(0, len(words), WORDS_AT_ONCE):
                part = words[start : start + WORDS_AT_ONCE]
                blank = [pa.nulls(len(part), kind) for kind in (*chunk.schema.types, pa.list_(pa.int32()))]
                number = pa.array(np.arange(len(part), dtype=np.int32) + (before + start))
                yield pa.RecordBatch.from_arrays([*blank, number, part, lattices(part, merges)], names)
            edges = pa.list_(pa.struct({"cuts": pa.int64(), "inner": pa.int64()}))
            blank = [pa.nulls(len(chunk), kind) for kind in (pa.int32(), pa.string(), edges)]
            text = chunk["text"] if keep_text else pa.nulls(len(chunk), pa.string())
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], text, numbers, *blank], names)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceModel(shared.value[0])
        words = [_lists([])]
        for batch in batches:
            number = batch["number"].fill_null(-1).to_numpy()
            # A batch may hold the end of one chunk and the words of the next; word 0 starts anew.
            changes = (np.flatnonzero((np.diff(number < 0)) | (number[1:] == 0)) + 1).tolist()
            for start, stop in pairwise([0, *changes, len(number)] if len(number) else []):
                part = batch.slice(start, stop - start)
                if number[start] >= 0:
                    words = words if number[start] else []
                    words.append(own.cut_all(part["word"], part["cuts"]))
                    continue
                words = [pa.concat_arrays(words)]
                found = words[0].take(part["numbers"].flatten())
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy())])
                offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(part["numbers"]).to_numpy())])
                ids = pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), found.flatten())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], ids], ["doc_id", "text", "ids"])

    # Only narrow steps stand between the two functions, so rows arrive in the order they were sent.
    ahead = rows.mapInArrow(with_words, f"doc_id {kind}, text string, numbers array<int>, number int, word string, edges {EDGES}")
    cuts = F.when(F.col("word").isNotNull(), _merge(F.col("edges"), F.length("word"))).alias("cuts")
    found = ahead.select("doc_id", "text", "numbers", "number", "word", cuts)
    encoded = found.mapInArrow(assemble, f"doc_id {kind}, text string, ids array<int>")
    return encoded if keep_text else encoded.drop("text")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with a last column ``decoded``: the text that the array ``ids`` stands for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model.data)

    def decode(batches):
        own = PieceModel(shared.value)
        for batch in batches:
            rows = (ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else [] for ids in batch["ids"])
            texts = pa.array([own.decode(row) for row in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them restores its text.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless given.
    """
    model = PieceModel.read(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), model), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), restored.alias("restored"))
