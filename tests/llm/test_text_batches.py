"""Memory of Python workers must not follow the length of texts."""

import os

import pyarrow as pa

from gridwell.llm.common import BATCH_BYTES, small_batches
from gridwell.llm.pieces import PieceModel, encode_pieces


def test_batches_of_long_texts_are_small(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, batch["text"].to_pylist()))])], ["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    with small_batches(spark):
        found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) == 200 * 100_000
    assert max(found) <= BATCH_BYTES + 100_000
    assert spark.conf.get(setting) == before


def test_ids_without_texts(spark):
    model = PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "a word, ünd a 字 word"), (2, None), (3, ""), (4, "𝄞 é  a")], "doc_id long, text string")
    alone = encode_pieces(docs, model, keep_text=False)
    assert alone.columns == ["doc_id", "ids"]
    found = {r["doc_id"]: r["ids"] for r in alone.collect()}
    assert found == {r["doc_id"]: model.processor.encode(r["text"] or "") for r in docs.collect()}
