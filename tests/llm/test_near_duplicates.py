"""Which row of each group of near duplicates stays."""

from gridwell.llm import simhash
from tests.llm.test_corpus_operators import SCHEMA, prose


def test_different_texts_stay_without_or_with_shared_ids(spark):
    a, b, c, d, e = (prose(i, 80) for i in range(60, 65))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, d), (None, d), (9, e), (None, None), (None, "")]
    docs = spark.createDataFrame([(*row, "s", "x", 1, "y") for row in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"] or "") for r in simhash.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (9, e), (None, "")], key=str)
