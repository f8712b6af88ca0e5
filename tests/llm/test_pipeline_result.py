"""What the corpus pipeline keeps of made-up documents, and what it leaves in the shared folder."""

import os

import numpy as np
import pytest

from gridwell.session import shared_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")
MODEL = "piece_bpe_32k.model"


@pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL)), reason="needs the piece model")
def test_copies_go_and_clean_texts_stay(spark, workdir):
    random = np.random.default_rng(3)
    vocabulary = [f"{a}{b}" for a in ("stone", "river", "light", "garden", "winter") for b in ("", "s", "ly", "ing")]
    text = lambda: "\n".join(" ".join(random.choice(vocabulary, 12)).capitalize() + "." for _ in range(12))
    clean = [text() for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 2}") for i, t in enumerate([*clean, clean[0], clean[1]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{workdir}/documents.parquet")
    folder = f"{shared_dir(spark)}/gridwell"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, workdir).collect()}
    assert kept <= set(range(40)) and len(kept) > 20
    assert len(set(os.listdir(folder)) - before) == 1
