"""The corpus operators on small made-up texts, against brute force and on odd rows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwell.llm import licenses, line_dedup, mixing, neighbours, pieces, quality_rules, simhash, suffix_dedup, toxicity, weak_quality

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("san", "ter", "vol", "") for c in ("do", "fi", "e")]
SCHEMA = "doc_id long, text string, source string, score string, label int, words string"


def prose(seed: int, n: int) -> str:
    """Invented words, a line end after every twelfth."""
    picked = np.random.default_rng(seed).choice(WORDS, n)
    return " ".join(w + ("\n" if i % 12 == 11 else "") for i, w in enumerate(picked))


def documents(spark, texts):
    """Rows with further columns whose names the operators use for their own."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "x", 1, "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 6000)
    passage = prose(2, 150)
    plain = [prose(i, 80) for i in range(10, 22)]
    plain += [plain[0], plain[0].upper(), plain[1] + " more", long, long[:9000], prose(3, 60) + passage + prose(4, 60), passage + prose(5, 9)]
    return [*enumerate(plain), (50, None), (51, ""), (52, " \n\t "), (53, "one"), (53, "one"), (54, "ab " * 400), (55, "é日本" * 300), (56, "x². a1b-c_d “no”, e\u0301t\u0301 x=y;\r\n")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).cache()


OPERATORS = [
    suffix_dedup.remove_repeated_strings, simhash.simhash_groups, mixing.mix_sources, quality_rules.quality_rules,
    line_dedup.remove_repeated_lines, licenses.license_notices, lambda d: weak_quality.score_quality(d, weak_quality.train(d)),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(documents(spark, []).limit(0)).count() == 0


def test_repeated_strings(docs, texts):
    cut = suffix_dedup.remove_repeated_strings(docs).cache()
    found = suffix_dedup.string_counts(cut).collect()
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[p : p + 400] for _, t in data for p in range(len(t) - 399))
    wanted, left = [], []
    for i, t in data:
        gone = bytearray(len(t))
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        runs = sum(1 for p, g in enumerate(gone) if g and (not p or not gone[p - 1]))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        wanted.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
        edges = [p for p in range(len(t) + 1) if (gone[p - 1] if p else 0) != (gone[p] if p < len(t) else 0)]
        left.append((i, list(zip(edges[::2], edges[1::2], strict=True)), kept))
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert sorted((r["doc_id"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in cut.collect()) == sorted(left)


def test_simhash_groups(docs, texts):
    found = simhash.simhash_groups(docs).collect()
    value = {i: simhash.simhash(t) for i, t in texts}
    assert all(int(r["fingerprint"], 16) == value[r["doc_id"]] for r in found) and len(found) == len(texts)
    group = {i: i for i in value}
    for _ in value:
        for a in value:
            for b in value:
                if (value[a] ^ value[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_large_shards_lose_no_link(spark):
    random = np.random.default_rng(0)
    values = sorted({int(v) for c in random.integers(0, 1 << 62, 5) for v in c ^ (1 << random.integers(0, 62, 30))})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "value long"), shard_size=7)
    groups = simhash.components(links).collect()
    assert len({r["component"] for r in groups}) == 5 and len(groups) == len(values)


def test_mix_meets_targets(docs, texts):
    found = mixing.mix_sources(docs).withColumn("source", F.when(F.col("doc_id") % 5 != 0, F.col("doc_id") % 3)).collect()
    assert len(found) == len(texts) and all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    for source in {r["source"] for r in found}:
        rows = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= len(rows)
    assert mixing.take_mix(docs).columns == docs.columns


def test_quality_counts(docs, texts):
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(docs).collect()}
    for i, t in texts:
        words = (t or "").split(" ") if i == 54 else (t or "").split()
        words = [w for w in words if w.strip()]
        windows = Counter(tuple(words[p : p + 5]) for p in range(len(words) - 4))
        covered = {p + k for p in range(len(words) - 4) if windows[tuple(words[p : p + 5])] > 1 for k in range(5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(covered))
    assert found[2]["kept"] and not found[54]["kept"] and not found[50]["kept"]


def test_later_runs_of_lines_go(spark):
    a, b = prose(1, 12).strip(), prose(2, 12).strip()
    rows = [(1, f"{a}\n{b}\nend"), (2, f"start\n{a}\n\n{b}\nmore"), (3, f"{a}\nother"), (4, None)]
    cut = line_dedup.drop_repeated_lines(documents(spark, rows))
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: rows[0][1], 2: "start\n\nmore", 3: rows[2][1], 4: None}


def test_repeats_of_lines_go_in_full_length(spark):
    long, verse = prose(3, 24).replace("\n", " ").strip(), prose(4, 36).replace(" ", "\n").replace("\n\n", "\n").strip()
    rows = [(1, f"one\n{long}\ntwo\n{verse}\nthree"), (2, f"four\n{long}\nfive"), (3, f"six\n{verse}\nseven")]
    random = np.random.default_rng(9)
    lines = [prose(i, n).replace("\n", " ").strip() for i, n in enumerate([1, 2, 4, 7, 11, 19, 20, 25], 30)] + ["", " "]
    rows += [(i, "\n".join(lines[k] for k in random.integers(0, len(lines), 12))) for i in range(10, 40)]
    places = [(i, n, line.strip()) for i, t in rows for n, line in enumerate(t.split("\n")) if line.strip()]
    cut = set()
    for a in range(len(places)):
        for b in range(a + 1, len(places)):
            n = 0
            while b + n < len(places) and places[a + n] == (places[a][0], *places[a + n][1:]) and places[b + n] == (places[b][0], places[b + n][1], places[a + n][2]):
                n += 1
            if sum(len(line.split()) for _, _, line in places[b : b + n]) >= 20:
                cut |= {p[:2] for p in places[b : b + n]}
    wanted = {i: "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in cut) for i, t in rows}
    found = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert {i: r["text"] for i, r in found.items()} == wanted and wanted[2] == "four\nfive" and wanted[3] == "six\nseven"
    assert sum(r["lines removed"] for r in found.values()) == len(cut)


def test_licenses(spark):
    rows = [(1, "text\nReleased under the MIT License."), (2, "This work is licensed under the GNU General Public License, version 2."), (3, "my driving licence"), (4, None)]
    found = licenses.license_notices(documents(spark, rows)).collect()
    assert {(r["doc_id"], r["line_no"], r["license"]) for r in found} == {(1, 2, "MIT"), (2, 1, "GPL-2.0")}


def test_licenses_in_long_lines(spark):
    noise = " ".join(prose(i, 500).replace("\n", " ") for i in range(20))
    rows = [(i, f"{noise} {text} {noise}") for i, text in enumerate(text for texts in licenses.NOTICES.values() for text in texts)]
    found = licenses.license_notices(documents(spark, rows)).collect()
    assert [r["license"] for r in sorted(found)] == [name for name, texts in licenses.NOTICES.items() for _ in texts]


def test_licenses_over_several_lines_and_several_in_one(spark):
    grant = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy", 'of this software and associated documentation files (the "Software"), to deal',
        "in the Software without restriction, including without limitation the rights", "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
    ]
    form = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one. */"
    two = "Released under the MIT License. Licensed under the Apache License, Version 2.0. All rights reserved."
    rows = [(1, "\n".join(["x = 1", *(f"# {line}" for line in grant)])), (2, form), (3, f"both\n{two}"), (4, "// All rights\n// reserved."), (5, "\n".join(["dnl", *(f"dnl {line}" for line in grant)]))]
    found = licenses.license_notices(documents(spark, rows)).collect()
    wanted = [(1, 2, "MIT"), (2, 1, "MPL-2.0"), (3, 2, "Apache-2.0"), (3, 2, "MIT"), (3, 2, "all-rights-reserved"), (4, 1, "all-rights-reserved"), (5, 2, "MIT")]
    assert sorted((r["doc_id"], r["line_no"], r["license"]) for r in found) == wanted


def test_pieces_equal_the_library(docs, texts):
    model = pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    wanted = sorted((i, model.processor.encode(t or "")) for i, t in texts)
    encoded = pieces.encode_pieces(docs, model)
    found = pieces.decode_pieces(encoded, model).collect()
    assert sorted((r["doc_id"], r["ids"]) for r in found) == wanted
    assert all(r["decoded"] == (r["text"] or "") for r in found)


def test_long_texts_without_spaces_and_empty_tables(spark):
    """A long text without spaces, and one with a run of letters that is longer than any lattice."""
    model = pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(1, "日本語と中文" * 9000), (2, "abcdefghij" * 30 + " end"), (3, " " * 90 + "x\n\n"), (4, None)]
    found = pieces.encode_pieces(documents(spark, rows), model).collect()
    assert {r["doc_id"]: r["ids"] for r in found} == {i: model.processor.encode(t or "") for i, t in rows}
    assert pieces.encode_pieces(documents(spark, []), model).count() == 0


def test_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(600, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (905, rows[3][1]), (906, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    held = rows + odd[-2:]
    ids, matrix, hits = np.array([i for i, _ in held]), np.array([v for _, v in held]), 0
    for query in range(0, 600, 20):
        score = (matrix * vectors[query]).sum(1)
        score[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -score))[:5]]
        hits += len(set(best) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 150 and hits >= 0.9 * 150


def test_classifiers_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = [r["predicted"] for r in scored if r["toxic"] == 1]
    assert np.mean(caught) > 0.6 and np.mean([r["predicted"] for r in scored if r["toxic"] == 0]) < 0.05
    judged = weak_quality.document_scores(spark, folder).select("doc_id", "kept").join(labels, "doc_id").collect()
    assert np.mean([r["kept"] for r in judged if r["quality"] == 1]) > 0.95
    assert np.mean([r["kept"] for r in judged if r["quality"] == 0]) < 0.3


def test_kept_documents_pass_their_text_once(docs):
    kept = weak_quality.keep_good(docs)
    scores = weak_quality.score_quality(docs, weak_quality.train(docs)).where("kept")
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in scores.select("doc_id").collect())
    given = kept._jdf.queryExecution().optimizedPlan().children().head()
    assert "marks of votes" in given.toString() and "concat(coalesce(text" not in given.toString()


def test_words_are_remembered_between_batches(spark, monkeypatch):
    model = pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["the same words", "", "the same words again", None, "other words", "the same again and other words"]
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        found = pieces.encode_pieces(documents(spark, list(enumerate(texts))).coalesce(1), model).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["doc_id"]: r["ids"] for r in found} == {i: model.processor.encode(t or "") for i, t in enumerate(texts)}
