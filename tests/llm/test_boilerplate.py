"""Removal of lines that many documents of a host share."""

from gridwell.llm import quality_rules
from tests.llm.test_corpus_operators import prose


def test_boilerplate_lines_go_from_the_text(spark):
    own = {i: prose(i, 24).strip() for i in range(100, 130)}
    rows = [(i, f"Home  About\n{t}\n\nhome about\nlast {i}", "a") for i, t in own.items()] + [(1, "Home About\nelsewhere", "b"), (2, None, None)]
    found = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    wanted = {i: f"{t}\n\nlast {i}" for i, t in own.items()} | {1: "Home About\nelsewhere", 2: ""}
    assert {r["doc_id"]: r["cleaned"] for r in found} == wanted
