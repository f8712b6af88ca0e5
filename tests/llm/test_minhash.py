"""Near-duplicate groups by shingle sets, against comparing every two made-up texts."""

import numpy as np
import pytest

from gridwell.llm import minhash

VOCABULARY = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me", "Ny") for b in ("ra", "sto", "ven", "x1", "é")]
SCHEMA = "doc_id long, text string, value string, band int, component string"


def texts():
    """A text with many edited copies, which link to it and partly to each other, and odd rows."""
    random = np.random.default_rng(4)
    first = random.choice(VOCABULARY, 120).tolist()
    found = [" ".join(first), " ".join(first).upper(), "\n".join(first) + " "]
    for _ in range(60):
        copy = list(first)
        for at in random.choice(120, random.integers(1, 5), replace=False):
            copy[at] = f"edit{random.integers(1 << 30)}"
        found.append(" ".join(copy))
    found += [" ".join(random.choice(VOCABULARY, n)) for n in (3, 4, 5, 6, 30, 400, 9000)]
    found += ["one two", "One  two", "one two three", "word " * 500, "word " * 7, None, "", None, " \t\n", "x" * 3000, found[5]]
    return list(enumerate(found, start=100)) + [(101, found[1]), (None, "no id here"), (None, None)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    return [(i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)]


# The small limit splits the group of copies by its bands, and those into blocks.
@pytest.mark.parametrize("limit", [minhash.GROUP, 1500])
def test_groups_equal_brute_force(spark, limit):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "v", 1, "c") for i, t in rows], SCHEMA)
    found = minhash.near_duplicate_groups(docs, group=limit).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark):
    assert minhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_across_pieces(monkeypatch):
    text = ("alpha Beta\tgamma " * 40 + "x" * 200 + " end").encode()
    whole = minhash.word_hashes(text)
    monkeypatch.setattr(minhash, "_PIECE", 64)
    assert whole.tolist() == minhash.word_hashes(text).tolist() and len(whole) == 122


@pytest.mark.parametrize("size", [4, 40, 800])
def test_sketches_agree_like_the_sets(size):
    members = np.random.default_rng(size).integers(0, 1 << 63, size, dtype=np.uint64)
    one, other = minhash.sketch(members[: 3 * size // 4]), minhash.sketch(members[size // 4 :])
    assert (one != np.iinfo(np.uint64).max).all()
    assert abs((one == other).mean() - 0.5) < 0.1
