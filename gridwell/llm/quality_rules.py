"""Quality rules: counts per text, and removal of lines that many documents of a host share.

Everything here is native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.common import BLANKS, count_characters, words
from gridwell.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PCT = 20
#: A line is boilerplate if it stands in more documents of its host than both of these.
LINE_DOCS, LINE_SHARE = 20, 0.05
#: A document is depleted if boilerplate lines hold more than this share of its words.
MOST_REMOVED = 0.7


def lines_with_words(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def repeated_window_words(word_list: Column, window: int = WINDOW) -> Column:
    """How many words stand in a window of ``window`` words that occurs twice or more."""
    hashes = F.transform(word_list, lambda word: F.xxhash64(word))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(window)]))

    def repeated_starts(pairs: Column) -> Column:
        """Positions whose hash stands next to an equal one in the sorted pairs."""
        last = F.size(pairs) - 1
        twice = F.filter(
            pairs,
            lambda p, k: ((k > 0) & (pairs[F.greatest(k - 1, F.lit(0))]["h"] == p["h"]))
            | ((k < last) & (pairs[F.least(k + 1, last)]["h"] == p["h"])),
        )
        return F.array_sort(F.transform(twice, lambda p: p["i"]))

    def covered(found: Column) -> Column:
        """Each start adds the words that the one before it does not cover."""
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        zero = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("at"))
        step = lambda s, i: F.struct((s["n"] + F.least(F.lit(window), i - s["at"])).alias("n"), i.alias("at"))
        return F.aggregate(once(pairs, repeated_starts), zero, step, lambda s: s["n"])

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), once(found, covered)).otherwise(0)

    counted = once(hashes, lambda h: once(windows(h), count))
    return F.when(F.size(word_list) > window, counted).otherwise(0).cast("long")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts and verdict per document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``boilerplate_share``, ``kept``, and in
    ``cleaned`` the text without its boilerplate lines.

    A document fails the base rules with fewer than 10 words, or with over a fifth of its words in
    repeated five-word windows. Otherwise it is kept unless lines found all over its host hold
    most of its words. Lines are compared without case and extra white space. Documents of a host
    with equal texts count as one, so copies do not turn their own lines into boilerplate.

    A null text counts as empty and fails; a null host is a host of its own; every row of ``docs``,
    repeated ones included, gets a row. Other columns are not looked at.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.col(host).alias("host"), text.alias("text"))
    rows = rows.withColumns({"text_hash": F.xxhash64("text"), "text_size": F.octet_length("text")})
    key = ["host", "text_hash", "text_size"]

    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))
    size = lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    lines = F.transform(lines_with_words(F.col("text")), lambda line: once(plain(line), lambda p: F.struct(F.xxhash64(p).alias("line"), size(p).alias("n"))))
    in_text = rows.select(*key, F.inline(lines)).groupBy(*key, "line").agg(F.sum("n").alias("n"))

    hosts = in_text.select(*key).distinct().groupBy("host").agg(F.count("*").alias("host_docs"))
    common = in_text.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > LINE_DOCS)
    common = common.alias("c").join(hosts.alias("h"), F.col("c.host").eqNullSafe(F.col("h.host")))
    common = common.where(F.col("docs") > LINE_SHARE * F.col("host_docs")).select("c.host", "c.line")

    same_line = (F.col("t.line") == F.col("c.line")) & F.col("t.host").eqNullSafe(F.col("c.host"))
    removed = in_text.alias("t").join(common.alias("c"), same_line, "left")
    removed = removed.groupBy(*[F.col(f"t.{k}") for k in key]).agg(
        (F.sum(F.when(F.col("c.line").isNotNull(), F.col("t.n")).otherwise(0)) / F.sum("t.n")).alias("boilerplate_share"),
        F.collect_set("c.line").alias("boilerplate"),
    ).where(F.col("boilerplate_share") > 0)

    repeated_lines = once(lines_with_words(F.col("text")), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = rows.select(
        "doc_id", *key, "text", words(F.col("text")).alias("words"), repeated_lines.cast("long").alias("n_dup_lines"),
        count_characters(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
    )
    counted = counted.select(
        "doc_id", *key, "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )
    same_text = [F.col("d.text_hash") == F.col("r.text_hash"), F.col("d.text_size") == F.col("r.text_size"), F.col("d.host").eqNullSafe(F.col("r.host"))]
    joined = counted.alias("d").join(removed.alias("r"), same_text, "left")
    share = F.coalesce(F.col("boilerplate_share"), F.lit(0.0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words"))
    others = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", F.xxhash64(plain(line))))
    cleaned = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(others, "\n"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), share.alias("boilerplate_share"), (~failed & (share <= MOST_REMOVED)).alias("kept"),
        cleaned.alias("cleaned"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with its source as the host."""
    return quality_rules(read_table(spark, folder, "documents")).drop("cleaned")
