"""Quality rules on texts, the main one on lines that a host repeats.

Menus, notices and footers stand in many documents of one host. Lines are
normalised and hashed, the distinct documents that hold each are counted per
host, and lines in too large a share of them are taken out; a document of which
too little is left is rejected. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.tables import read_table, saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def words_of(text: Column) -> Column:
    """Words of a text, separated by ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column, window: int = 8) -> Column:
    """Number of words that lie in a run of ``window`` words found more than once.

    Runs are compared by 64-bit hashes of their words' hashes.
    """
    codes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(codes) - window),
                           lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(window)]))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"])))
        return let(F.array_sort(F.transform(twice, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    found = let(let(codes, runs), lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > window, found).otherwise(0).cast("long")


def text_counts(text: Column) -> dict[str, Column]:
    """Counts of a whole text: words, their characters, symbols, repeated lines and repeated words."""
    words = words_of(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, with single spaces and, if it has letters, without digits.

    A notice with another date is the same notice; rows of numbers are each their own.
    """
    digits = F.when(line.rlike(r"\p{L}"), r"[0-9\s]+").otherwise(r"\s+")
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), digits, F.lit(" "))))


def frequent_lines(docs: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """``(host, text_hash, lines, words)`` of texts with frequent lines: these lines' hashes and their words.

    ``docs`` has columns ``host``, ``text_hash`` and ``text``. A line is frequent
    if more distinct texts of its host hold it than ``max_docs`` and than
    ``max_share`` of them all.
    """
    line, words = F.col("line"), F.size(words_of(F.col("line")))
    # A text's first line stays even if it is blank, to count how many rows have the text.
    held = saved(docs.select("host", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                 .select("host", "text_hash", (F.col("at") == 0).cast("int").alias("first"), words.alias("words"), line_hash(line).alias("line"))
                 .where((F.col("words") > 0) | (F.col("first") == 1))
                 .groupBy("host", "line", "text_hash").agg(F.sum("words").alias("words"), F.sum("first").alias("first")))
    texts = saved(held.groupBy("host", "text_hash").agg(F.sum("first").alias("rows"), F.sum("words").alias("words")))
    limits = saved(texts.where("words > 0").groupBy("host").agg(F.greatest(F.lit(float(max_docs)), max_share * F.count(F.lit(1))).alias("limit")))
    repeated = saved(held.where("words > 0").groupBy("host", "line").count().where(F.col("count") > max_docs))
    frequent = saved(repeated.join(limits, "host").where(F.col("count") > F.col("limit")).select("host", "line"))
    found = saved(held.join(frequent, ["host", "line"]).groupBy("host", "text_hash").agg(
        F.collect_list("line").alias("lines"), F.sum("words").alias("words")))
    return found.join(texts.select("host", "text_hash", "rows"), ["host", "text_hash"]).withColumn(
        "words", (F.col("words") / F.col("rows")).cast("long"))


def text_key(host_col: str, text: Column) -> Column:
    return F.struct(F.xxhash64(host_col).alias("host"), F.xxhash64(text).alias("text_hash"))


def remove_frequent_lines(docs: DataFrame, max_docs: int = 5, host_col: str = "source", text_col: str = "text",
                          clean: str = "clean_text", max_share: float = 0.05) -> DataFrame:
    """The same rows with ``clean``, the text without frequent lines.

    A line is frequent if over ``max_share`` of its host's distinct texts have
    it, and over ``max_docs`` of them, regardless of case and spacing, and of
    digits beside letters. Copies of a text count once. Null hosts are one
    host; a null text is empty. Other columns stay; one called ``clean`` is
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.drop(clean).select(F.struct("*").alias("row"), text_key(host_col, text).alias("key"), text.alias("text"))
    found = saved(frequent_lines(rows.select("key.*", "text"), max_docs, max_share)).select(
        F.struct("host", "text_hash").alias("key"), "lines")
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lines", line_hash(line)))
    return rows.join(found, "key", "left").select(
        "row.*", F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias(clean))


def judge_documents(docs: DataFrame, max_docs: int = 5, least_words: int = 20, most_removed: float = 0.5, max_share: float = 0.05) -> DataFrame:
    """Counts and verdict for rows ``(doc_id, source, text)``: ``doc_id``, the text's counts, ``base_failed``, ``kept``, ``n_removed``.

    A document fails if it has under ``least_words`` words or over 30 % of them
    in repeated runs. It is also rejected if its host's frequent lines hold over
    ``most_removed`` of its words or leave under ``least_words``. Of rejected
    documents of a host with the same least line hash, which consist of the
    same lines for the most part, the one with the smallest id is kept, so a
    text doesn't vanish with all its copies. A null text is empty and fails.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"))
    found = frequent_lines(rows.select(text_key("source", F.col("text")).alias("key"), "text").select("key.*", "text"), max_docs, max_share)
    removed = saved(found.select(F.struct("host", "text_hash").alias("key"), F.col("words").alias("removed"), F.array_min("lines").alias("least")))
    counts = rows.select("doc_id", text_key("source", F.col("text")).alias("key"), *[c.alias(n) for n, c in text_counts(F.col("text")).items()])
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed")
    enough = (left >= least_words) & (F.col("n_removed") <= most_removed * F.col("n_words"))
    judged = saved(counts.join(removed, "key", "left").withColumn("n_removed", F.coalesce("removed", F.lit(0)).cast("long"))
                   .withColumns({"base_failed": failed, "enough": enough}))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key.text_hash")
    first = judged.where(~F.col("base_failed") & ~F.col("enough")).groupBy("key.host", "least").agg(F.min(place).alias("first"))
    # A group's first document is looked up by itself, not by its group.
    ones = first.select(F.col("first").alias("place"), F.lit(True).alias("one")).distinct()
    return judged.withColumn("place", place).join(ones, "place", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("enough") | F.col("one").isNotNull())).alias("kept"), "n_removed")


def line_rule_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of every document and whether the rules keep it."""
    return judge_documents(read_table(spark, source_dir, "documents"))
