"""Removal of lines whose text or template recurs across documents, in DataFrame functions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage

#: Documents in which a template must recur.
MIN_DOCUMENTS = 4
#: Lines of fewer words recur by chance: they are compared as a whole, and in more documents.
MIN_TOKENS = 6
#: How many times as many documents a short line needs.
SHORT_FACTOR = 2
#: How many times as often as by chance a short line must recur.
ABOVE_CHANCE = 50
#: What stands between words.
PUNCTUATION = "\t\r\n.,;:!?\"'()[]{}<>*-"
#: Leading words that must agree.
DEPTH = 3
#: A word with a digit, as in dates, amounts and identifiers.
VARIABLE = r"[^\s]*[0-9][^\s]*"
#: Words of the passages by which copied documents are recognised.
PASSAGE = 4
#: Passages that are compared for each document.
SKETCH = 64
#: Share of passages that a document must have to itself, or else it is a copy.
OWN_SHARE = 0.25
#: Leaves, or words, that fit into every task's memory; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Cut lines out of each text that recur in many documents, as they are or with some words changed.

    All rows and columns stay; only texts change, and a text may end up empty.
    Null texts and blank lines stay.  Copies and near copies of a document
    count as one document.  A short line only goes if it recurs far more often
    than its words make likely, so that "And." stays however large the corpus is.
    Columns may have any names.
    """
    texts = docs.select(F.xxhash64(text_col).alias("document"), F.col(text_col).alias("text"))
    lines = cut_lineage(_lines(texts).select("document", "line", "leaf", "short").distinct())
    counted = cut_lineage(lines.join(own_documents(texts), "document", "left_semi"))
    recurring = cut_lineage(_recurring_lines(counted, min_documents).union(_recurring_short_lines(texts, counted, min_documents))
                            .union(_recurring_templates(_lines(texts), counted, min_documents)).distinct())
    # stored, so that the join can split a text that a great many rows have
    dropped = cut_lineage(lines.join(recurring, "line", "left_semi").groupBy("document").agg(F.collect_set("line").alias("dropped")))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")).alias("r")
    joined = rows.join(dropped.alias("d"), F.xxhash64("r.text") == F.col("d.document"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains("dropped", _key(line))), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*(text.alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns))


def own_documents(texts: DataFrame) -> DataFrame:
    """Documents with enough text of their own, one of each group of near copies among them.

    Each passage belongs to one of the documents that hold it.  A near copy
    has few passages that no other document has; a document that only shares a
    notice with others keeps the rest.  The passages with the smallest hashes
    stand for all, so copies are compared by the same ones.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    passages = F.transform("words", lambda word, i: F.xxhash64(word, *(F.get("words", i + n) for n in range(1, PASSAGE))))
    sketches = cut_lineage(texts.where("text is not null").select("document", words.alias("words"))
                           .select("document", F.slice(F.sort_array(F.array_distinct(passages)), 1, SKETCH).alias("sketch")))
    owned = (sketches.select("document", F.explode("sketch").alias("passage"))
             .groupBy("passage").agg(F.min("document").alias("document")).groupBy("document").agg(F.count("*").alias("owned")))
    sizes = sketches.groupBy("document").agg(F.max(F.size("sketch")).alias("passages"))
    return owned.join(sizes, "document").where(F.col("owned") >= OWN_SHARE * F.col("passages")).select("document")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(texts: DataFrame) -> DataFrame:
    """Each line that isn't blank; longer ones have a leaf, given by the number of words and the leading ones."""
    lines = (texts.select("document", F.explode(F.split("text", "\n", -1)).alias("written"))
             .select("document", _key(F.col("written")).alias("line"), F.trim("written").alias("trimmed")).where("trimmed != ''"))
    size = F.octet_length("trimmed") - F.octet_length(F.replace("trimmed", F.lit(" "), F.lit(""))) + 1
    head = F.regexp_replace(F.substring_index("trimmed", " ", DEPTH), VARIABLE, "<*>")
    return (lines.withColumn("leaf", F.when(size >= MIN_TOKENS, F.xxhash64(size, head)))
            .withColumn("short", F.when(size < MIN_TOKENS, F.col("trimmed"))))


def _recurring_lines(counted: DataFrame, min_documents: int) -> DataFrame:
    """Lines of MIN_TOKENS words or more that recur as they are."""
    return counted.where("short is null").groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("line")


def _recurring_short_lines(texts: DataFrame, counted: DataFrame, min_documents: int) -> DataFrame:
    """Shorter lines that recur as they are, and not by chance.

    If lines were words drawn at random, a line would be expected as often as
    there are lines of its length, times the share of each of its words in the
    corpus.
    """
    short = counted.where("short is not null").groupBy("line", "short").agg(F.count("*").alias("n"))
    short = cut_lineage(short.withColumn("length", F.size(F.split("short", " "))))
    alike = short.groupBy("length").agg(F.sum("n").alias("alike"))
    often = short.where(F.col("n") >= SHORT_FACTOR * min_documents)
    written = cut_lineage(word_counts(texts, cut_lineage(_words(often.select("short"), "short").distinct())))
    total = written.agg(F.sum("written")).first()[0] or 1
    chance = (_words(often, "short").join(written, "word").groupBy("line", "n", "length")
              .agg(F.exp(F.sum(F.log(F.col("written") / total))).alias("chance")))
    return chance.join(F.broadcast(alike), "length").where(F.col("n") > ABOVE_CHANCE * F.col("alike") * F.col("chance")).select("line")


def word_counts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(word, written): how often the texts have each wanted word; all others are counted together, under null.

    A corpus has a great many different words, so they are only counted one by one if too many are wanted to look up.
    """
    words = _words(texts.select("text"), "text")
    if wanted.count() <= BROADCAST_ROWS:
        known = wanted.select("word", F.lit(True).alias("wanted"))
        words = words.join(F.broadcast(known), "word", "left").select(F.when(F.col("wanted"), F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("written"))


def _words(rows: DataFrame, text_col: str) -> DataFrame:
    """A row for each ``word`` of a text, without case and punctuation."""
    words = F.split(F.lower(text_col), f"[ {re.escape(PUNCTUATION)}]+")
    return rows.withColumn("word", F.explode(words)).where("word != ''").drop(text_col)


def _recurring_templates(lines: DataFrame, counted: DataFrame, min_documents: int) -> DataFrame:
    """Lines of templates that recur.

    Within a leaf, a word at a place is as common as the lines that have it
    there.  The words of a template are more common than those that fill its
    open places, so each line is filed under its words above every level of
    commonness.  Words with digits are always open.  At least half of the words
    after the leading ones must be fixed, so rows of figures have no template.
    """
    leaves = counted.where("leaf is not null").groupBy("leaf").agg(F.count_distinct("document").alias("n"))
    leaves = cut_lineage(leaves.where(F.col("n") >= min_documents).select("leaf"))
    leaves = F.broadcast(leaves) if leaves.count() <= BROADCAST_ROWS else leaves
    shapes = lines.select("leaf", "line", "trimmed").join(leaves, "leaf", "left_semi").distinct()
    words = F.split("trimmed", " ")
    placed = cut_lineage(
        shapes.select("leaf", "line", (F.size(words) - DEPTH).alias("places"), F.posexplode(words).alias("place", "word"))
        .where((F.col("place") >= DEPTH) & ~F.col("word").rlike("[0-9]"))
        .select("line", "leaf", "places", F.xxhash64("leaf", "place", "word").alias("word")))
    common = placed.groupBy("word").agg(F.count("*").alias("common")).where("common > 1")
    known = placed.join(common, "word").groupBy("line", "leaf", "places").agg(
        F.array_sort(F.collect_list(F.struct("word", "common"))).alias("words"))
    fixed = F.transform(F.array_distinct("words.common"), lambda level: F.transform(
        F.filter("words", lambda word: word["common"] >= level), lambda word: word["word"]))
    filed = cut_lineage(known.select("line", "leaf", "places", F.explode(fixed).alias("fixed"))
                        .where(2 * F.size("fixed") >= F.col("places")).select("line", F.xxhash64("leaf", "fixed").alias("template")))
    recurring = (filed.join(counted.select("line", "document"), "line").groupBy("template")
                 .agg(F.count_distinct("document").alias("n")).where(F.col("n") >= min_documents).select("template"))
    return filed.join(recurring, "template", "left_semi").select("line")
