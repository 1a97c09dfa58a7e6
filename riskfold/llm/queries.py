"""The text operators applied to whole tables, each with its production settings.

Every function takes (spark, data_dir) and reads one Parquet table per name
from that folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import (contamination, language_model, middle, mixture, packing, personal, quality, search, shards,
                          simhash, templates, urls, vector_codes)
from riskfold.session import cut_lineage

#: URL rules: verdict, host with its subdomains, path prefix.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SHARDS = 16
END_OF_TEXT = 2
SEQUENCE_TOKENS = 1024
#: The special token of byte_bpe_50k.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors closest in inner product to every fiftieth one, on a 1/256 grid."""
    vectors = _on_grid(table(spark, data_dir, "embeddings"), 256).select("vec_id", "vector")
    return search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def _on_grid(embeddings: DataFrame, scale: int) -> DataFrame:
    """Rows with a finite embedding, as a ``vector`` of whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(finite).withColumn("vector", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal size, one byte added per document."""
    sized = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shards.balanced_shards(sized, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-word passages of benchmark items in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, data_dir, "benchmark")).select("doc_id", "found.*")
    named = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(named, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(table(spark, data_dir, "documents"), ranks, END_OF_TEXT, SEQUENCE_TOKENS,
                                  keep_ids=False, special=SPECIAL_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers of every document; the counts and the digest cover undisguised ones."""
    found = personal.find_personal(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.rules_table(spark, URL_RULES)).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return templates.drop_recurring_lines(table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = _fold(5)
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return quality.quality_score(docs, model).select(
        "doc_id", _fold(3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codes of sixteen entries each, with its error and that of its label."""
    vectors = _on_grid(table(spark, data_dir, "embeddings"), 4096).select("vec_id", "label", "vector")
    coded, books = vector_codes.compress(vectors, parts=8, entries=16, rounds=6)
    coded = cut_lineage(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def middle_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents in fill-in-the-middle form, with digests of the output and of the text rebuilt from it."""
    docs = middle.fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    back = middle.restored(F.col("output"), F.col("form"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources with weights 1, 2 and 3 by turns."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    mixed = mixture.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", words.alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    return quality.learn_quality(docs, labels.where(~_fold(3)))


def _fold(folds: int) -> Column:
    """Whether a document is held out, by a checksum of its id; one without an id isn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))
