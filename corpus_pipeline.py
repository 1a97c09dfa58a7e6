"""Cleans a document table and packs it into training sequences.

Each stage takes (spark, docs, data_dir) and returns the rows that the next one
works on.  All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import contamination, packing, quality, queries, simhash, templates
from riskfold.session import cut_lineage, work_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(docs, queries.table(spark, data_dir, "labels"))
    return quality.quality_score(docs, model).where("score >= 0.5").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that recur across documents; ``n_chars`` follows the text."""
    return templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; ids may repeat or be null."""
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows, shingle=3, distance=2, id_col="_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row")
    kept = rows.select("_row", "doc_id").join(groups.hint("merge"), "_row").groupBy("component_id").agg(first).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = contamination.find_passages(docs, queries.table(spark, data_dir, "benchmark"))
    return found.where("found.n_hit = 0").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks, queries.END_OF_TEXT, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", unseen_benchmarks),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each one's result written before the next reads it."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    rows = queries.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, rows, data_dir).write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}")
    return rows
