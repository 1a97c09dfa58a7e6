"""One row of each group of near duplicates stays, whatever the ids are."""

from __future__ import annotations

import corpus_pipeline


def test_repeated_and_missing_ids(spark):
    # invented texts
    fox, ship = "a red fox went over the hill at night", "ships sail far and never come home again"
    docs = spark.createDataFrame([(7, fox), (7, fox), (9, fox), (None, ship), (None, ship)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(kept.collect(), key=lambda r: r["text"]) == [(7, fox), (None, ship)]
