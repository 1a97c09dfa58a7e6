"""Classifier jobs: properties of their outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskfold.plans import applications, modeling


@pytest.mark.parametrize("job", ["logistic_holdout_scores", "boosted_holdout_scores"])
def test_holdout_scores(spark, sf001, job):
    out = getattr(modeling, job)(spark, sf001)
    holdout = applications.holdout_split(spark, sf001).where(F.col("SPLIT") == "holdout")
    assert out.count() == holdout.count() == out.select("SK_ID_CURR").distinct().count()
    assert out.join(holdout, "SK_ID_CURR", "left_anti").count() == 0
    assert out.where((F.col("PROBABILITY") < 0) | (F.col("PROBABILITY") > 1)).count() == 0
    assert out.where(F.col("PREDICTION") != (F.col("PROBABILITY") >= 0.5).cast("int")).count() == 0
    again = getattr(modeling, job)(spark, sf001)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_out_of_fold_predicts_each_row_once(spark, sf001):
    out = modeling.out_of_fold_predictions(spark, sf001)
    folds = applications.stratified_folds(spark, sf001)
    assert out.count() == folds.count() == out.select("SK_ID_CURR").distinct().count()
    assert out.join(folds, ["SK_ID_CURR", "FOLD"], "left_anti").count() == 0


def test_models_beat_chance_at_scale(spark, data_root):
    out = modeling.holdout_evaluation(spark, f"{data_root}/sf0.1").collect()
    assert {r["MODEL"] for r in out} == {"logistic", "forest", "boosted"}
    assert len({r["ROWS"] for r in out}) == 1
    for r in out:
        assert 0 <= r["ACCURACY"] <= 1
        assert r["AUC"] >= 0.6, r
