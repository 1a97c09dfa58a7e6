"""Jobs that train, score and evaluate default classifiers on the training table.

The training/holdout split is the seeded hash split (seed 1).  The encoder
(flags, drop-first indicators, mean fill, placeholder blanking) is fitted on
training-split rows only and applied unchanged to holdout rows; the key is
never a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import models, scorecard, split, woe
from riskfold.operators.metrics import calibration, grouped_auc
from riskfold.plans.common import test_table, train_table
from riskfold.session import cut_lineage, job_dir
from riskfold.sources.tables import KEY, LABEL

SEED = 1
MODEL_SEED = 0


def split_training(spark: SparkSession, data_dir: str, seed: int = SEED):
    """(training-split rows, holdout rows) of application_train."""
    rows = split.holdout_split(train_table(spark, data_dir), KEY, seed)
    return (rows.where(F.col("SPLIT") == "train").drop("SPLIT"),
            rows.where(F.col("SPLIT") == "holdout").drop("SPLIT"))


def encoded_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored vectors of (training-split rows, holdout rows), which all classifiers share."""
    tr, ho = split_training(spark, data_dir)
    enc = models.ApplicantEncoder(exclude=[KEY, LABEL]).fit(tr)
    return enc.transform(tr, keep=[KEY, LABEL]), enc.transform(ho, keep=[KEY, LABEL])


def _weighted(x_tr: DataFrame, weighting: str) -> DataFrame:
    if weighting == "balanced":
        return split.balanced_weights(x_tr, LABEL)
    return models.positive_row_weight(x_tr, LABEL, split.positive_weight_value(x_tr, LABEL))


def _fit(kind: str, x_tr: DataFrame):
    if kind == "logistic":
        return models.logistic(LABEL, "WEIGHT", x_tr.count()).fit(x_tr)
    if kind == "forest":
        return models.forest(LABEL, "WEIGHT", MODEL_SEED).fit(x_tr)
    return models.boosted(LABEL, "WEIGHT", MODEL_SEED).fit(x_tr)


WEIGHTING = {"logistic": "balanced", "forest": "balanced", "boosted": "positive"}


def holdout_scores(x_tr: DataFrame, x_ho: DataFrame, kind: str) -> DataFrame:
    out = models.score(_fit(kind, _weighted(x_tr, WEIGHTING[kind])), x_ho, keep=[KEY, LABEL])
    return out.select(KEY, F.col(LABEL).cast("int"), "PROBABILITY", "PREDICTION")


def logistic_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted L2 logistic regression (C = 1) scoring every holdout application."""
    return holdout_scores(*encoded_parts(spark, data_dir), "logistic")


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest of ten deep trees scoring every holdout application."""
    return holdout_scores(*encoded_parts(spark, data_dir), "forest")


def boosted_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, positives weighted by the class ratio, scoring every holdout application."""
    return holdout_scores(*encoded_parts(spark, data_dir), "boosted")


def _scores_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores of the three classifiers, each fitted once on the training split and applied once."""
    encoded = encoded_parts(spark, data_dir)
    parts = [holdout_scores(*encoded, kind).withColumn("MODEL", F.lit(kind)) for kind in WEIGHTING]
    return cut_lineage(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed default rate per score decile of each classifier on the holdout rows."""
    return calibration(_scores_by_model(spark, data_dir), "MODEL", KEY, "PROBABILITY", LABEL)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy and AUC of the three classifiers."""
    scored = _scores_by_model(spark, data_dir)
    acc = scored.groupBy("MODEL").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.avg((F.col("PREDICTION") == F.col(LABEL)).cast("double")).alias("ACCURACY"))
    auc = grouped_auc(scored, ["MODEL"], "PROBABILITY", LABEL).select("MODEL", "AUC")
    return acc.join(auc, "MODEL").select("MODEL", F.col("ROWS").cast("bigint"), "ACCURACY", "AUC")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training-split application predicted by a logistic model fitted on the other folds."""
    tr, _ = split_training(spark, data_dir)
    enc = models.ApplicantEncoder(exclude=[KEY, LABEL]).fit(tr)
    folded = split.stratified_folds(tr, KEY, LABEL, 3, SEED)
    x = enc.transform(folded, keep=[KEY, LABEL, "FOLD"])
    parts = []
    for f in (1, 2, 3):
        fit_rows = split.balanced_weights(x.where(F.col("FOLD") != f), LABEL)
        model = models.logistic(LABEL, "WEIGHT", fit_rows.count()).fit(fit_rows)
        parts.append(models.score(model, x.where(F.col("FOLD") == f), keep=[KEY, "FOLD", LABEL]))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(KEY, F.col("FOLD").cast("int"), F.col(LABEL).cast("int"), "PREDICTION")


def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per bin of the selected features.

    Writes every test application's log-odds, and the scorecard with the bins' edges, to the job's folder.
    """
    tr, _ = split_training(spark, data_dir)
    card, coefficients = scorecard.fit_scorecard(tr, woe.woe_table(tr, LABEL, [KEY], edges=True), LABEL)
    card = cut_lineage(card)
    scores = scorecard.log_odds(test_table(spark, data_dir), card, coefficients, KEY)
    folder = job_dir(spark, "credit_scorecard")
    scores.write.mode("overwrite").parquet(f"{folder}/test_scores")
    card.write.mode("overwrite").parquet(f"{folder}/scorecard")
    return card.drop(*woe.EDGES)
