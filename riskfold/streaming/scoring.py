"""Score applications as they arrive with a default model trained once.

The model (encoder state plus MLlib boosted trees, positives weighted by the
class ratio) is fitted on the whole training table and saved; later runs load
it.  Each micro-batch replaces the folder of its batch id, so a batch that is
repeated after a stop writes the same rows again: every application id lands
once, and its probability is what the same model gives it in batch.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import models, split
from riskfold.sources.tables import KEY, LABEL, SCHEMAS


def _encoder_path(model_dir: str) -> str:
    return f"{model_dir}/encoder.json"


def save_encoder(enc: models.ApplicantEncoder, spark: SparkSession, model_dir: str) -> None:
    state = {"exclude": list(enc.exclude), "sentinel_column": enc.sentinel_column, "means": enc.means,
             "sentinel": None if enc.sentinel is None else float(enc.sentinel),
             "numeric": enc.numeric, "flags": enc.flags, "text": enc.text}
    enc.levels.write.mode("overwrite").parquet(f"{model_dir}/levels")
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode(
        "overwrite").text(_encoder_path(model_dir))


def load_encoder(spark: SparkSession, model_dir: str) -> models.ApplicantEncoder:
    state = json.loads(spark.read.text(_encoder_path(model_dir)).collect()[0][0])
    return models.ApplicantEncoder(**state, levels=spark.read.parquet(f"{model_dir}/levels"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def fit_default_model(spark: SparkSession, train: DataFrame, model_dir: str):
    """Fit once and save; when a saved model exists, load it instead."""
    if _exists(spark, f"{model_dir}/gbt") and _exists(spark, _encoder_path(model_dir)):
        return load_encoder(spark, model_dir), GBTClassificationModel.load(f"{model_dir}/gbt")
    enc = models.ApplicantEncoder(exclude=[KEY, LABEL]).fit(train)
    weighted = models.positive_row_weight(train, LABEL, split.positive_weight_value(train, LABEL))
    x = enc.transform(weighted, keep=[KEY, LABEL, "WEIGHT"])
    model = models.boosted(LABEL, "WEIGHT", seed=0).fit(x)
    model.write().overwrite().save(f"{model_dir}/gbt")
    save_encoder(enc, spark, model_dir)
    return enc, model


def score_stream(spark: SparkSession, train: DataFrame, landing_dir: str, state_dir: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Score every application file in ``landing_dir``; return all scores written so far."""
    enc, model = fit_default_model(spark, train, f"{state_dir}/model")
    stream = (spark.readStream.schema(SCHEMAS["application_test"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _scored(enc, model, batch).write.mode("overwrite").parquet(f"{state_dir}/scores/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{state_dir}/scores").drop("batch")


def _scored(enc: models.ApplicantEncoder, model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return models.score(model, enc.transform(rows), keep=[KEY]).select(KEY, "PROBABILITY")


def batch_scores(spark: SparkSession, train: DataFrame, test: DataFrame, state_dir: str) -> DataFrame:
    """The same model applied to a whole table, for comparison with the stream."""
    enc, model = fit_default_model(spark, train, f"{state_dir}/model")
    return _scored(enc, model, test)

