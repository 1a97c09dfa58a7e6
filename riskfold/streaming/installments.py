"""Per-applicant instalment means kept current while payment rows stream in.

The running state is Structured Streaming's own: a streaming ``groupBy`` of
row counts, non-NULL counts and sums per applicant, checkpointed with the
query's progress.  Every micro-batch emits the applicants whose totals
changed; ``foreachBatch`` writes them to ``updates/batch=<id>``, overwriting
that folder if the batch is replayed after a failure, so each source row is
counted exactly once across stops and restarts.  The current feature table is
the latest update per applicant.  Sums are partially aggregated inside each
micro-batch before the shuffle, so the hot applicant costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.rollup import numeric_columns
from riskfold.sources.tables import KEY, SCHEMAS, nan_to_null

TABLE = "installments_payments"
PREFIX = "INSTA_"
IDS = ["SK_ID_PREV"]


def _value_columns() -> list[str]:
    schema = SCHEMAS[TABLE]
    return [f.name for f in schema.fields if f.name not in (KEY, *IDS)
            and f.dataType.typeName() in ("double", "long", "integer")]


def running_totals(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: rows, non-NULL counts and sums per applicant."""
    cols = numeric_columns(stream, [KEY, *IDS])
    x = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    return stream.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("INSTA_ROWS"),
        *[F.count(x[c]).alias(f"_n_{c}") for c in cols],
        *[F.sum(x[c]).alias(f"_s_{c}") for c in cols])


def run(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> None:
    """Process every file now in ``landing_dir`` in micro-batches, then stop.

    ``state_dir`` holds the checkpoint (progress and state) and the updates;
    rerunning after new files land continues from the checkpoint.
    """
    stream = (spark.readStream.schema(SCHEMAS[TABLE]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    totals = running_totals(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/updates/batch={batch_id}")

    query = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The feature table: each applicant's latest totals turned into means (0 when all NULL)."""
    cols = _value_columns()
    updates = spark.read.parquet(f"{state_dir}/updates")
    latest = updates.groupBy(KEY).agg(
        F.max_by(F.struct(*[c for c in updates.columns if c not in (KEY, "batch")]), "batch").alias("t"))
    means = [F.coalesce(F.try_divide(F.col(f"t._s_{c}"), F.col(f"t._n_{c}")), F.lit(0.0))
             .cast("double").alias(PREFIX + c) for c in cols]
    return latest.select(KEY, F.col("t.INSTA_ROWS").cast("bigint").alias("INSTA_ROWS"), *means)


def stream_installment_features(spark: SparkSession, landing_dir: str, state_dir: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Run the stream over ``landing_dir`` and return the current feature table."""
    run(spark, landing_dir, state_dir, files_per_batch)
    return current_features(spark, state_dir)
