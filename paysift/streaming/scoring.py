"""Score the payment stream with a saved model."""

from pyspark.sql import DataFrame

from paysift.functions.fraud import is_fraud
from paysift.models.logistic import FraudModel
from paysift.sources.storage import join_path, literal_path
from paysift.streaming.job import StreamJob, build_parquet_writer


def fraud_scoring(payments: DataFrame, model_path: str, folder: str) -> StreamJob:
    """Append each incoming payment, with its fraud probability, to the Parquet table ``<folder>/table``."""
    spark = payments.sparkSession
    scored_df = (
        FraudModel.load(spark, model_path)
        .score(payments)
        .withColumn("is_fraud", is_fraud())
    )
    return StreamJob(
        [build_parquet_writer(scored_df, folder, "table")],
        lambda: spark.read.schema(scored_df.schema).parquet(
            literal_path(join_path(folder, "table"))
        ),
    )
