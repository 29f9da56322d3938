"""Walk-forward backtesting with monthly retraining."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paysift.functions.fraud import is_fraud
from paysift.functions.times import truncate_to_month
from paysift.models.baseline import REPORT_FILE
from paysift.models.logistic import (
    FEATURES,
    TrainingSet,
    count_cases,
    logistic,
    with_features,
)
from paysift.operators.features import LABEL_DELAY
from paysift.operators.lookups import prepare_lookup
from paysift.sources.storage import Storage, run_in_parallel, join_path
from paysift.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


def monthly_backtest(
    payments: DataFrame, folder: str, label_delay: timedelta = LABEL_DELAY
) -> DataFrame:
    """Score each month's labelled payments with a model fitted on the labels available at the start of that month.

    Months whose training data lacks either class are skipped. Each month's model and a report of its
    precision, recall and F3 are saved in ``folder``. The payments are scanned twice, regardless of the
    number of months.
    """
    spark = payments.sparkSession
    tx_time = col("tx_datetime")
    labelled = payments.dropna(subset=["tx_datetime", "tx_fraud_scenario"]).withColumns(
        {
            "month_start": truncate_to_month(tx_time),
            "month_known": truncate_to_month(tx_time + lit(label_delay)),
        }
    )
    cases = count_cases(labelled, "month_start", "month_known")
    months = sorted(
        row.month_start for row in cases.select("month_start").distinct().collect()
    )

    def backtest_month(month: date) -> tuple[tuple, dict] | None:
        training = TrainingSet(cases.filter(col("month_known") < month))
        if not training.has_both_classes:
            return None
        model = training.with_threshold(training.fit())
        model.save(spark, join_path(folder, f"{month:%Y-%m}.json"))
        report = {
            "month_start": month.isoformat(),
            **model.evaluate(cases.filter(col("month_start") == month)),
        }
        log.info("Backtest: %s", report)
        return (
            month,
            training.n_rows,
            model.intercept,
            *(model.weights[name] for name in FEATURES),
        ), report

    results = [
        result
        for result in run_in_parallel(spark, backtest_month, months)
        if result is not None
    ]
    Storage(spark).create_document(
        join_path(folder, REPORT_FILE), [report for _, report in results]
    )

    weight_cols = {name: f"{name}_weight" for name in FEATURES}
    schema = "month_start date, n_train bigint, intercept double, " + ", ".join(
        f"{c} double" for c in weight_cols.values()
    )
    models = create_local_dataframe(spark, [model for model, _ in results], schema)
    probability = logistic(
        col("intercept"), {name: col(column) for name, column in weight_cols.items()}
    )
    return (
        with_features(labelled)
        .join(prepare_lookup(models), "month_start")
        .withColumns({"is_fraud": is_fraud(), "probability": probability})
        .select("month_start", "n_train", *payments.columns, "is_fraud", "probability")
    )
