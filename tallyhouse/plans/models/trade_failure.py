"""Predict trade failures so that the operations team can review at-risk trades early."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    hour,
    isnotnull,
    lit,
    log,
    minute,
    when,
)

from tallyhouse.feeds import TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import is_sell, trade_value
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.plans.inputs import open_warehouse, valid
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.core import Run

# Trades executed at or after this hour leave little time for confirmation before market close.
_LATE_SESSION_START_HOUR = 15.5


def trade_features() -> Column:
    """Build the feature vector. All features are known at execution time, which prevents target leakage."""
    days_to_settle = datediff("settlement_date", to_calendar_date("trade_date"))
    time_of_day = hour("trade_date") + minute("trade_date") / 60
    features = (
        log(trade_value()),
        col("trade_currency") == "USD",
        days_to_settle,
        days_to_settle == 0,
        time_of_day,
        time_of_day >= _LATE_SESSION_START_HOUR,
        is_sell(),
    )
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def score_trades(trades: DataFrame, model_dir: str) -> DataFrame:
    """Add `failure_probability` using a saved model. Requires a `features` column built by `trade_features`."""
    scored = LogisticRegressionModel.load(model_dir).transform(trades)
    return scored.select(
        *trades.columns, vector_to_array("probability")[1].alias("failure_probability")
    )


def trade_failure_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_cutoff: date = date(2024, 5, 15),
) -> DataFrame:
    """Train and save a logistic regression on trades before `train_cutoff`, then score trades from that date on.

    `failed` is null for pending trades. If the training set is empty, every trade scores 0.5.
    """
    status = col("trade_status")
    trades = checkpoint(
        valid(spark, data_dir, TRADES)
        .filter(status.isin("FAILED", "COMPLETED", "PENDING"))
        .select(
            "trade_id",
            *alias_columns(
                failed=when(status != "PENDING", status == "FAILED"),
                is_past=to_calendar_date("trade_date") < lit(train_cutoff),
                features=trade_features(),
            ),
        )
    )
    training_set = trades.filter(col("is_past") & isnotnull("failed")).withColumn(
        "label", col("failed").cast("double")
    )
    scoring_set = trades.filter(~col("is_past"))
    if training_set.isEmpty():
        return scoring_set.select(
            "trade_id", "failed", lit(0.5).alias("failure_probability")
        )
    model_dir = f"{open_warehouse(spark, warehouse_dir).path('models.trade_failure')}/{Run().id}"
    LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_set).save(model_dir)
    return score_trades(scoring_set, model_dir).select(
        "trade_id", "failed", "failure_probability"
    )
