"""Anomaly detection for cash transactions using per-account baselines.

Baselines use leave-one-out statistics, so an outlier cannot mask itself. Accounts with little history are
smoothed towards their peer group (accounts of the same type). All statistics are sums or counts, so they can be
partially aggregated and high-volume accounts do not cause skewed tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    hour,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from tallyhouse.feeds import ACCOUNTS, CASH
from tallyhouse.functions import alias_columns
from tallyhouse.functions.cleaning import UNKNOWN
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.ordered import with_rank
from tallyhouse.plans.inputs import valid
from tallyhouse.session import checkpoint

# Weight of the peer-group prior, as an equivalent number of the account's own transactions.
_PEER_WEIGHT = 5

# Added to the variance of log amounts: a constant floor, plus a term that shrinks as the sample size grows.
_MIN_VARIANCE = 0.01
_SINGLE_SAMPLE_VARIANCE = 4.0

# Maps each anomaly reason to the categorical feature that is scored for rarity.
_FEATURE_BY_REASON = {
    "UNUSUAL_TYPE": "transaction_type",
    "UNUSUAL_CURRENCY": "currency",
    "UNUSUAL_TIME": "quarter_of_day",
}
_CATEGORICAL_FEATURES = [*_FEATURE_BY_REASON.values(), "not_open"]
_GROUP_COLUMNS = ["account_type", *_CATEGORICAL_FEATURES]

_OUTPUT_COLUMNS = [
    "reference_number",
    "cash_transaction_id",
    "account_id",
    "transaction_date",
    "transaction_type",
    "currency",
    "amount",
]


def cash_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank valid cash transactions that have an account id and a timestamp, for compliance review.

    `anomaly_score` sums the negative log-likelihoods of: an amount above the `usual_amount` for the account, type
    and currency; the type, currency and time of day; and the account not being open. `main_reason` identifies
    the largest component, and `anomaly_rank` 1 is the most anomalous transaction.
    """
    transactions = checkpoint(
        _add_features(valid(spark, data_dir, CASH), valid(spark, data_dir, ACCOUNTS))
    )
    scores = {
        reason: _rarity_score(feature) for reason, feature in _FEATURE_BY_REASON.items()
    } | {
        "UNUSUAL_AMOUNT": _amount_anomaly_score(),
        "ACCOUNT_NOT_OPEN": when(
            col("not_open"), -log(_peer_frequency("not_open"))
        ).otherwise(0.0),
    }
    top_score = greatest(
        *(
            struct(*alias_columns(surprise=col(reason), reason=lit(reason)))
            for reason in scores
        )
    )
    scored = (
        transactions.join(
            _build_baselines(transactions), ["account_id", *_GROUP_COLUMNS]
        )
        .withColumns(scores)
        .select(
            *_OUTPUT_COLUMNS,
            *alias_columns(
                usual_amount=F.round(exp(_leave_one_out_mean("size")), 2),
                anomaly_score=F.round(sum(map(col, scores)), 6),
                main_reason=top_score["reason"],
            ),
        )
    )
    return with_rank(scored, "anomaly_rank", "anomaly_score", ["reference_number"])


def _add_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the categorical features and the log amount (`size`) to each transaction."""
    day = to_calendar_date("transaction_date")
    log_amount = log("amount")
    return (
        transactions.dropna(subset=["account_id", "transaction_date"])
        .join(
            accounts.select("account_id", "account_type", "opened_date", "closed_date"),
            "account_id",
            "left",
        )
        .select(
            *_OUTPUT_COLUMNS,
            *alias_columns(
                account_type=coalesce("account_type", lit(UNKNOWN)),
                quarter_of_day=floor(hour("transaction_date") / 6),
                not_open=coalesce(
                    (day < col("opened_date")) | (day > col("closed_date")), lit(False)
                ),
                size=log_amount,
                squared_size=log_amount * log_amount,
            ),
        )
    )


def _build_baselines(transactions: DataFrame) -> DataFrame:
    """Compute account totals (`own`) and peer-group totals (`peers`) per account and feature combination."""
    sums = [F.sum(name).alias(name) for name in ("movements", "size", "squared_size")]
    account_stats = (
        transactions.withColumn("movements", lit(1))
        .groupBy("account_id", *_GROUP_COLUMNS)
        .agg(*sums)
    )
    peer_stats = account_stats.groupBy(*_GROUP_COLUMNS).agg(*sums)
    return _add_group_totals(account_stats, "account_id", "own").join(
        _add_group_totals(peer_stats, "account_type", "peers"), _GROUP_COLUMNS
    )


def _add_group_totals(stats: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add a struct of totals per `group_col`. The input is pre-aggregated, so window partitions stay small.

    `all` counts the group's transactions, and each feature's field counts those sharing the row's value for it.
    `alike` counts those with the same type and currency, over which `size` and `squared_size` are also summed.
    """

    def sum_over_group(value_col: str, extra_keys: Sequence[str] = ()) -> Column:
        return F.sum(value_col).over(Window.partitionBy(group_col, *extra_keys))

    amount_keys = ("transaction_type", "currency")
    totals = struct(
        *alias_columns(
            all=sum_over_group("movements"),
            alike=sum_over_group("movements", amount_keys),
        ),
        *alias_columns(
            size=sum_over_group("size", amount_keys),
            squared_size=sum_over_group("squared_size", amount_keys),
        ),
        *(
            sum_over_group("movements", [feature]).alias(feature)
            for feature in _CATEGORICAL_FEATURES
        ),
    )
    return (
        stats.repartition(group_col)
        .withColumn(output_col, totals)
        .drop("movements", "size", "squared_size")
    )


def _smoothed_mean(
    account_sum: Column, account_count: Column, peer_mean: Column
) -> Column:
    return (account_sum + _PEER_WEIGHT * peer_mean) / (account_count + _PEER_WEIGHT)


def _leave_one_out_mean(value_col: str) -> Column:
    """Return the smoothed mean over other transactions of the same type and currency, or null if there are none."""
    peer_mean = try_divide(
        col(f"peers.{value_col}") - col(value_col), col("peers.alike") - 1
    )
    return _smoothed_mean(
        col(f"own.{value_col}") - col(value_col), col("own.alike") - 1, peer_mean
    )


def _amount_anomaly_score() -> Column:
    """Score amounts above the baseline, assuming log amounts are normally distributed. Other amounts score 0."""
    mean = _leave_one_out_mean("size")
    variance_smoothing = _MIN_VARIANCE + try_divide(
        lit(_SINGLE_SAMPLE_VARIANCE), col("peers.alike") - 1
    )
    variance = _leave_one_out_mean("squared_size") - mean * mean + variance_smoothing
    return when(
        col("size") > mean, (col("size") - mean) ** 2 / (2 * variance)
    ).otherwise(0.0)


def _peer_frequency(feature: str) -> Column:
    return col(f"peers.{feature}") / col("peers.all")


def _rarity_score(feature: str) -> Column:
    """Return the negative log-likelihood of a feature value, given the account's other transactions."""
    return -log(
        _smoothed_mean(
            col(f"own.{feature}") - 1, col("own.all") - 1, _peer_frequency(feature)
        )
    )
