"""Test the ML models on held-out data, against simple baselines, and with injected anomalies."""

import math
import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyhouse.feeds import ACCOUNTS, CASH, TRADES
from tallyhouse.plans.models.cash_anomalies import cash_anomaly_scores
from tallyhouse.plans.models.segments import account_behaviour_segments
from tallyhouse.plans.models.trade_failure import trade_failure_model
from tests.builders import DEFAULT_TIMESTAMP, record, values, write_data
from tests.comparing import get_reference_rows

CUT_OFF = datetime(2024, 5, 15)


@pytest.fixture(scope="module")
def enough_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def compute_roc_auc(scores, labels):
    negatives = np.sort(scores[~labels])
    ranks = (
        np.searchsorted(negatives, scores[labels], "left")
        + np.searchsorted(negatives, scores[labels], "right")
    ) / 2
    return ranks.mean() / len(negatives)


def test_failure_model_auc_matches_logistic_regression_baseline(
    spark, enough_data, warehouse, tmp_path
):
    scored = {
        row.trade_id: row
        for row in trade_failure_model(spark, enough_data, warehouse.root).collect()
    }
    trades = [
        trade
        for trade in get_reference_rows("costed_trades", enough_data)
        if trade.trade_status != "CANCELLED"
    ]
    status_labels = {"FAILED": True, "COMPLETED": False, "PENDING": None}
    expected = {
        trade.trade_id: status_labels[trade.trade_status]
        for trade in trades
        if trade.trade_date >= CUT_OFF
    }
    assert {trade_id: row.failed for trade_id, row in scored.items()} == expected
    assert all(0 <= row.failure_probability <= 1 for row in scored.values())
    assert list(tmp_path.glob("warehouse/models/trade_failure/*/metadata"))

    def extract_features(trade):
        settlement_days = (trade.settlement_date - trade.trade_date.date()).days
        return [
            1,
            math.log(trade.trade_value),
            trade.trade_currency == "USD",
            settlement_days,
            trade.trade_date.hour,
            trade.direction,
        ]

    labelled = [trade for trade in trades if trade.trade_status != "PENDING"]
    x = np.array([extract_features(trade) for trade in labelled])
    y = np.array([trade.trade_status == "FAILED" for trade in labelled])
    is_train = np.array([trade.trade_date < CUT_OFF for trade in labelled])
    weights = np.zeros(6)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x[is_train] @ weights))
        weights += np.linalg.solve(
            x[is_train].T * (p * (1 - p)) @ x[is_train],
            x[is_train].T @ (y[is_train] - p),
        )
    scores = np.array(
        [
            scored[trade.trade_id].failure_probability
            for trade in labelled
            if trade.trade_date >= CUT_OFF
        ]
    )
    assert (
        compute_roc_auc(scores, y[~is_train])
        >= compute_roc_auc(x[~is_train] @ weights, y[~is_train]) - 0.01
    )


@pytest.mark.parametrize("past", [[], ["COMPLETED"], ["FAILED"]])
def test_failure_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, past
):
    trades = [record(TRADES, trade_status=status) for status in past] + [
        record(TRADES, trade_id=None, trade_date=CUT_OFF)
    ]
    (probability,) = values(
        trade_failure_model(spark, write_data(tmp_path, {TRADES: trades})),
        "failure_probability",
    )
    assert 0 <= probability <= 1


def squared_distances(points, segments):
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_restarts(
    spark, enough_data, warehouse, tmp_path
):
    accounts = account_behaviour_segments(spark, enough_data, warehouse.root).collect()
    trades_by_account = defaultdict(list)
    for trade in get_reference_rows("costed_trades", enough_data):
        if trade.trade_status == "COMPLETED":
            trades_by_account[trade.account_id].append(trade)
    assert len(accounts) == len(trades_by_account)
    for account, trades in (
        (row, trades_by_account[row.account_id]) for row in accounts
    ):
        assert (account.trades, account.securities) == (
            len(trades),
            len({trade.security_id for trade in trades}),
        )
        assert account.mean_log_size == pytest.approx(
            np.mean([math.log(trade.trade_value) for trade in trades])
        )
        assert account.sell_share == pytest.approx(
            np.mean([trade.direction < 0 for trade in trades])
        )

    points = np.array(
        [
            [
                math.log(row.trades),
                math.log(row.securities),
                row.mean_log_size,
                row.sell_share,
            ]
            for row in accounts
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    rng = np.random.default_rng(0)
    baseline_inertias = []
    for _ in range(10):
        distances = ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2).sum(
            axis=2
        )
        for _ in range(100):
            distances = squared_distances(points, distances.argmin(axis=1))
        baseline_inertias.append(distances.min(axis=1).sum())
    segments = np.array([account.segment for account in accounts])
    distances = squared_distances(points, segments)
    assert set(segments) == set(range(5))
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert distances[np.arange(len(points)), segments].sum() <= 1.15 * min(
        baseline_inertias
    )
    (model_path,) = tmp_path.glob("warehouse/models/segments/*")
    assert len(PipelineModel.load(str(model_path)).stages[-1].clusterCenters()) == 5


def test_accounts_with_identical_features_share_one_segment(spark, tmp_path):
    trades = [record(TRADES, trade_id=key, account_id=key) for key in "abc"]
    assert values(
        account_behaviour_segments(spark, write_data(tmp_path, {TRADES: trades})),
        "segment",
    ) == [0, 0, 0]


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    rng = random.Random(8)
    normal = [
        {
            "account_id": account,
            "amount": round(base_amount * rng.uniform(0.8, 1.2)),
            "transaction_date": DEFAULT_TIMESTAMP + timedelta(days=day),
        }
        for account, base_amount in (
            ("small", 100),
            ("large", 100_000),
            ("closed", 100),
        )
        for day in range(200)
    ]
    anomalies = {
        "UNUSUAL_AMOUNT": {"account_id": "small", "amount": 100_000},
        "UNUSUAL_TIME": {
            "account_id": "small",
            "transaction_date": datetime(2024, 3, 10, 2, 30),
        },
        "UNUSUAL_CURRENCY": {"account_id": "large", "currency": "JPY"},
        "UNUSUAL_TYPE": {"account_id": "large", "transaction_type": "WITHDRAWAL"},
        "ACCOUNT_NOT_OPEN": {
            "account_id": "closed",
            "transaction_date": datetime(2025, 1, 2, 9),
        },
    }
    overrides = (
        {f"R{index}": row for index, row in enumerate(normal)}
        | anomalies
        | {"new": {"account_id": "new"}}
    )
    cash = [
        record(CASH, cash_transaction_id=ref, reference_number=ref, **row)
        for ref, row in overrides.items()
    ]
    accounts = [record(ACCOUNTS, account_id="closed", closed_date=date(2024, 12, 31))]
    scores = cash_anomaly_scores(
        spark, write_data(tmp_path, {CASH: cash, ACCOUNTS: accounts})
    )
    ranked = values(
        scores, "anomaly_rank", "reference_number", "main_reason", "anomaly_score"
    )
    assert {(ref, reason) for _, ref, reason, _ in ranked[: len(anomalies)]} == {
        (ref, ref) for ref in anomalies
    }
    assert len(ranked) == len(cash) and all(score >= 0 for *_, score in ranked)
