"""Validate results that SQL cannot express against a Python reference, a defining equation, or an error bound."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from tallyhouse.feeds import CUSTOMERS, FEEDS, PRICES, SECURITIES
from tallyhouse.plans.compliance.identity import customer_identity_clusters
from tallyhouse.plans.inputs import AS_OF
from tallyhouse.plans.markets.prices import bond_yield_to_maturity
from tallyhouse.plans.monitoring.profiling import (
    approx_active_accounts,
    approx_trade_size_quantiles,
    feed_column_profile,
)
from tallyhouse.plans.portfolio.cost_basis import moving_average_cost
from tallyhouse.plans.portfolio.performance import money_weighted_return
from tests.builders import record, values, write_data
from tests.comparing import get_reference_rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_data(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("scattered")
    return request.getfixturevalue(request.param)


def get_completed_trades(data_dir):
    return [
        trade
        for trade in get_reference_rows("costed_trades", data_dir)
        if trade.trade_status == "COMPLETED"
    ]


def test_moving_average_cost_matches_sequential_reference(spark, any_data):
    actual = {
        row.trade_id: row for row in moving_average_cost(spark, any_data).collect()
    }
    trades = sorted(
        (trade for trade in get_completed_trades(any_data) if trade.trade_id),
        key=lambda trade: (trade.trade_date, trade.trade_id),
    )
    positions = defaultdict(lambda: (0, None))
    for trade in trades:
        position_key = (trade.account_id, trade.security_id, trade.trade_currency)
        held_qty, avg_cost = positions[position_key]
        if trade.trade_type == "BUY":
            avg_cost = (held_qty * (avg_cost or 0) + trade.trade_value) / (
                held_qty + trade.quantity
            )
        held_qty, oversold_qty = max(held_qty + trade.signed_quantity, 0), max(
            -held_qty - trade.signed_quantity, 0
        )
        positions[position_key] = (held_qty, avg_cost if held_qty else None)
        row = actual.pop(trade.trade_id)
        assert (row.held_quantity, row.oversold_quantity) == (held_qty, oversold_qty)
        assert row.average_cost == (
            pytest.approx(float(avg_cost), rel=1e-11) if held_qty else None
        )
    assert not actual


def test_identity_clusters_match_reference_connected_components(spark, any_data):
    rules = {
        "email": "INVALID_EMAIL",
        "phone_number": "INVALID_PHONE",
        "tax_identifier": "INVALID_TAX_ID",
    }
    customers = [
        row
        for row in get_reference_rows("judged_customers", any_data)
        if row.customer_id is not None
    ]
    labels, ids_by_identifier = {
        row.customer_id: row.customer_id for row in customers
    }, defaultdict(set)
    for row in customers:
        for column, rule in rules.items():
            if dict(row.passes)[rule]:
                ids_by_identifier[column, getattr(row, column)].add(row.customer_id)
    while unmerged_groups := [
        ids
        for ids in ids_by_identifier.values()
        if len({labels[member] for member in ids}) > 1
    ]:
        for ids in unmerged_groups:
            labels |= dict.fromkeys(ids, min(labels[member] for member in ids))
    sizes = Counter(labels.values())
    actual = values(
        customer_identity_clusters(spark, any_data),
        "customer_id",
        "cluster_id",
        "cluster_size",
    )
    assert actual == sorted(
        (customer_id, cluster_id, sizes[cluster_id])
        for customer_id, cluster_id in labels.items()
    )


def test_shared_invalid_identifiers_do_not_link_customers(spark, tmp_path):
    customers = [
        record(
            CUSTOMERS,
            customer_id=customer_id,
            email="none",
            phone_number="0",
            tax_identifier=None,
        )
        for customer_id in "ab"
    ]
    clusters_df = customer_identity_clusters(
        spark, write_data(tmp_path, {CUSTOMERS: customers})
    )
    assert values(clusters_df, "cluster_id", "cluster_size") == [("a", 1), ("b", 1)]


def test_bond_present_value_at_yield_matches_price(spark, any_data):
    actual = {
        row.security_id: row
        for row in bond_yield_to_maturity(spark, any_data).collect()
    }
    quotes = {
        row.security_id: row for row in get_reference_rows("latest_prices", any_data)
    }
    for bond in get_reference_rows("valid_securities", any_data):
        quote, coupon = quotes.get(bond.security_id), float(bond.coupon_rate or 0) / 100
        if (
            bond.security_type != "BOND"
            or coupon < 0
            or not quote
            or quote.price_date >= bond.maturity_date
        ):
            continue
        payment_times = [
            days / 365
            for days in range((bond.maturity_date - quote.price_date).days, 0, -365)
        ]
        cash_flows = [
            (payment_times[0], 1),
            *((years, coupon) for years in payment_times),
        ]
        row, price = actual.pop(bond.security_id), float(
            quote.adjusted_close_price / bond.face_value
        )
        rate_bounds = (
            (-0.9, 10)
            if row.yield_to_maturity is None
            else (row.yield_to_maturity - 1e-10, row.yield_to_maturity + 1e-10)
        )
        max_pv, min_pv = (
            sum(amount / (1 + rate) ** years for years, amount in cash_flows)
            for rate in rate_bounds
        )
        assert row.payments == len(payment_times)
        assert (min_pv <= price <= max_pv) == (row.yield_to_maturity is not None)
    assert not actual


def test_yield_to_maturity_for_standard_and_extreme_bonds(spark, tmp_path):
    bonds = {
        "par": (5, 100, 2026),
        "zero": (None, 100, 2026),
        "cheap": (5, "0.01", 2025),
        "endless": (5, 100, 9999),
    }
    securities, prices = [], []
    for name, (coupon, price, year) in bonds.items():
        terms = {
            "security_type": "BOND",
            "face_value": 100,
            "coupon_rate": coupon,
            "maturity_date": date(year, 3, 4),
        }
        securities.append(
            record(SECURITIES, security_id=name, isin_code=f"XS{name:0>9}", **terms)
        )
        prices.append(
            record(PRICES, price_id=name, security_id=name, adjusted_close_price=price)
        )
    yields_df = bond_yield_to_maturity(
        spark, write_data(tmp_path, {SECURITIES: securities, PRICES: prices})
    )
    assert dict(values(yields_df, "security_id", "yield_to_maturity")) == {
        "par": pytest.approx(0.05),
        "zero": pytest.approx(0),
        "cheap": None,
        "endless": pytest.approx(0.05, abs=0.003),
    }


def test_money_weighted_return_solves_irr_equation(spark, any_data):
    prices = sorted(
        get_reference_rows("valid_market_prices", any_data),
        key=lambda price: price.price_date,
    )
    latest_closes = {
        price.security_id: price.adjusted_close_price
        for price in prices
        if price.price_date <= AS_OF
    }
    trades_by_account_currency = defaultdict(list)
    for trade in get_completed_trades(any_data):
        if (
            date(2024, 1, 1) <= trade.trade_date.date() <= AS_OF
            and trade.security_id in latest_closes
        ):
            trades_by_account_currency[trade.account_id, trade.trade_currency].append(
                trade
            )

    def brackets_root(cash_flows, *rates):
        return (
            math.prod(
                sum(
                    float(amount) * (1 + rate) ** days
                    for days, amount in cash_flows.items()
                )
                for rate in rates
            )
            < 0
        )

    for row in money_weighted_return(spark, any_data).collect():
        trades = trades_by_account_currency.pop((row.account_id, row.trade_currency))
        closing_value = sum(
            trade.signed_quantity * latest_closes[trade.security_id] for trade in trades
        )
        assert (row.trades, row.closing_value) == (
            len(trades),
            closing_value.quantize(row.closing_value, "ROUND_HALF_UP"),
        )
        cash_flows = defaultdict(int, {0: row.closing_value})
        for trade in trades:
            cash_flows[(AS_OF - trade.trade_date.date()).days] -= (
                trade.direction * trade.trade_value
            )
        assert brackets_root(cash_flows, -0.02, 0.02) == (row.daily_rate is not None)
        assert row.daily_rate is None or brackets_root(
            cash_flows, row.daily_rate - 1e-9, row.daily_rate + 1e-9
        )
    assert not trades_by_account_currency


def test_column_profile_is_exact_except_for_distinct_counts(spark, any_data):
    actual = {
        (row.feed, row.column_name): row
        for row in feed_column_profile(spark, any_data).collect()
    }
    for feed in FEEDS:
        table = run_sql(f"SELECT * FROM {feed.history}", any_data)
        for column, data_type in feed.fields.items():
            row, non_null_values = (
                actual.pop((feed.history, column)),
                table[column].drop_null().to_pylist(),
            )
            string_stats = (
                (
                    sum(not text.strip(" ") for text in non_null_values),
                    max(map(len, non_null_values)),
                )
                if data_type == "string"
                else (None, None)
            )
            assert (row.total_rows, row.null_rows) == (
                len(table),
                len(table) - len(non_null_values),
            )
            assert (row.blank_rows, row.max_length) == string_stats
            assert row.distinct_values == pytest.approx(
                len(set(non_null_values)), rel=0.05, abs=2
            )
    assert not actual


def test_approx_active_accounts_are_within_tolerance_per_month_and_overall(
    spark, any_data
):
    account_ids_by_group = defaultdict(list)
    for trade in get_reference_rows("valid_trades", any_data):
        for month in (f"{trade.trade_date:%Y-%m}", "ALL"):
            account_ids_by_group[trade.security_id, month].append(trade.account_id)
    actual = values(
        approx_active_accounts(spark, any_data),
        "security_id",
        "trade_month",
        "trades",
        "active_accounts",
    )
    assert actual == [
        (*key, len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in sorted(account_ids_by_group.items())
    ]


def test_approx_trade_size_quantiles_are_within_rank_tolerance(spark, any_data):
    sizes_by_group = defaultdict(list)
    for trade in get_reference_rows("costed_trades", any_data):
        sizes_by_group[trade.trade_currency, trade.trade_type].append(
            float(trade.trade_value)
        )
    for row in approx_trade_size_quantiles(spark, any_data).collect():
        sizes = sorted(sizes_by_group.pop((row.trade_currency, row.trade_type)))
        assert (row.trades, row.max_size) == (len(sizes), sizes[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.002) * len(sizes))
            max_rank = math.ceil((quantile + 0.002) * len(sizes)) + 1
            assert (
                sizes[max(min_rank, 1) - 1]
                <= estimate
                <= sizes[min(max_rank, len(sizes)) - 1]
            )
    assert not sizes_by_group
