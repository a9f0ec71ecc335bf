"""Test idempotency, incremental loading and failure handling for jobs that write tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.feeds import ACCOUNTS, CASH, CUSTOMERS, SECURITIES, TRADES
from tallyhouse.plans.ledger.cash import monthly_account_statements
from tallyhouse.plans.loads.gold import (
    fact_trade,
    fact_trade_restatement,
    late_dimension_repair,
    quarantine_release,
)
from tallyhouse.plans.loads.landing import run_bronze_load, bronze_upsert_delta
from tallyhouse.plans.loads.silver import audited_silver_load
from tallyhouse.plans.monitoring.lineage import layer_reconciliation, require_balanced
from tallyhouse.plans.portfolio.past_values import month_end_position_backfill
from tallyhouse.plans.portfolio.valuation import position_snapshot_rerun
from tallyhouse.sources.history import read_history
from tallyhouse.sql_definitions import build_sql_definition
from tallyhouse.warehouse.core import Run
from tallyhouse.warehouse.dimensions import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    DIM_SECURITY,
    dimension_table,
    load_dimension,
)
from tallyhouse.warehouse.facts import FACT_CASH, FACT_TRADE, fact_table
from tallyhouse.warehouse.quarantine import released_table
from tallyhouse.warehouse.replay import replay_dimension, replay_fact
from tallyhouse.warehouse.silver import (
    load_silver,
    rejected_table,
    run_audited_transform,
    silver_table,
)
from tests.builders import make_dataframe, history, record, values, write_data
from tests.comparing import assert_same_rows, run_sql

NEXT_DAY = {"updated_at": datetime(2024, 3, 5), "load_timestamp": datetime(2024, 3, 5)}


def test_silver_is_unchanged_by_retry_empty_batch_or_failed_job(spark, warehouse):
    batch = history(
        spark, TRADES, record(TRADES), record(TRADES, trade_id="T2", quantity=0)
    )
    run = Run()
    load_silver(warehouse, TRADES, batch, run)
    load_silver(warehouse, TRADES, batch, run)
    load_silver(warehouse, TRADES, batch.limit(0), Run())
    with pytest.raises(ZeroDivisionError):
        run_audited_transform(warehouse, TRADES, batch, lambda _: 1 / 0, Run())

    jobs = values(
        warehouse.log.read(), "start_time", "job_id", "job_status", "error_message"
    )
    assert [job[2:] for job in jobs] == [("SUCCESS", None)] * 2 + [
        ("FAILED", "ZeroDivisionError: division by zero")
    ]
    assert values(
        silver_table(warehouse, TRADES).read(), "trade_id", "audit_job_id"
    ) == [("T1", jobs[0][1])]
    assert values(
        rejected_table(warehouse, TRADES).read(), "trade_id", "audit_job_id"
    ) == [("T2", jobs[0][1])]


def test_batch_without_valid_rows_empties_silver(spark, warehouse):
    load_silver(
        warehouse,
        TRADES,
        history(spark, TRADES, record(TRADES), record(TRADES, quantity=0, **NEXT_DAY)),
        Run(),
    )
    assert silver_table(warehouse, TRADES).read().isEmpty()


def test_audited_jobs_have_unique_ids_and_valid_timestamps(spark, awkward_dir):
    jobs = audited_silver_load(spark, awkward_dir).collect()
    assert len({job.job_id for job in jobs}) == 6
    assert all(
        job.job_id.startswith("JOB_") and job.start_time <= job.end_time for job in jobs
    )


def test_replay_is_incremental_and_idempotent(spark, warehouse, awkward_dir):
    customers = read_history(spark, awkward_dir, CUSTOMERS)
    key_columns = ("customer_sk", "customer_id", "effective_start_date")
    keys_before = values(
        replay_dimension(
            warehouse, DIM_CUSTOMER, customers.filter("load_date < '2024-04-01'")
        ).read(),
        *key_columns
    )
    replay_dimension(warehouse, DIM_CUSTOMER, customers)
    table = replay_dimension(warehouse, DIM_CUSTOMER, customers)

    assert table.summary()["row_count"] == 0
    assert_same_rows(
        table.read().drop("customer_sk").toArrow(),
        run_sql(build_sql_definition("dim_customer"), awkward_dir),
    )
    keys_after = values(table.read(), *key_columns)
    assert set(keys_before) < set(keys_after) and len(
        {key for key, *_ in keys_after if key > 0}
    ) == len(keys_after)


def test_literal_unknown_and_null_ids_share_a_business_key(spark, warehouse):
    accounts = history(
        spark,
        ACCOUNTS,
        record(ACCOUNTS, account_id=None),
        record(ACCOUNTS, account_id="UNKNOWN", **NEXT_DAY),
    )
    # The account hash uses the raw id, so the second row creates a new version. The security hash does not.
    versions = replay_dimension(warehouse, DIM_ACCOUNT, accounts).read()
    assert values(versions, "account_id", "is_current") == [
        ("UNKNOWN", False),
        ("UNKNOWN", True),
    ]
    securities = [
        record(SECURITIES, security_id=None),
        record(SECURITIES, security_id="UNKNOWN", **NEXT_DAY),
    ]
    versions = replay_dimension(
        warehouse, DIM_SECURITY, history(spark, SECURITIES, *securities)
    ).read()
    assert values(versions, "security_id", "is_current") == [("UNKNOWN", True)]
    load_dimension(
        warehouse, DIM_ACCOUNT, accounts.filter("account_id = 'UNKNOWN'"), Run()
    )
    assert dimension_table(warehouse, DIM_ACCOUNT).read().count() == 2
    duplicates = [
        record(ACCOUNTS, account_id=key, account_number=str(key), **NEXT_DAY)
        for key in ("UNKNOWN", None)
    ]
    load_dimension(warehouse, DIM_ACCOUNT, history(spark, ACCOUNTS, *duplicates), Run())
    assert values(
        dimension_table(warehouse, DIM_ACCOUNT).read(), "account_number", "is_current"
    ) == [
        ("N1", False),
        ("N1", False),
        ("None", True),
    ]

    cash = [
        record(CASH, cash_transaction_id=key, reference_number=str(key))
        for key in ("UNKNOWN", None)
    ]
    assert values(
        replay_fact(warehouse, FACT_CASH, history(spark, CASH, *cash)).read(),
        "cash_transaction_id",
    ) == ["UNKNOWN"]


def test_corrections_preserve_surrogate_keys_and_are_idempotent(
    spark, warehouse, tmp_path
):
    trades = [
        record(TRADES),
        record(TRADES, trade_id=None, account_id="A9"),
        record(TRADES, quantity=20, **NEXT_DAY),
    ]
    data_dir = write_data(
        tmp_path, {TRADES: trades, ACCOUNTS: [record(ACCOUNTS, **NEXT_DAY)]}
    )
    table = fact_table(warehouse, FACT_TRADE)

    repairs = late_dimension_repair(spark, data_dir, warehouse.root).filter(
        "dimension = 'dim_account'"
    )
    assert values(repairs, "business_id", "days_waited") == [("A1", 1), ("A9", None)]
    (account_key,) = values(
        dimension_table(warehouse, DIM_ACCOUNT).read(), "account_sk"
    )
    assert values(table.read(), "trade_id", "account_sk", "net_trade_amount") == [
        (None, -1, 50),
        ("T1", account_key, 50),
    ]
    late_dimension_repair(spark, data_dir, warehouse.root)
    assert table.summary()["row_count"] == 0

    assert values(
        fact_trade_restatement(spark, data_dir, warehouse.root),
        "trade_id",
        "net_difference",
    ) == [("T1", 50)]
    assert fact_trade_restatement(spark, data_dir, warehouse.root).isEmpty()
    assert values(table.read(), "trade_id", "account_sk", "signed_quantity") == [
        (None, -1, 10),
        ("T1", account_key, 20),
    ]
    assert len(set(values(table.changes(), "trade_sk"))) == 2


def test_bronze_load_is_idempotent(spark, warehouse, awkward_dir):
    first, second = (
        run_bronze_load(spark, awkward_dir, ACCOUNTS, warehouse.root).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second, first)
    assert values(warehouse.log.read(), "rows_processed", "job_status")[0] == (
        0,
        "SUCCESS",
    )


def test_bronze_upsert_delta_is_idempotent(spark, warehouse, awkward_dir):
    assert not bronze_upsert_delta(spark, awkward_dir, warehouse.root).isEmpty()
    assert bronze_upsert_delta(spark, awkward_dir, warehouse.root).isEmpty()


def test_position_snapshot_is_idempotent(spark, warehouse, awkward_dir):
    first, second = (
        position_snapshot_rerun(spark, awkward_dir, warehouse.root).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second, first)


def test_backfill_overwrites_only_requested_month_ends(
    spark, warehouse, tmp_path_factory
):
    march = date(2024, 3, 31)
    april = date(2024, 4, 30)
    for account, month_ends in (("A1", [march, april]), ("A2", [april])):
        data_dir = write_data(
            tmp_path_factory.mktemp("data"),
            {TRADES: [record(TRADES, account_id=account)]},
        )
        stored = month_end_position_backfill(
            spark, data_dir, warehouse.root, month_ends
        )
    assert values(stored, "position_date", "account_id") == [
        (march, "A1"),
        (april, "A2"),
    ]
    remaining = month_end_position_backfill(
        spark, write_data(tmp_path_factory.mktemp("data")), warehouse.root, [april]
    )
    assert values(remaining, "position_date", "account_id") == [(march, "A1")]


@pytest.mark.parametrize("correction", [fact_trade_restatement, late_dimension_repair])
def test_correction_before_fact_load_preserves_dimension_references(
    spark, warehouse, tmp_path, correction
):
    data_dir = write_data(
        tmp_path,
        {feed: [record(feed)] for feed in (CUSTOMERS, ACCOUNTS, SECURITIES, TRADES)},
    )
    correction(spark, data_dir, warehouse.root)
    actual = values(
        fact_trade(spark, data_dir, warehouse.root),
        "account_since",
        "customer_since",
        "security_since",
    )
    assert actual == [(date(2024, 3, 4),) * 3]


def test_quarantine_release_preserves_surrogate_keys_and_is_idempotent(
    spark, warehouse, tmp_path
):
    securities = [
        record(SECURITIES),
        record(SECURITIES, isin_code="XS0000000017", **NEXT_DAY),
        record(SECURITIES, security_id="S2", isin_code="XS0000000025"),
        record(SECURITIES, security_id="S2", isin_code="XS000000002", **NEXT_DAY),
        record(SECURITIES, security_id="S3", isin_code="XS0000000033", face_value=0),
    ]
    data_dir = write_data(tmp_path, {SECURITIES: securities})
    release_date = date(2024, 3, 6)
    dimension = replay_dimension(
        warehouse, DIM_SECURITY, read_history(spark, data_dir, SECURITIES)
    )
    keys_before = values(dimension.read(), "security_sk", "isin_code")
    for _ in range(2):
        outcomes = quarantine_release(spark, data_dir, warehouse.root)
        assert values(
            outcomes, "security_id", "new_reason", "outcome", "version_since"
        ) == [
            ("S1", None, "RELEASED", release_date),
            ("S2", None, "SUPERSEDED", None),
            ("S3", "INVALID_FACE_VALUE", "STILL_REJECTED", None),
        ]
    assert (
        set(keys_before) < set(values(dimension.read(), "security_sk", "isin_code"))
        and dimension.read().count() == 3
    )
    (job_id,) = values(released_table(warehouse, SECURITIES).read(), "audit_job_id")
    assert values(
        warehouse.log.read().filter(col("job_id") == job_id),
        "job_status",
        "rows_inserted",
    ) == [("SUCCESS", 1)]


def test_reconciliation_detects_missing_fact_row(spark, warehouse, tmp_path):
    trades = [record(TRADES), record(TRADES, trade_id="T2")]
    replay_fact(warehouse, FACT_TRADE, history(spark, TRADES, trades[0]))
    with pytest.raises(PySparkException, match="trade_feed 2024-03-04"):
        layer_reconciliation(
            spark, write_data(tmp_path, {TRADES: trades}), warehouse.root
        ).collect()


def test_reconciliation_fails_on_unbalanced_daily_counts(spark):
    counts = dict.fromkeys(
        ("duplicates", "rejected", "already_stored", "inserted"), 1
    ) | {"received": 5}
    schema = dict.fromkeys(counts, "bigint") | {"feed": "string", "load_date": "date"}
    daily_counts = make_dataframe(
        spark, schema, [counts | {"feed": "trade_feed", "load_date": date(2024, 3, 4)}]
    )
    with pytest.raises(PySparkException, match="trade_feed 2024-03-04"):
        require_balanced(daily_counts).count()


def test_statements_are_partitioned_by_month(spark, warehouse, tmp_path):
    statements = monthly_account_statements(
        spark, write_data(tmp_path, {CASH: [record(CASH)]}), warehouse.root
    )
    assert values(
        statements.withColumn("month", F.month("month_start")),
        "month",
        "opening_balance",
        "lowest_balance",
    ) == [
        (3, 0, 0),
        *((month, 100, 100) for month in (4, 5, 6)),
    ]
    assert len(list(tmp_path.rglob("month_start=*"))) == 4
