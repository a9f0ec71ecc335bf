"""Exposure reports that aggregate positions by customer, advisor, asset class and security."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
    year,
)

from tallyhouse.feeds import ACCOUNTS, CUSTOMERS, PRICES, SECURITIES, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import signed_quantity
from tallyhouse.functions.cleaning import UNKNOWN, fill_defaults
from tallyhouse.functions.decimals import ZERO, rounded_product, total
from tallyhouse.operators.dedup import top_per_key
from tallyhouse.operators.ordered import with_rank
from tallyhouse.plans.inputs import AS_OF, valid
from tallyhouse.plans.portfolio.valuation import positions
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.valuation import (
    get_latest_prices,
    aggregate_position_quantities,
    value_positions,
)


def _read_valid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(spark, data_dir, ACCOUNTS).filter(isnotnull("account_id"))


def _compute_net_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = valid(spark, data_dir, TRADES)
    return trades.groupBy("account_id", "security_id").agg(
        F.sum(signed_quantity()).alias("net_quantity")
    )


def customer_holdings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's accounts, open positions, market value and unrealised gain."""
    accounts = _read_valid_accounts(spark, data_dir)
    is_open = col("net_quantity") != 0
    account_counts = accounts.groupBy("customer_id").agg(
        *alias_columns(
            accounts=count("*"),
            active_accounts=count_if(col("account_status") == "ACTIVE"),
        )
    )
    holdings = (
        positions(spark, data_dir)
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                open_positions=count_if(is_open),
                securities=count_distinct(when(is_open, col("security_id"))),
                market_value=total("market_value"),
                unrealized_gain_loss=total("unrealized_gain_loss"),
            )
        )
    )
    customers = (
        valid(spark, data_dir, CUSTOMERS)
        .filter(isnotnull("customer_id"))
        .select("customer_id", "risk_profile")
    )
    summary = customers.join(account_counts, "customer_id", "left").join(
        holdings, "customer_id", "left"
    )
    return summary.withColumns(
        fill_defaults(
            {name: 0 for name in summary.columns if name not in customers.columns}
        )
    )


def asset_allocation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open positions by customer risk profile and asset class, labelling subtotals `ALL`."""
    market_value = col("market_value")
    cube_columns = ["risk_profile", "asset_class"]
    # Join prices to asset classes first: skewed partitions cannot be split across consecutive joins on `security_id`.
    asset_classes = valid(spark, data_dir, SECURITIES).select(
        "security_id", "asset_class"
    )
    securities = get_latest_prices(valid(spark, data_dir, PRICES)).join(
        asset_classes, "security_id", "full"
    )
    holdings = aggregate_position_quantities(
        valid(spark, data_dir, TRADES), ["account_id", "security_id"]
    )
    account_allocations = (
        value_positions(holdings.join(securities, "security_id", "left"))
        .filter(col("net_quantity") != 0)
        .groupBy("account_id", "asset_class")
        .agg(
            *alias_columns(
                positions=count("*"),
                long_value=total(market_value, market_value > 0),
                short_value=total(market_value, market_value < 0),
            )
        )
    )
    risk_profiles = _read_valid_accounts(spark, data_dir).join(
        valid(spark, data_dir, CUSTOMERS), "customer_id"
    )
    return (
        account_allocations.join(
            risk_profiles.select("account_id", "risk_profile"), "account_id", "left"
        )
        .fillna(UNKNOWN, cube_columns)
        .cube(*cube_columns)
        .agg(
            *alias_columns(
                positions=F.sum("positions"),
                accounts=count_distinct("account_id"),
                long_value=total("long_value"),
                short_value=total("short_value"),
            )
        )
        .fillna("ALL", cube_columns)
    )


def advisor_book_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank advisors by the market value of the accounts they manage."""
    account_values = (
        positions(spark, data_dir)
        .groupBy("account_id")
        .agg(F.sum("market_value").alias("value"))
    )
    advisor_books = (
        _read_valid_accounts(spark, data_dir)
        .join(account_values, "account_id", "left")
        .groupBy("advisor_code")
        .agg(
            *alias_columns(
                accounts=count("*"),
                customers=count_distinct("customer_id"),
                market_value=total("value"),
                top_account_id=F.min(
                    struct(-coalesce("value", lit(ZERO)), "account_id")
                )["account_id"],
            )
        )
    )
    return with_rank(advisor_books, "value_rank", "market_value", ["advisor_code"])


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's Herfindahl index and its largest holdings' share of long market value."""
    market_value = col("market_value")
    long_positions = checkpoint(
        positions(spark, data_dir).select("account_id", "security_id", "market_value")
    ).filter(market_value > 0)
    account_totals = long_positions.groupBy("account_id").agg(
        *alias_columns(
            holdings=count("*"),
            long_value=total(market_value),
            squares=F.sum(market_value.cast("double") ** 2),
        )
    )
    top_holdings = (
        top_per_key(
            long_positions,
            ["account_id"],
            [market_value.desc(), "security_id"],
            5,
            "place",
        )
        .groupBy("account_id")
        .agg(
            *alias_columns(
                top_security_id=min_by("security_id", "place"),
                top=F.max(market_value),
                top5=F.sum(market_value),
            )
        )
    )
    long_value = col("long_value").cast("double")
    herfindahl_index = least(
        greatest(col("squares") / long_value**2, 1 / col("holdings")), lit(1.0)
    )
    return account_totals.join(top_holdings, "account_id").select(
        "account_id",
        "holdings",
        "long_value",
        "top_security_id",
        *alias_columns(
            top_share=col("top") / long_value,
            top5_share=col("top5") / long_value,
            herfindahl_index=herfindahl_index,
        ),
    )


def top_security_holders(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each security's `top_n` customers by quantity held across accounts, with their share of the total."""
    account_owners = (
        _read_valid_accounts(spark, data_dir)
        .filter(isnotnull("customer_id"))
        .select("account_id", "customer_id")
    )
    customer_holdings = (
        _compute_net_holdings(spark, data_dir)
        .join(account_owners, "account_id")
        .groupBy("security_id", "customer_id")
        .agg(total("net_quantity").alias("net_quantity"))
        .filter(col("net_quantity") > 0)
    )
    security_totals = customer_holdings.groupBy("security_id").agg(
        F.sum("net_quantity").cast("double").alias("held_by_all")
    )
    return (
        top_per_key(
            customer_holdings,
            ["security_id"],
            [desc("net_quantity"), "customer_id"],
            top_n,
            "holder_rank",
        )
        .join(security_totals, "security_id")
        .select(
            "security_id",
            "holder_rank",
            "customer_id",
            "net_quantity",
            (col("net_quantity") / col("held_by_all")).alias("share"),
        )
    )


def bond_maturity_ladder(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Sum maturing bond principal and annual coupon income per account, currency and maturity year."""
    bonds = valid(spark, data_dir, SECURITIES).filter(
        (col("security_type") == "BOND") & (col("maturity_date") > lit(as_of))
    )
    coupon = col("face_value") * col("coupon_rate") * lit(Decimal("0.01"))
    return (
        _compute_net_holdings(spark, data_dir)
        .filter(col("net_quantity") > 0)
        .join(bonds, "security_id")
        .groupBy("account_id", "currency", year("maturity_date").alias("maturity_year"))
        .agg(
            *alias_columns(
                bonds=count("*"),
                principal=total(rounded_product("net_quantity", "face_value")),
                annual_coupon=total(rounded_product("net_quantity", coupon)),
                next_maturity=F.min("maturity_date"),
            )
        )
    )
