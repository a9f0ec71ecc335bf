"""Insert-only trade and cash fact tables.

The first valid row for each id is stored and linked to the dimension versions in effect on its load date.
Later versions of the row are ignored; see `corrections` for the jobs that update existing trades.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from tallyhouse.feeds import (
    AMOUNT,
    CASH,
    LINEAGE_COLUMNS,
    PRICE,
    TIMESTAMP,
    TRADES,
    Feed,
)
from tallyhouse.functions.amounts import cash_amounts, trade_amounts
from tallyhouse.functions.cleaning import UNKNOWN, fill_defaults
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.decimals import ZERO
from tallyhouse.operators.merge import insert_new_only, mark_new
from tallyhouse.operators.versions import (
    assign_surrogate_keys,
    lookup_version,
    select_version_as_of,
    with_version_list,
)
from tallyhouse.sources.tables import (
    BROADCAST_ROWS,
    Table,
    create_empty_dataframe,
    observe_metrics,
    materialise_with_metrics,
)
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    DIM_SECURITY,
    Dimension,
    dimension_table,
)

UNLINKED = -1
"""Placeholder surrogate key for a fact row with no matching dimension version at load time."""


def link_columns(dimensions: tuple[Dimension, ...]) -> dict[str, str]:
    """Return the link schema: each surrogate key, plus the id and version start date so readers can avoid a join."""
    return {
        name: data_type
        for dimension in dimensions
        for name, data_type in (
            (dimension.surrogate_key, "bigint"),
            (dimension.key, "string"),
            (dimension.since, "date"),
        )
    }


@dataclass(frozen=True, eq=False)
class Fact:
    """Definition of a fact table and its mapping from the source feed.

    dimensions: the referenced dimensions. Customer is resolved through account, so it must be listed after it.
    measures: the columns stored after the dimension links. Timestamps declared as dates are truncated.
    defaults: replacement values for nulls.
    amounts: builds expressions for the derived measures.
    unknown_is_null: whether the literal id UNKNOWN is treated as null, including during cleansing.
    """

    entity: str
    feed: Feed
    dimensions: tuple[Dimension, ...]
    measures: dict[str, str]
    defaults: dict[str, object]
    amounts: Callable[[], dict[str, Column]]
    unknown_is_null: bool = False

    @property
    def name(self) -> str:
        return f"fact_{self.entity}"

    @property
    def surrogate_key(self) -> str:
        return f"{self.entity}_sk"

    @property
    def columns(self) -> dict[str, str]:
        base_columns = {
            self.surrogate_key: "bigint",
            self.feed.key: "string",
            "load_date": "date",
        }
        return (
            base_columns
            | link_columns(self.dimensions)
            | self.measures
            | {"load_timestamp": TIMESTAMP}
        )


FACT_TRADE = Fact(
    entity="trade",
    feed=TRADES,
    dimensions=(DIM_ACCOUNT, DIM_CUSTOMER, DIM_SECURITY),
    measures={
        "trade_date": "date",
        "settlement_date": "date",
        "trade_type": "string",
        "quantity": AMOUNT,
        "trade_price": PRICE,
        "gross_trade_amount": AMOUNT,
        "brokerage_amount": AMOUNT,
        "tax_amount": AMOUNT,
        "exchange_fee": AMOUNT,
        "net_trade_amount": AMOUNT,
        "signed_quantity": AMOUNT,
        "trade_currency": "string",
        "trade_status": "string",
    },
    defaults={
        "trade_type": UNKNOWN,
        "quantity": ZERO,
        "trade_price": ZERO,
        "brokerage_rate": ZERO,
        "tax_rate": ZERO,
        "exchange_fee": ZERO,
        "trade_currency": "USD",
        "trade_status": "PENDING",
    },
    amounts=trade_amounts,
)

FACT_CASH = Fact(
    entity="cash_transaction",
    feed=CASH,
    dimensions=(DIM_ACCOUNT, DIM_CUSTOMER),
    measures={
        "transaction_date": "date",
        "transaction_type": "string",
        "amount": AMOUNT,
        "fee_amount": AMOUNT,
        "net_cash_amount": AMOUNT,
        "signed_cash_flow": AMOUNT,
        "currency": "string",
        "transaction_status": "string",
    },
    defaults={
        "cash_transaction_id": UNKNOWN,
        "transaction_type": UNKNOWN,
        "amount": ZERO,
        "fee_amount": ZERO,
        "currency": "USD",
        "transaction_status": UNKNOWN,
    },
    amounts=cash_amounts,
    unknown_is_null=True,
)

FACTS = (FACT_TRADE, FACT_CASH)


def fact_table(warehouse: Warehouse, fact: Fact, clustered: bool = True) -> Table:
    cluster_by = fact.feed.key if clustered else None
    return warehouse.table(
        f"gold.{fact.name}",
        fact.columns,
        key=[fact.surrogate_key],
        cluster_by=cluster_by,
    )


def link_dimensions(
    rows: DataFrame,
    versions: Mapping[Dimension, DataFrame],
    date_column: str = "load_date",
) -> DataFrame:
    """Add each dimension's link columns using a point-in-time lookup on `date_column`.

    The customer id comes from the matched account version and is set to null if no customer version matches.
    Customer versions are joined to the accounts first to avoid shuffling the fact rows by customer.
    """

    def get_link_mapping(dimension: Dimension) -> dict[str, str]:
        return {
            dimension.surrogate_key: dimension.surrogate_key,
            dimension.since: "effective_start_date",
        }

    for dimension, dimension_rows in versions.items():
        if dimension is DIM_CUSTOMER:
            rows = select_version_as_of(rows, "_owner", date_column)
            rows = rows.withColumn(
                "customer_id", when(isnotnull(dimension.since), col("customer_id"))
            )
            continue
        lookup_columns = get_link_mapping(dimension)
        if dimension is DIM_ACCOUNT:
            lookup_columns["customer_id"] = "customer_id"
        if dimension is DIM_ACCOUNT and DIM_CUSTOMER in versions:
            dimension_rows = with_version_list(
                dimension_rows,
                versions[DIM_CUSTOMER],
                "customer_id",
                "_owner",
                **get_link_mapping(DIM_CUSTOMER),
            )
            lookup_columns["_owner"] = "_owner"
        rows = lookup_version(
            rows, dimension_rows, dimension.key, date_column, **lookup_columns
        )
    return rows.withColumns(
        fill_defaults({dimension.surrogate_key: UNLINKED for dimension in versions})
    )


def _read_dimension_versions(
    warehouse: Warehouse, fact: Fact, rows: DataFrame, row_count: int | None
) -> dict[Dimension, DataFrame]:
    """Read the fact's dimensions. For small batches, read only the referenced ids to avoid shuffling dimensions."""
    is_small_batch = row_count is not None and row_count <= BROADCAST_ROWS
    versions = {}
    for dimension in fact.dimensions:
        id_source, max_id_count = (
            (versions[DIM_ACCOUNT], None)
            if dimension is DIM_CUSTOMER
            else (rows, row_count)
        )
        ids = id_source.select(dimension.key) if is_small_batch else None
        versions[dimension] = dimension_table(warehouse, dimension).read(
            ids, max_id_count
        )
    return versions


def load_fact(
    warehouse: Warehouse,
    fact: Fact,
    batches: DataFrame,
    run: Run,
    clustered: bool = True,
) -> None:
    """Append valid silver rows whose ids are not yet in the fact table. The dimensions must be loaded first.

    If the table will not be queried by id, set `clustered=False` to save a shuffle and a sort.
    """
    table = fact_table(warehouse, fact, clustered)
    key = fact.feed.key
    if table.commit_of(run.id):
        return
    with warehouse.log.job(
        f"silver.{fact.feed.name}", f"gold.{fact.name}", run.id
    ) as job:
        rows, input_count, new_count = (
            batches.withColumns(fill_defaults(fact.defaults)),
            None,
            None,
        )
        # The initial load covers the full history with no existing ids to check. Incremental loads link only new ids.
        if table.commits():
            input_count = rows.count()
            rows, staging_metrics = materialise_with_metrics(
                insert_new_only(table.read(matching=rows.select(key)), rows, [key])
            )
            new_count = staging_metrics["row_count"]
        # Drop rows and columns that will not be stored before joining, to reduce shuffle size.
        flagged_rows = mark_new(
            create_empty_dataframe(warehouse.spark, fact.columns),
            rows,
            key,
            count_as="arrivals",
        )
        date_casts = {
            name: col(name).cast(data_type)
            for name, data_type in fact.measures.items()
            if data_type == "date"
        }
        deduplicated_rows = (
            flagged_rows.filter("is_new")
            .withColumns(date_casts)
            .drop("is_new", "created_at", "updated_at", *LINEAGE_COLUMNS)
        )
        linked_rows = link_dimensions(
            deduplicated_rows,
            _read_dimension_versions(warehouse, fact, rows, new_count),
        )
        # Range-partition by id last, so lookups can skip files and account skew does not produce oversized files.
        observed_rows, observation = observe_metrics(
            linked_rows.repartitionByRange(key) if clustered else linked_rows,
            processed=coalesce(F.sum("arrivals"), lit(0)),
            inserted=count("*"),
        )
        new_rows = observed_rows.withColumns(
            fact.amounts() | {"load_timestamp": timestamp(run.started_at)}
        )
        table.append(
            assign_surrogate_keys(
                new_rows, fact.surrogate_key, table.summary().get("last_key", 0)
            ),
            run.id,
            last_key=F.max(fact.surrogate_key),
            loaded_through=F.max("load_date"),
        )
        job.count(
            input_count or observation.get["processed"], observation.get["inserted"]
        )
