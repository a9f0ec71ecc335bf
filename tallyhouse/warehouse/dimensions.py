"""SCD Type 2 dimensions for customers, accounts and securities.

Only a change to a tracked attribute creates a version; changes to untracked attributes alone are not stored.
Effective dates are load dates. An id missing from later batches remains current.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.feeds import ACCOUNTS, CUSTOMERS, LINEAGE_COLUMNS, SECURITIES, Feed
from tallyhouse.functions.cleaning import (
    UNKNOWN,
    customer_display_name,
    fill_defaults,
    unknown_as_null,
)
from tallyhouse.functions.decimals import ZERO
from tallyhouse.functions.hashing import attribute_hash
from tallyhouse.operators.versions import (
    OPENED,
    UNCHANGED,
    assign_surrogate_keys,
    merge_scd2,
)
from tallyhouse.sources.tables import Table, observe_metrics
from tallyhouse.warehouse.core import Run, Warehouse

NOT_AVAILABLE = "NA"


@dataclass(frozen=True, eq=False)
class Dimension:
    """Definition of a dimension table and its mapping from the source feed.

    entity: the base name for the table and its `_id`, `_sk` and `_since` columns.
    attributes: the columns stored after the id.
    tracked: the columns that trigger a new version when they change.
    defaults: replacement values for nulls, applied after the hash is computed.
    derived: builds expressions for attributes that are not in the feed.
    unknown_is_null: whether the literal id UNKNOWN is treated as null during cleansing and hashing.
    """

    entity: str
    feed: Feed
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    defaults: dict[str, object]
    derived: Callable[[], dict[str, Column]] = dict
    unknown_is_null: bool = False

    @property
    def name(self) -> str:
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        return self.feed.key

    @property
    def surrogate_key(self) -> str:
        return f"{self.entity}_sk"

    @property
    def since(self) -> str:
        """Name of the fact column that stores the linked version's effective start date."""
        return f"{self.entity}_since"

    @property
    def columns(self) -> dict[str, str]:
        return {
            self.surrogate_key: "bigint",
            **{
                name: self.feed.fields.get(name, "string")
                for name in (self.key, *self.attributes)
            },
            "effective_start_date": "date",
            "effective_end_date": "date",
            "is_current": "boolean",
            "record_hash": "string",
        }


DIM_CUSTOMER = Dimension(
    entity="customer",
    feed=CUSTOMERS,
    attributes=(
        "customer_type",
        "customer_display_name",
        "email",
        "phone_number",
        "tax_identifier",
        "risk_profile",
        "kyc_status",
    ),
    tracked=("customer_id", "email"),
    defaults={
        "customer_type": UNKNOWN,
        "email": NOT_AVAILABLE,
        "phone_number": NOT_AVAILABLE,
        "tax_identifier": NOT_AVAILABLE,
        "risk_profile": "LOW",
        "kyc_status": "PENDING",
    },
    derived=lambda: {"customer_display_name": customer_display_name()},
)

DIM_ACCOUNT = Dimension(
    entity="account",
    feed=ACCOUNTS,
    attributes=(
        "customer_id",
        "account_number",
        "account_type",
        "account_status",
        "base_currency",
        "opened_date",
        "closed_date",
        "advisor_code",
    ),
    tracked=(
        "account_id",
        "customer_id",
        "account_number",
        "account_status",
        "base_currency",
    ),
    defaults={
        "account_id": UNKNOWN,
        "customer_id": UNKNOWN,
        "account_number": UNKNOWN,
        "account_type": UNKNOWN,
        "account_status": "ACTIVE",
        "base_currency": "USD",
        "advisor_code": NOT_AVAILABLE,
    },
)

DIM_SECURITY = Dimension(
    entity="security",
    feed=SECURITIES,
    attributes=(
        "security_symbol",
        "security_name",
        "isin_code",
        "security_type",
        "asset_class",
        "exchange_code",
        "currency",
        "face_value",
        "coupon_rate",
        "maturity_date",
    ),
    tracked=("security_id", "isin_code", "exchange_code"),
    defaults={
        "security_id": UNKNOWN,
        "security_symbol": UNKNOWN,
        "security_name": UNKNOWN,
        "isin_code": UNKNOWN,
        "security_type": UNKNOWN,
        "asset_class": UNKNOWN,
        "exchange_code": UNKNOWN,
        "currency": "USD",
        "face_value": ZERO,
        "coupon_rate": ZERO,
    },
    unknown_is_null=True,
)

DIMENSIONS = (DIM_CUSTOMER, DIM_ACCOUNT, DIM_SECURITY)


def dimension_table(warehouse: Warehouse, dimension: Dimension) -> Table:
    """Return the gold dimension table. Each run commits its new and expired versions atomically."""
    return warehouse.table(
        f"gold.{dimension.name}", dimension.columns, key=[dimension.surrogate_key]
    )


def compute_merge_outcomes(
    dimension: Dimension, current_versions: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return the outcomes of merging daily batches of valid silver rows into `current_versions`; see `merge_scd2`."""
    derived_columns = {
        "record_hash": attribute_hash(dimension.tracked)
    } | dimension.derived()
    if dimension.unknown_is_null:
        batches = batches.withColumn(dimension.key, unknown_as_null(dimension.key))
    candidates = batches.withColumns(
        derived_columns | fill_defaults(dimension.defaults)
    ).select(
        dimension.key,
        *dimension.attributes,
        "record_hash",
        "load_date",
        "updated_at",
        *LINEAGE_COLUMNS,
    )
    return merge_scd2(current_versions, candidates, dimension.key)


def preview_dimension_merge(
    warehouse: Warehouse, dimension: Dimension, batches: DataFrame
) -> DataFrame:
    """Return the merge outcomes without writing them. Only versions of the ids in `batches` are read."""
    ids = batches.withColumns(fill_defaults(dimension.defaults)).select(dimension.key)
    current_versions = (
        dimension_table(warehouse, dimension).read(matching=ids).filter("is_current")
    )
    return compute_merge_outcomes(dimension, current_versions, batches)


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, batches: DataFrame, run: Run
) -> None:
    """Merge valid silver rows, one batch per `load_date`, into the dimension table."""
    table = dimension_table(warehouse, dimension)
    if table.commit_of(run.id):
        return
    with warehouse.log.job(
        f"silver.{dimension.feed.name}", f"gold.{dimension.name}", run.id
    ) as job:
        outcomes, observation = observe_metrics(
            preview_dimension_merge(warehouse, dimension, batches),
            processed=count("load_date"),
            inserted=count_if(col("outcome") == OPENED),
            updated=count_if("replaces"),
        )
        changed_versions = outcomes.filter(col("outcome") != UNCHANGED)
        table.upsert(
            assign_surrogate_keys(
                changed_versions,
                dimension.surrogate_key,
                table.summary().get("last_key", 0),
            ),
            run.id,
            last_key=F.max(dimension.surrogate_key),
            loaded_through=F.max("effective_start_date"),
        )
        job.count(**observation.get)
