"""Identity resolution: find the customer ids that belong to the same person or firm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from tallyhouse.feeds import CUSTOMERS
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.groups import aggregate_for_skew_join, with_group_totals
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.cleansing import CLEANSERS, standardise_fields

# Maps each identifier column to the data quality rule a value must pass to be used for matching.
_IDENTIFIERS = {
    "email": "INVALID_EMAIL",
    "phone_number": "INVALID_PHONE",
    "tax_identifier": "INVALID_TAX_ID",
}


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by any current or past email, phone or tax id.

    Customers sharing a value are linked to the smallest id in the group rather than pairwise, so a placeholder
    value shared by thousands of customers adds thousands of edges rather than millions.
    """
    history_df = read_history(spark, data_dir, CUSTOMERS).filter(
        isnotnull("customer_id")
    )
    rules = CLEANSERS[CUSTOMERS].rules()
    identifiers_df = (
        standardise_fields(history_df, CUSTOMERS)
        .select(
            "customer_id",
            *(
                when(rules[rule], col(name)).alias(name)
                for name, rule in _IDENTIFIERS.items()
            )
        )
        .unpivot("customer_id", list(_IDENTIFIERS), "kind", "value")
        .filter(isnotnull("value"))
    )
    id_bounds_df = aggregate_for_skew_join(
        identifiers_df,
        ["kind", "value"],
        first=F.min("customer_id"),
        last=F.max("customer_id"),
    )
    edges_df = identifiers_df.join(
        id_bounds_df.filter(col("first") != col("last")), ["kind", "value"]
    )
    components_df = connected_components(edges_df, "customer_id", "first").toDF(
        "customer_id", "cluster_id"
    )
    return (
        history_df.select("customer_id")
        .distinct()
        .join(
            with_group_totals(components_df, ["cluster_id"], cluster_size=count("*")),
            "customer_id",
            "left",
        )
        .withColumns(
            {
                "cluster_id": coalesce("cluster_id", "customer_id"),
                "cluster_size": coalesce("cluster_size", lit(1)),
            }
        )
    )
