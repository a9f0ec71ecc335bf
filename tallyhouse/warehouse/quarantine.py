"""Release quarantined rows into their dimension after a data quality rule is relaxed."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from tallyhouse.feeds import LINEAGE_COLUMNS, Feed
from tallyhouse.functions import alias_columns
from tallyhouse.operators.quality import classify_quality, is_valid
from tallyhouse.operators.versions import OPENED
from tallyhouse.sources.tables import Table, materialise_with_metrics
from tallyhouse.warehouse.cleansing import CLEANSERS
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import (
    Dimension,
    load_dimension,
    preview_dimension_merge,
)
from tallyhouse.warehouse.silver import rejected_table, silver_table

STILL_REJECTED = "STILL_REJECTED"
SUPERSEDED = "SUPERSEDED"
RELEASED = "RELEASED"


def released_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of released rows, with their release job and the start date of any version they created."""
    release_columns = {
        "load_date": "date",
        "audit_job_id": "string",
        "version_since": "date",
    }
    return warehouse.table(
        f"released.{feed.name}", {**feed.fields, **LINEAGE_COLUMNS, **release_columns}
    )


def review_quarantine(
    warehouse: Warehouse, feed: Feed, rule_overrides: Mapping[str, Column]
) -> DataFrame:
    """Revalidate quarantined rows, with `rule_overrides` replacing the rules of the same name.

    Each row gets `old_reason`, `new_reason`, an `outcome` and, once released, `version_since`. A row that is now
    valid is superseded if a valid row with the same id has a later load date.
    """
    rules = CLEANSERS[feed].rules() | rule_overrides
    join_key = struct(feed.key).alias("identity")
    quarantined_rows = (
        rejected_table(warehouse, feed)
        .read()
        .withColumnRenamed("rejection_reason", "old_reason")
    )
    revalidated_quarantine, revalidated_silver = (
        classify_quality(rows, rules)
        for rows in (quarantined_rows, silver_table(warehouse, feed).changes())
    )
    valid_rows = revalidated_quarantine.unionByName(
        revalidated_silver, allowMissingColumns=True
    ).filter(is_valid())
    last_valid_dates = valid_rows.groupBy(join_key).agg(
        F.max("load_date").alias("last_valid_day")
    )
    released_rows = released_table(warehouse, feed).read()
    release_status = released_rows.select(
        *LINEAGE_COLUMNS, "version_since", lit(True).alias("is_released")
    )
    outcome = (
        when(col("is_released"), RELEASED)
        .when(~is_valid(), STILL_REJECTED)
        .when(col("last_valid_day") > col("load_date"), SUPERSEDED)
        .otherwise(RELEASED)
    )
    return (
        revalidated_quarantine.withColumn("identity", join_key)
        .join(last_valid_dates, "identity", "left")
        .join(release_status, list(LINEAGE_COLUMNS), "left")
        .withColumns({"new_reason": col("rejection_reason"), "outcome": outcome})
    )


def release_quarantine(
    warehouse: Warehouse,
    dimension: Dimension,
    rule_overrides: Mapping[str, Column],
    release_date: date,
    run: Run,
) -> None:
    """Merge the rows that `review_quarantine` marks for release into the dimension as one batch dated `release_date`.

    Each row is released only once. Rows are recorded before the merge so the next release can finish an interrupted one.
    """
    feed = dimension.feed
    table = released_table(warehouse, dimension.feed)
    for last_commit in table.commits()[-1:]:
        load_dimension(
            warehouse,
            dimension,
            table.changes(last_commit.run_id),
            Run(last_commit.run_id),
        )

    with warehouse.log.job(
        f"rejected.{feed.name}", f"released.{feed.name}", run.id, action="release"
    ) as job:
        is_pending_release = (col("outcome") == RELEASED) & isnull("is_released")
        reviewed_rows, metrics = materialise_with_metrics(
            review_quarantine(warehouse, feed, rule_overrides),
            due=count_if(is_pending_release),
            rejected=count_if(~is_valid()),
        )
        job.count(
            metrics["row_count"], inserted=metrics["due"], failed=metrics["rejected"]
        )
        if metrics["due"]:
            batch = reviewed_rows.filter(is_pending_release).select(
                *feed.fields, *LINEAGE_COLUMNS, lit(release_date).alias("load_date")
            )
            new_versions = preview_dimension_merge(warehouse, dimension, batch).filter(
                col("outcome") == OPENED
            )
            released_rows = batch.join(
                new_versions.select(
                    *LINEAGE_COLUMNS, *alias_columns(version_since=lit(release_date))
                ),
                list(LINEAGE_COLUMNS),
                "left",
            )
            table.append(
                released_rows.withColumn("audit_job_id", lit(job.job_id)), run.id
            )
            load_dimension(warehouse, dimension, table.changes(run.id), run)
