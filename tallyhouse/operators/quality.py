"""Row validation against an ordered set of data quality rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.functions import all_of

VALID = "VALID"
REJECTED = "REJECTED"


def classify_quality(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add `dq_status` and `rejection_reason`. `rules` maps each reason to a condition that valid rows satisfy.

    A row is valid only if every rule is true. The reason is the first rule that is false, so a row rejected
    only because rules evaluate to null has a null reason.
    """
    status = when(all_of(rules.values()), VALID).otherwise(REJECTED)
    reason = coalesce(*(when(~condition, name) for name, condition in rules.items()))
    return df.withColumns({"dq_status": status, "rejection_reason": reason})


def is_valid() -> Column:
    return col("dq_status") == VALID


def split_valid_rejected(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. To store both, write once with `partitionBy("dq_status")`."""
    return classified.filter(is_valid()), classified.filter(~is_valid())
