"""Extract the main text of web pages by classifying text blocks with a decision tree.

Each page is flattened into text blocks. The tree classifies each by the word count and link density of the block
and its two neighbours (Kohlschuetter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features",
2010). These features cannot distinguish a one-word paragraph from a label, or a user comment from the article, so
the tree also uses markup features where available. No shuffle is required.
"""

from functools import cache

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions import alias_columns
from tallyhouse.llm.batches import map_slices, sanitize_utf8
from tallyhouse.llm.columns import let, temp_column_name, null_to_empty
from tallyhouse.llm.examples.pages import generate_labelled_pages
from tallyhouse.llm.html_blocks import Block, parse_blocks
from tallyhouse.llm.trees import TreeEnsemble
from tallyhouse.session import create_local_dataframe, materialise

_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            name: _ARROW_TYPES[field_type]
            for name, field_type in Block.__annotations__.items()
        }
    )
)


def extract_main_text(
    pages: DataFrame, tree: TreeEnsemble | None = None, html_column: str = "html"
) -> DataFrame:
    """Add or replace a `text` column holding the main content blocks in document order, one per line.

    Pages are parsed in full, even if long or malformed. Null, empty or content-free pages yield an empty
    string. Rows are processed independently, without deduplication. `tree` defaults to `default_tree`.
    """
    tree = tree or default_tree(pages.sparkSession)
    blocks_column = temp_column_name(pages, "blocks")
    content = zip_with(
        blocks_column,
        tree.score_each(blocks_column),
        lambda block, score: when(score > 0.5, block["text"]),
    )
    features_df = pages.withColumn(blocks_column, _blocks(html_column)).withColumn(
        blocks_column, _extract_block_features(col(blocks_column))
    )
    return features_df.withColumn("text", array_join(content, "\n")).drop(blocks_column)


def train_tree(examples: DataFrame, max_depth: int = 10) -> TreeEnsemble:
    """Fit a decision tree on pages (`html`) labelled with their expected text (`main_text`, one block per line)."""
    pages_df = examples.select(
        *alias_columns(
            blocks=_blocks("html"), wanted=split(null_to_empty("main_text"), "\n")
        )
    )
    blocks_df = pages_df.select(
        "wanted", inline(_extract_block_features(col("blocks")))
    )
    labelled_df = materialise(
        blocks_df.select(
            "features", array_contains("wanted", col("text")).cast("int").alias("label")
        )
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=3, impurity="entropy", seed=0
    )
    model = classifier.fit(
        labelled_df.withColumn("features", array_to_vector("features"))
    )
    return TreeEnsemble.of_tree(examples.sparkSession, model)


@cache
def default_tree(spark: SparkSession) -> TreeEnsemble:
    """Return a tree trained on the built-in labelled pages, cached per session."""
    return train_tree(
        create_local_dataframe(
            spark, generate_labelled_pages(), "html string, main_text string"
        ).coalesce(1)
    )


def _blocks(html_column: str) -> Column:
    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_blocks(html) for html in pages.to_pylist()], _BLOCKS_ARROW_TYPE
        )

    return map_slices(
        sanitize_utf8(html_column),
        parse_batch,
        from_arrow_type(_BLOCKS_ARROW_TYPE).simpleString(),
    )


def _extract_block_features(blocks: Column) -> Column:
    """Return each block's `text` and `features`. A missing neighbour's word count and link density default to 0."""

    def build_features(block: Column, index: Column, best_container: Column) -> Column:
        context_blocks = (block, get(blocks, index - 1), get(blocks, index + 1))
        text_features = [
            context_block[field]
            for context_block in context_blocks
            for field in ("words", "link_density")
        ]
        markup_features = [
            block[field]
            for field in (
                "furniture_density",
                "container",
                "in_header",
                "is_heading",
                "is_prose",
            )
        ]
        values = [*text_features, *markup_features, block["container"] < best_container]
        features = array(
            *(coalesce(value.cast("double"), lit(0.0)) for value in values)
        )
        return struct(*alias_columns(text=block["text"], features=features))

    candidate_blocks = F.filter(
        blocks, lambda block: (block["furniture_density"] < 0.5) & ~block["in_header"]
    )
    return let(
        array_max(candidate_blocks["container"]),
        lambda best: transform(blocks, lambda block, i: build_features(block, i, best)),
    )
