"""URL filtering with an explicit allow/block list, falling back to mined association rules.

FP-growth finds frequent itemsets of URL tokens among blocked examples. An itemset becomes a rule if nearly
all examples containing it are blocked and none of its subsets is already a rule (Liu, Hsu and Ma,
"Integrating Classification and Association Rule Mining", 1998). For example, "free" and "spins" can block a
URL together even if neither does alone. Each rule is indexed by its rarest token, which serves as the join key.

Both rule tables can be any size: Spark broadcasts one only if it is small enough. A null URL, or one without
`://`, has an empty host and path and is allowed. Every input row gets a result, including duplicates.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    startswith,
    struct,
    substring_index,
    transform,
)

from tallyhouse.functions import ColumnOrName, alias_columns
from tallyhouse.llm.bloom import bloom_anti_join
from tallyhouse.llm.columns import ascii_lower, null_to_empty
from tallyhouse.llm.examples.addresses import generate_labelled_urls
from tallyhouse.operators.dedup import first_per_key, top_per_key
from tallyhouse.operators.groups import aggregate_for_skew_join
from tallyhouse.session import create_local_dataframe, materialise

ALLOW = "allow"
BLOCK = "block"

LISTED_RULE_SCHEMA = "host string, path string, verdict string"


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for mined rules: minimum support and count among blocked examples, and minimum confidence.

    Only a URL's `tokens_per_url` highest-confidence tokens are passed to FP-growth, which would otherwise
    enumerate every token subset of a long, recurring URL. Support and confidence are then computed on all
    tokens of all examples.
    """

    min_support: float = 0.004
    min_count: int = 10
    min_confidence: float = 0.95
    tokens_per_url: int = 8


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?`, `#` or the end."""
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: ColumnOrName) -> Column:
    """Split the host and path into distinct lowercase alphabetic tokens, as `host:word` and `path:word`."""

    def extract_tokens(prefix: str, url_part: Column) -> Column:
        words = regexp_extract_all(lower(url_part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_union(
        extract_tokens("host", extract_host(url)),
        extract_tokens("path", extract_path(url)),
    )


def mine_rules(
    examples: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Mine blocking rules from labelled URLs (`url`, `blocked`).

    Returns `tokens`, `support`, `confidence` and the index `token`. URLs are deduplicated and count as blocked
    if any of their labels is blocked. The result is empty if there are no blocked examples.
    """
    labels = examples.groupBy("url").agg(bool_or("blocked").alias("blocked")).dropna()
    tokenized = materialise(labels.withColumn("has", tokenize_url("url")))
    postings = tokenized.select("url", "blocked", explode("has").alias("token"))
    token_stats = materialise(
        postings.groupBy("token").agg(
            *alias_columns(urls=count("*"), confidence=_blocked_ratio())
        )
    )

    blocked_tokens = postings.filter("blocked").join(
        token_stats.filter(col("urls") >= pruning.min_count), "token"
    )
    top_tokens = top_per_key(
        blocked_tokens,
        ["url"],
        [desc("confidence"), "token"],
        pruning.tokens_per_url,
        "place",
    )
    baskets = materialise(
        top_tokens.groupBy("url").agg(collect_list("token").alias("items"))
    )
    min_support = min(
        1.0,
        max(pruning.min_support, (pruning.min_count - 0.5) / max(baskets.count(), 1)),
    )
    itemsets = (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.select(sort_array("items").alias("tokens"))
    )

    itemset_tokens = itemsets.withColumn("token", explode("tokens")).join(
        token_stats, "token"
    )
    candidates = materialise(
        first_per_key(itemset_tokens, ["tokens"], ["urls", "token"]).select(
            "tokens", "token"
        )
    )
    rule_stats = _match_token_rules(tokenized, candidates).groupBy("tokens", "token")
    rule_stats = rule_stats.agg(
        *alias_columns(support=count_if("blocked"), confidence=_blocked_ratio())
    )
    is_strong = (col("support") >= pruning.min_count) & (
        col("confidence") >= pruning.min_confidence
    )
    strong_rules = materialise(rule_stats.filter(is_strong))

    redundant = _match_token_rules(
        strong_rules.select(col("tokens").alias("has")), strong_rules
    ).filter(size("tokens") < size("has"))
    return materialise(
        strong_rules.join(
            redundant.select(col("has").alias("tokens")), "tokens", "left_anti"
        )
    )


@cache
def default_rules(spark: SparkSession) -> DataFrame:
    """Return rules mined from the built-in labelled URLs, cached per session."""
    return mine_rules(
        create_local_dataframe(
            spark, generate_labelled_urls(), "url string, blocked boolean"
        )
    )


def classify_urls(
    pages: DataFrame,
    listed: DataFrame,
    mined: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, matching listed `rule`, `verdict` and `mined_rule`.

    `listed` follows `LISTED_RULE_SCHEMA`. A listed rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match takes precedence, and blocking rules win ties. If none matches,
    the URL is blocked when it contains all tokens of a rule in `mined`; the highest-confidence match is
    reported. Other columns are ignored.
    """
    urls = pages.select(
        col(id_column).alias("id"), null_to_empty(url_column).alias("url")
    )
    return urls.join(_evaluate_rules(urls, listed, mined), "url", "left").select(
        col("id").alias(id_column),
        *alias_columns(
            host=extract_host("url"), path=extract_path("url"), rule=col("rule")
        ),
        *alias_columns(
            verdict=coalesce("verdict", lit(ALLOW)), mined_rule=col("mined_rule")
        ),
    )


def drop_blocked(
    pages: DataFrame, listed: DataFrame, mined: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Return the rows that `classify_urls` allows, with all columns unchanged."""
    decisions = _evaluate_rules(
        pages.select(null_to_empty(url_column).alias("url")), listed, mined
    )
    return bloom_anti_join(
        pages,
        null_to_empty(url_column),
        decisions.filter(col("verdict") == BLOCK).select("url"),
    )


def _evaluate_rules(urls: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Return `rule`, `verdict` and `mined_rule` for each distinct `url` that matches a listed or mined rule."""
    listed_priority = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    listed_matches = _match_listed_rules(urls, listed).select(
        "url", listed_priority.alias("listed")
    )
    mined_priority = struct(
        "confidence", "support", array_join("tokens", " ").alias("rule")
    )
    mined_matches = _match_token_rules(
        urls.withColumn("has", tokenize_url("url")), mined
    ).select("url", mined_priority.alias("mined"))
    matches = listed_matches.unionByName(mined_matches, allowMissingColumns=True)
    best_matches = aggregate_for_skew_join(
        matches, ["url"], listed=F.max("listed"), mined=F.max("mined")
    )
    verdict = coalesce("listed.verdict", lit(BLOCK))
    return best_matches.select(
        "url",
        *alias_columns(
            rule=col("listed.rule"), verdict=verdict, mined_rule=col("mined.rule")
        ),
    )


def _match_listed_rules(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Join each URL to its matching listed rules. Host suffixes are generated only up to the maximum rule depth."""
    domain = ascii_lower("host")
    prefix = null_to_empty("path")
    rules = listed.select(
        "verdict",
        *alias_columns(domain=domain, prefix=prefix, rule=concat(domain, prefix)),
    ).dropna()
    max_depth = rules.agg(F.max(regexp_count("domain", lit(r"\.")) + 1)).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    parsed_urls = urls.select(
        "url", *alias_columns(host=extract_host("url"), path=extract_path("url"))
    )
    return (
        parsed_urls.withColumn("domain", explode(domains))
        .join(rules, "domain")
        .filter(startswith("path", "prefix"))
    )


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on the index `token`, keeping pairs where the rule's `tokens` are a subset of `has`."""
    candidates = df.withColumn("token", explode_outer("has")).join(rules, "token")
    return candidates.filter(size(array_except("tokens", "has")) == 0)


def _blocked_ratio() -> Column:
    return avg(col("blocked").cast("int"))
