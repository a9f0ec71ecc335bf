"""All URLs in these tests are synthetic."""

from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

from pyspark.sql.functions import col

from tallyhouse.llm import corpus
from tallyhouse.llm.examples.addresses import generate_labelled_urls
from tallyhouse.llm.reports import url_verdicts
from tallyhouse.llm.urls import (
    LISTED_RULE_SCHEMA,
    PruningConfig,
    default_rules,
    drop_blocked,
    classify_urls,
    mine_rules,
)
from tallyhouse.session import create_local_dataframe
from tallyhouse.sql_definitions import build_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.llm.helpers import (
    assert_native,
    collect_filtered_rows,
    with_clashing_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"

# Maps each URL to its expected (host, path, listed rule, verdict).
URL_CASES = {
    "HTTP://WWW.Example.NET/en/Page?x=/de/#y": (
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    "https://casino.example.net/en/": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://not-example.net/en/": ("not-example.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "https://example.net?/": ("example.net", "", None, "allow"),
    "https://example.net:80/a": ("example.net:80", "/a", None, "allow"),
    "https://intranet/a://b.net/": ("intranet", "/a://b.net/", None, "allow"),
    "https://É.example.org/fr/\nx": ("É.example.org", "/fr/\nx", "org/fr/", "allow"),
    "https://spins-4-free.example/": ("spins-4-free.example", "/", None, "block"),
    "https://free-software.example/casino": (
        "free-software.example",
        "/casino",
        None,
        "allow",
    ),
    f"x://{'a.' * 20_000}example.com/de/": (
        f"{'a.' * 20_000}example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "example.net/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return create_local_dataframe(spark, rows, "page_id bigint, url string")


def test_listed_rules_match_sql_definition(spark, corpus_dir):
    report_df = url_verdicts(spark, corpus_dir)
    assert_native(report_df)
    report_table = report_df.toArrow()
    assert_same_rows(
        report_table.select(range(4)),
        run_sql(build_sql_definition("listed_url_rules"), corpus_dir),
    )
    verdict_by_rule = {host + path: verdict for host, path, verdict in corpus.URL_RULES}
    for row in report_table.to_pylist():
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["mined_rule"] else "allow"
        )


def test_classifies_edge_case_urls_with_null_and_duplicate_ids(spark):
    rows = [(page_id, url) for page_id in (None, 1, 1) for url in URL_CASES]
    rules = {"listed": corpus.load_url_rules(spark), "mined": default_rules(spark)}
    classified_rows = classify_urls(
        with_clashing_columns(pages(spark, rows)), **rules
    ).collect()
    assert Counter(row[:5] for row in classified_rows) == Counter(
        (page_id, *URL_CASES[url]) for page_id, url in rows
    )
    allowed = Counter(row for row in rows if URL_CASES[row[1]][-1] == "allow")
    assert (
        collect_filtered_rows(partial(drop_blocked, **rules), pages(spark, rows))
        == allowed
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng, words = Random(0), "abcdef"
    hosts = [frozenset(rng.sample(words, rng.randint(1, 4))) for _ in range(400)]
    blocked = [
        host >= {"a", "b"} or host >= {"c", "d", "e"} or rng.random() < 0.05
        for host in hosts
    ]
    expected_support = {}
    for itemset in (
        frozenset(combination)
        for size in range(1, 5)
        for combination in combinations(words, size)
    ):
        labels = [label for host, label in zip(hosts, blocked) if itemset <= host]
        if (
            sum(labels) >= 5
            and sum(labels) / len(labels) >= 0.9
            and not any(other < itemset for other in expected_support)
        ):
            expected_support[itemset] = sum(labels)

    urls = [f"x://{'-'.join(host)}/{i}" for i, host in enumerate(hosts)]
    examples_df = create_local_dataframe(
        spark,
        [*zip(urls, blocked)] * 2 + [(None, True), ("x://f/", None)],
        LABELLED_URL_SCHEMA,
    )
    rules = mine_rules(
        examples_df, PruningConfig(min_count=5, min_confidence=0.9)
    ).collect()
    assert {
        frozenset(token[-1] for token in rule.tokens): rule.support for rule in rules
    } == expected_support
    assert set(expected_support) == {frozenset("ab"), frozenset("cde")}


def test_accuracy_on_held_out_urls(spark):
    held_out_df = create_local_dataframe(
        spark, generate_labelled_urls(1000, seed=99), LABELLED_URL_SCHEMA
    )
    classified_df = classify_urls(
        held_out_df,
        create_local_dataframe(spark, [], LISTED_RULE_SCHEMA),
        default_rules(spark),
        id_column="blocked",
    )
    assert (
        classified_df.filter(col("blocked") == (col("verdict") == "block")).count()
        >= 970
    )


def test_handles_empty_input_tables(spark):
    empty_rules_df = mine_rules(create_local_dataframe(spark, [], LABELLED_URL_SCHEMA))
    assert (
        classify_urls(
            pages(spark, []), corpus.load_url_rules(spark), empty_rules_df
        ).collect()
        == []
    )
    assert (
        classify_urls(
            pages(spark, [(1, "x://casino/")]),
            corpus.load_url_rules(spark),
            empty_rules_df,
        )
        .first()
        .verdict
        == "allow"
    )
