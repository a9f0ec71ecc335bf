import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.llm.license_signatures import SIGNATURES, Signature
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.reports import license_findings
from tallyhouse.sql_definitions import build_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.llm.helpers import (
    assert_native,
    assert_no_shuffle,
    documents,
    with_clashing_columns,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Photo: CC BY. Text: Creative Commons Attribution-ShareAlike 3.0": [
        "cc-by",
        "cc-by-sa-3.0",
    ],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,\n"
    "or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Copyright (c) 2020 Example. ALL RIGHTS RESERVED. Tous droits réservés.": [
        "copyright",
        "reserved",
    ],
    "Er kam mit dem Zug; an Apache helicopter, a driving license, acc by, cc bye.": [],
    "word " * 200_000 + "all rights reserved " * 5000: ["reserved"],
    "": [],
    None: [],
}


def test_core_phrases_match_sql_definition(spark, corpus_dir):
    report_df = license_findings(spark, corpus_dir)
    assert_native(report_df)
    assert_no_shuffle(report_df)
    report_table = report_df.toArrow()
    assert_same_rows(
        report_table.drop_columns(["labels", "score"]),
        run_sql(build_sql_definition("core_license_phrases"), corpus_dir),
    )
    for row in report_table.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_notices_get_their_most_specific_label(spark):
    docs_df = with_clashing_columns(documents(spark, [*NOTICES, *NOTICES]))
    assert [row.licenses for row in scan_licenses(docs_df).collect()] == list(
        NOTICES.values()
    ) * 2
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_enclosing_match_takes_precedence_over_rule_priority(spark):
    patterns = {
        "first": "b c",
        "overlapping": "c d",
        "twin": "b c",
        "wide": "a b c d e",
    }
    signatures = [
        Signature(label, "c", pattern, 0.5) for label, pattern in patterns.items()
    ]
    overlap_row, containment_row = scan_licenses(
        documents(spark, ["x b c d", "a b c d e"]), signatures
    ).collect()
    assert [
        (detection.label, detection.start, detection.end, detection.suppressed)
        for detection in overlap_row.detections
    ] == [
        ("first", 1, 3, False),
        ("twin", 1, 3, True),
        ("overlapping", 2, 4, True),
    ]
    assert containment_row.licenses == ["wide"]


@pytest.fixture(scope="module")
def samples():
    """Generate sample texts matching each rule's pattern, as (rule index, text) pairs."""
    examples = set()

    @settings(
        max_examples=12,
        deadline=None,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(data=st.data())
    def draw(rule, data):
        examples.add(
            (
                rule,
                data.draw(
                    st.from_regex(
                        SIGNATURES[rule].pattern.replace("[^ ]+", "x"), fullmatch=True
                    )
                ),
            )
        )

    for rule in range(len(SIGNATURES)):
        draw(rule)
    return sorted(examples)


def test_keyword_prefilter_has_no_false_negatives(spark, samples):
    assert len(SIGNATURES) > 200
    patterns = [re.compile(f" (?:{signature.pattern}) ") for signature in SIGNATURES]
    for row in scan_licenses(documents(spark, samples)).collect():
        expected_rules = {
            rule
            for rule, pattern in enumerate(patterns)
            if pattern.search(f" {row.text} ")
        }
        assert (
            row.doc_id in expected_rules
            and {detection.rule for detection in row.detections} == expected_rules
        ), row.text
