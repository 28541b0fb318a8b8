"""Tests for the license rules and scanner. All notices are synthetic."""

import re

import pytest

from caseloom.functions.sql import create_local_df
from caseloom.llm.license_rules import RULES, Priority, Rule
from caseloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
)
from tests.support import physical_plan, collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "See the GNU Lesser General Public License, version 3.": ["lgpl-3"],
    "This part is not licensed under the MIT license. All rights reserved.": [
        "all-rights-reserved"
    ],
    "// SPDX-License-Identifier: MIT-0\n// SPDX-License-Identifier: Apache-2.0": [
        "mit-0",
        "apache-2",
    ],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/ or GPLv2": [
        "cc-by-nc-nd",
        "gpl-2",
    ],
    "Copyright © 2021. TOUS DROITS RÉSERVÉS": ["copyright", "all-rights-reserved"],
    "Er kam mit dem Zug; submit license plates; apache license version 20; écc by nc": [
        "apache"
    ],
}


def reference_license_matches(text):
    """Match every rule against the text, without the keyword prefilter."""
    normalized = " ".join(
        re.findall(
            r"[a-z0-9_]+",
            re.sub(r"[^\x00-\x7F]+", "_", (text or "").replace("_", " ")).lower(),
        )
    )
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rf"\b(?:{rule.pattern.lower()})\b", normalized)
    )


def test_every_rule_pattern_requires_its_keyword():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        prefix, suffix = re.split(rf"\b{rule.keyword.upper()}\b", rule.pattern)
        assert prefix.count("(") == prefix.count(")"), rule
        assert re.search(r"(^| | \)\?)$", prefix) and re.match(
            r"$| [^?]|\(\?: ", suffix
        ), rule


def test_scan_labels_notices_and_matches_unfiltered_reference(spark):
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        " ".join(NOTICES),
        f"{make_random_text(1, 20_000)} cc-by-nc",
    ]
    texts += [
        rule.pattern for rule in RULES if re.fullmatch(r"[A-Za-z0-9 ]+", rule.pattern)
    ]
    results = collect_by_id(scan_licenses(make_documents_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert [
            match[:3] for match in results[doc_id].matches
        ] == reference_license_matches(text)
    for doc_id, labels in enumerate(NOTICES.values()):
        assert [match.label for match in results[doc_id].detections] == labels


@pytest.mark.parametrize(
    ("priority", "winner"),
    [(Priority.HINT, "right"), (Priority.NAME, "left"), (Priority.GRANT, "left")],
)
def test_resolves_overlaps_by_containment_then_priority_then_rule_order(
    spark, priority, winner
):
    rules = [
        Rule("left", priority, "A b c"),
        Rule("right", Priority.NAME, "c D e"),
        Rule("inner", Priority.GRANT, "B"),
    ]
    assert scan_licenses(make_documents_df(spark, [(1, "a b c d e")]), rules).select(
        "detections.label"
    ).first()[0] == [winner]


def test_detects_thousands_of_notices_in_one_text(spark):
    scanned_df = scan_licenses(
        make_documents_df(spark, [(1, "Released under the MIT License. " * 3000)])
    )
    assert collect_sorted_rows(
        scanned_df.selectExpr("n_words", "size(detections)", "score")
    ) == [(15_000, 3000, 1.0)]


def test_scans_edge_case_rows_without_shuffle_or_python_udf(spark):
    rows = [(1, "GPLv3", "old")] * 2 + [(None, None, None)]
    docs = create_local_df(spark, rows, "doc_id long, text string, score string")
    scanned_df = scan_licenses(docs).select("doc_id", "n_words", "score")
    assert collect_sorted_rows(scanned_df) == [(None, 0, 0.0), (1, 1, 0.5), (1, 1, 0.5)]
    assert "Exchange" not in physical_plan(
        scanned_df
    ) and "Python" not in physical_plan(scanned_df)
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
