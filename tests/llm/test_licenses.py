"""Tests for license signature matching and overlap suppression on synthetic notices."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from holdfast.llm.license_signatures import SIGNATURES, LicenseSignature
from holdfast.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_prose

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GPLv2 or (at your option) any later version": ["gpl-2.0-or-later"],
    "the GNU General Public License as published by\n * the Free Software Foundation; either "
    "version 2 of the License, or\n * (at your option) any later version.": [
        "gpl-2.0-or-later"
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "# SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "cc-by-nc-4.0",
        "all-rights-reserved",
    ],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "Neither the name of Acme nor its staff may be used to endorse or promote": [
        "bsd-3-clause"
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "It is compatible with the GNU GPL.": [],
    "Submit licenses to the general public by Monday.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return dict(
        zip(LICENSE_NOTICES, scan_licenses(documents(spark, LICENSE_NOTICES)).collect())
    )


@pytest.mark.parametrize("notice", LICENSE_NOTICES)
def test_keeps_only_most_specific_detection(scanned, notice):
    assert [
        detection.label for detection in scanned[notice].detections
    ] == LICENSE_NOTICES[notice]


def test_suppression_preserves_base_labels(scanned):
    assert scanned["the GNU Lesser General Public License v2.1"].labels == [
        "gpl",
        "lgpl-2.1",
    ]
    negated_row = scanned["This is not licensed under the MIT License."]
    assert (negated_row.labels, negated_row.score) == (["mit"], 0.25)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
@pytest.mark.parametrize("part", range(4))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in SIGNATURES[part::4]:
        without_lookarounds = re.sub(r"\(\?(?:!|<=)[^)]*\)", "", rule.pattern)
        match = data.draw(st.from_regex(without_lookarounds, fullmatch=True))
        assert set(match.split(" ")) & set(rule.keywords), rule


def test_overlaps_resolve_by_containment_then_priority_then_rule_order(spark):
    rules = [
        LicenseSignature("outer", ("b",), "a b c", 10),
        LicenseSignature("inner", ("b",), "b", 90),
        LicenseSignature("weak", ("d",), "d e", 20),
        LicenseSignature("strong", ("e",), "e f", 30),
        LicenseSignature("first", ("g",), "g", 40),
        LicenseSignature("second", ("g",), "g", 40),
        LicenseSignature("gated", ("absent",), "h", 99),
    ]
    (row,) = scan_licenses(documents(spark, ["A b-c; d e f g h d e"]), rules).collect()
    actual = [detection[:3] for detection in row.detections]
    assert actual == [
        ("outer", 0, 3),
        ("strong", 4, 6),
        ("first", 6, 7),
        ("weak", 8, 10),
    ]
    assert row.score == 0.4


def test_suppression_matches_pairwise_brute_force(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)]
    spans = [
        (start, start + rng.randint(3, 5)) for start in rng.sample(range(395), 250)
    ]
    rules = [
        LicenseSignature("any", (words[a],), " ".join(words[a:b]), 50) for a, b in spans
    ]
    outer_spans = [
        p
        for p in spans
        if not any(q != p and q[0] <= p[0] < p[1] <= q[1] for q in spans)
    ]
    expected = [
        (a, b)
        for rank, (a, b) in enumerate(outer_spans)
        if all(d <= a or b <= c for c, d in outer_spans[:rank])
    ]
    (row,) = scan_licenses(documents(spark, [" ".join(words)]), rules).collect()
    assert [(detection.start, detection.end) for detection in row.detections] == sorted(
        expected
    )


def test_scans_full_text_of_every_row_without_shuffle(spark, capsys):
    long_text = "MIT License. " * 20_000 + generate_prose(1, 1_000) + " the Unlicense"
    result_df = scan_licenses(
        documents(spark, [long_text, None, "", "wtfpl", "wtfpl"], [1, 2, None, 3, 3])
    )
    assert result_df.selectExpr(
        "doc_id", "size(detections)", "labels", "score"
    ).collect() == [
        (1, 20_001, ["mit", "unlicense"], 0.75),
        (2, 0, [], 0),
        (None, 0, [], 0),
        (3, 1, ["wtfpl"], 0.75),
        (3, 1, ["wtfpl"], 0.75),
    ]
    result_df.explain()
    assert not re.search("Exchange|Python", capsys.readouterr().out)
