"""Test the reports on thirteen synthetic attempts against hand-computed results."""

from __future__ import annotations

import pytest

from peermatch.sources.dataset import SCHEMAS, SCORES, table_path
from tests.support import DatasetCase, assert_rows, make_score_table

A, B, C = (user.ljust(9, "*") for user in "abc")
ATTEMPT_ROWS = [
    ("ten", "a", [8] * 10),
    ("ten", "a", [8] * 10),
    ("ten", "b", [8] * 10),
    ("ten", "c", [8] * 9 + [10]),
    ("ten", "d", [8] * 9 + [5]),
    ("ten", "e", [5] * 10),
    ("ten", "f", [8] * 9 + ["x"]),
    ("short", "a", [8] * 10),
    ("short", "b", [9] * 10),
    ("short", "c", [8] * 9),
    ("stray", "a", [8] * 10),
    ("stray", "b", [9] * 10),
    ("stray", "c", [8] * 9 + [11]),
]
# With two hired and two rejected users, two of the six pairs share an outcome, so chance agreement is 1/3.
HIRING_OUTCOMES = [("0", True), ("1", None), ("2", True), ("3", False), ("4", False)]
# In test "ten", a's two attempts are identical to b's, and all three are at distance 2 from c's (96.15% similarity).
# d's attempt differs from those four by 3, 3, 3 and 5, so it matches none of them.
EXPECTED_REPORTS = {
    "group_profile": [
        ("1", "ten", 6, 5, 10, 10, False, 5, "compared"),
        ("1", "short", 3, 3, 9, 10, False, 0, "short"),
        ("1", "stray", 3, 3, 10, 10, True, 0, "too_few"),
    ],
    "group_pair_counts": [("1", "ten", 5, 4, 1, 9, 1.0)],
    "tenant_funnel": [("1", 13, 12, 9, 5, 4, 6)],
    "similarity_histogram": [(False, 100, 2, 1, 2), (False, 96, 3, 1, 5)],
    "blocking_dimensions": [(False, "D_009", 4, 1, 3.5)],
    "blocking_attempts": [
        ("9", "1", "short", C, "short", 1, 2),
        ("12", "1", "stray", C, "stray_score", 1, 2),
    ],
    "hiring_agreement": [(False, 100, 1, 1, 1 / 3), (False, 96, 2, 0, 2 / 3)],
    "identical_score_sheets": [("0", "1", "ten", 3, [A, B], True)],
    "misaligned_groups": [("1", "short", 3, 2, 2, 1, ["D_009"])],
}


@pytest.fixture(scope="module")
def by_hand(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    make_score_table(
        spark, [("1", *attempt) for attempt in ATTEMPT_ROWS]
    ).write.parquet(table_path(data_dir, SCORES))
    spark.createDataFrame(HIRING_OUTCOMES, SCHEMAS["hiring_labels"]).write.parquet(
        table_path(data_dir, "hiring_labels")
    )
    return DatasetCase(spark, data_dir)


@pytest.mark.parametrize("query", EXPECTED_REPORTS)
def test_report_returns_expected_rows(by_hand, query):
    assert_rows(by_hand.run(query), EXPECTED_REPORTS[query])
