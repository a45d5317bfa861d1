"""Tables that grow with the input are not broadcast, regardless of their size on disk."""

from __future__ import annotations

import re

from tests.support import ODD, assert_same_rows, parametrize_cases, get_executed_plan


@parametrize_cases(ODD)
def test_score_keys_are_not_broadcast_to_distinguish_updates_from_inserts(case):
    merged_df = case.run("apply_score_changes")
    assert_same_rows(merged_df, case.expected("apply_score_changes"))
    assert set(re.findall(r"(\w+Join) .*LeftOuter", get_executed_plan(merged_df))) == {
        "SortMergeJoin"
    }


@parametrize_cases(ODD)
def test_misaligned_groups_does_not_broadcast_dimensions(case):
    misaligned_df = case.run("misaligned_groups")
    assert_same_rows(misaligned_df, case.expected("misaligned_groups"))
    assert "Broadcast" not in get_executed_plan(misaligned_df)
