"""Check the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from peermatch.llm import queries
from tests.support import SqlOracle, assert_same_rows, sample_data_path


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.exact_duplicate_groups,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, query):
    data_dir = sample_data_path("sf0.01")
    assert_same_rows(query(spark, data_dir), SqlOracle(data_dir).rows(query.__name__))
