"""Every query that has a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from peermatch.catalog import discover_queries
from peermatch.definitions import has_sql_definition
from peermatch.session import settings
from tests.support import (
    ODD,
    SAMPLE,
    SPLIT,
    TIGHT_LIMITS,
    DatasetCase,
    assert_same_rows,
    sample_data_path,
)

# Together, these cover every code path that the SQL-defined queries use for hot keys and very large test groups.
SPLITTING_QUERIES = [
    "close_attempt_pairs",
    "similar_person_pairs",
    "threshold_sweep",
    "similarity_by_name",
    "similarity_on_common_scale",
    "similarity_with_adaptive_mean",
    "nearest_people",
    "pairs_across_tests",
    "retake_drift",
    "tenant_funnel",
    "similarity_histogram",
    "blocking_dimensions",
    "dimension_norms",
    "remove_repeated_loads",
    "purge_departed_people",
    "similar_to_lookup",
    "stream_match_arrivals",
    "stream_similar_people",
]
QUERY_CASES = [
    (query, data)
    for data in (SAMPLE, ODD)
    for query in discover_queries()
    if has_sql_definition(query)
]
QUERY_CASES += [(query, SPLIT) for query in SPLITTING_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark, odd_data):
    """Yield (actual, expected) futures for the selected cases, run concurrently as one leaves most cores idle."""

    def run_case(query, data):
        case = DatasetCase(
            spark.newSession(),
            sample_data_path("sf0.01") if data == SAMPLE else odd_data,
        )
        with settings(case.spark, TIGHT_LIMITS if data == SPLIT else {}):
            return case.run(query).toArrow(), case.expected(query)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (params["query"], params["data"]): pool.submit(run_case, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, data", QUERY_CASES)
def test_query_matches_sql_definition(results, query, data):
    actual, expected = results[query, data].result()
    assert len(expected), "the data must give the query something to find"
    assert_same_rows(actual, expected)
