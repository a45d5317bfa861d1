"""Every job succeeds on empty input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

from peermatch.catalog import discover_queries
from tests.support import DatasetCase


def test_every_query_runs_on_empty_tables(spark, odd_data, tmp_path):
    for file in Path(odd_data).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), tmp_path / file.name)

    def count_rows(query):
        return len(DatasetCase(spark.newSession(), str(tmp_path)).rows(query))

    with ThreadPoolExecutor(6) as pool:
        counts = dict(zip(discover_queries(), pool.map(count_rows, discover_queries())))
    zero_filled_row_counts = {
        "create_result_table": 256,
        "dimension_fill_report": 15,
        "lookback_miss_report": 14,
    }
    assert {query: n for query, n in counts.items() if n} == zero_filled_row_counts
