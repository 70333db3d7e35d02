"""Tests that queries with no plain SQL equivalent ignore the order of edge-case rows and accept empty tables."""

import pyarrow.parquet as pq
import pytest
from beatbook.quality.queries import document_warehouse
from beatbook.reports.queries import publish_dashboards
from beatbook.sources.inputs import input_path
from tests.support import values, write_inputs

# Expected row counts on empty input for queries that always list the same entries. The calendar still has one row.
LISTINGS = {document_warehouse: [0] * 84 + [1] * 17, publish_dashboards: [0] * 8}


@pytest.fixture(scope="module")
def folders(awkward_data, tmp_path_factory) -> list[str]:
    rows = pq.read_table(input_path(awkward_data, "incident_raw")).to_pylist()
    reversed_dir = write_inputs(
        tmp_path_factory.mktemp("backwards"), incident_raw=rows[::-1]
    )
    return [awkward_data, reversed_dir, write_inputs(tmp_path_factory.mktemp("empty"))]


@pytest.mark.parametrize("query", LISTINGS)
def test_listings_are_complete_for_empty_warehouse(on_tables, query):
    assert values(on_tables(query), "row_count") == LISTINGS[query]
