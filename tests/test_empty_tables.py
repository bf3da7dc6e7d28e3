"""Test that every query handles empty input tables."""

import pytest

from eralens.queries import files, lines
from eralens.queries.catalog import all_queries

QUERIES_REQUIRING_FILES = {
    files.era_means_job,
    files.record_load_job,
    lines.text_glob_scan,
}


@pytest.mark.parametrize("source", ["empty_tables"])
@pytest.mark.parametrize("query", all_queries().values())
def test_query_on_empty_tables(query_rows, query, source):
    if query in QUERIES_REQUIRING_FILES:
        with pytest.raises(FileNotFoundError):
            query_rows()
    elif query is lines.parse_error_count:
        assert [set(row.values()) for row in query_rows()] == [{0}]
    else:
        assert query_rows() == []
