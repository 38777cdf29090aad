"""Test the corpus queries against their reference SQL and on empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmill.llm import queries, queries_sql
from starmill.queries.dataset import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

QUERIES = {
    query.__name__: query
    for query in (
        queries.packed_sequences,
        queries.token_round_trip,
        queries.toxicity_scores,
        queries.near_duplicate_documents,
        queries.near_duplicate_vectors,
        queries.page_texts,
        queries.document_licenses,
        queries.exact_duplicates,
        queries.archive_round_trip,
        queries.document_languages,
        corpus_pipeline.run,
    )
}


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    """Return a directory of empty tables with the sample dataset's schemas."""
    empty_dir = str(tmp_path_factory.mktemp("no rows"))
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(table_path(sample_dir, name))
        pq.write_table(schema.empty_table(), table_path(empty_dir, name))
    return empty_dir


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, name):
    assert len(results[name].result()) == 0


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("exact_duplicates", "documents", "text"),
        ("archive_round_trip", "pages", "html"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, name, table, column):
    sample = pq.read_table(table_path(sample_dir, table))
    edge_cases = [
        {sample.column_names[0]: -n, column: text}
        for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
    ]
    input_table = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    pq.write_table(input_table, table_path(str(tmp_path), table))
    with duckdb.connect() as conn:
        conn.register(table, input_table)
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, str(tmp_path)), expected)
