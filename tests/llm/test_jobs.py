"""Tests that corpus jobs handle empty and all-null tables and run from the CLI."""

import pytest

from hubtally.cli import main
from hubtally.llm.__main__ import JOBS
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import make_df, run_concurrently

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
NULL_INPUT_ROW_COUNTS = {
    "corpus_languages": 4,
    "document_licences": 1,
    "embedding_neighbours": 0,
}


@pytest.fixture(scope="module")
def row_counts(request, spark):
    def count_output_rows(name):
        sources = [
            {
                table: make_df(spark, schema, [{}] * num_rows)
                for table, schema in SCHEMAS.items()
            }
            for num_rows in (0, 2)
        ]
        return [JOBS[name](spark, tables).toArrow().num_rows for tables in sources]

    yield from run_concurrently(request, count_output_rows)


@pytest.mark.parametrize("name", JOBS)
def test_empty_and_null_tables(row_counts, name):
    assert row_counts[name].result() == [0, NULL_INPUT_ROW_COUNTS.get(name, 2)]


def test_cli_saves_job_result(spark, small_tables, tmp_path):
    assert (
        main(
            [
                "document_token_digests",
                small_tables,
                "--save",
                str(tmp_path),
                "--show",
                "0",
            ],
            JOBS,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 200
