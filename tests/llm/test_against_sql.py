"""Check queries that can be expressed in SQL against their reference SQL run in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCS_SCHEMA
from tests.support import arrow_table, assert_same_rows, rows
from wiredesk.llm import queries


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [None, "", "\n", "ten\nten", " TEN\r\nnine", "é", "É\xa0"]
    texts += [f"ten\n\n{n}\nnine\nnine\nÉ\n " for n in range(8)]
    urls = [
        None,
        "",
        "a.com/",
        "s://a.com",
        "s://COM/",
        "s://x.WWW.example.com/en/?q",
        "s://a.net/es#/",
        "s:///es/",
    ]
    pq.write_table(
        arrow_table(list(enumerate(texts)), DOCS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        arrow_table(list(enumerate(urls)), "page_id bigint, url string"),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.boilerplate_lines, queries.BOILERPLATE_LINES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["lines", "urls"],
)
def test_query_matches_reference_sql(spark, request, data, query, statement):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table()
    result = query(spark, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, rows(expected))
