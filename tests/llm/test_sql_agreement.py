"""Compare corpus queries with DuckDB SQL and pure Python references, using sample data plus synthetic edge cases."""

import hashlib
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheafcast.llm import queries, queries_sql
from tests.sessions import sorted_rows


@pytest.fixture(scope="module")
def odd_tables(medium_sample, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name, id_column in (("pages", "page_id"), ("documents", "doc_id")):
        sample = pq.read_table(f"{medium_sample}/{table_name}.parquet")
        first_rows = sample.slice(0, 9).to_pylist()
        edge_case_rows = [
            {},
            {id_column: -1},
            first_rows[0],
            *(row | {id_column: 10**6 + n} for n, row in enumerate(first_rows * 2)),
        ]
        pq.write_table(
            pa.concat_tables(
                [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
            ),
            corpus_dir / f"{table_name}.parquet",
        )
    return corpus_dir


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.page_url_verdicts, queries_sql.PAGE_URL_VERDICTS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.document_quality, queries_sql.DOCUMENT_MEASURES),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.spelling_variants, queries_sql.SPELLING_VARIANTS),
    ],
    ids=["urls", "archive", "measures", "lines", "spellings"],
)
def test_query_matches_duckdb_sql(spark, odd_tables, query, sql):
    with duckdb.connect() as connection:
        for file in odd_tables.iterdir():
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(sql)
        assert sorted_rows(
            query(spark, str(odd_tables)).select(expected.columns)
        ) == sorted_rows(expected.fetchall())


def test_url_verdicts_match_brute_force(spark, odd_tables):
    expected = []
    for page in pq.read_table(odd_tables / "pages.parquet").to_pylist():
        host, path = re.search("://([^/?#]*)([^?#]*)|$", page["url"] or "").groups("")
        host = host.encode().lower().decode()
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        *rule_parts, verdict = max(
            matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=["allow"]
        )
        expected.append(
            (page["page_id"], host, path, "".join(rule_parts) or None, verdict)
        )
    actual_df = queries.page_url_verdicts(spark, str(odd_tables)).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_archived_pages_match_digests_computed_from_source_rows(spark, odd_tables):
    pages = pq.read_table(odd_tables / "pages.parquet").to_pylist()
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    expected = []
    for page_id, payload in payloads:
        canonical_id = (
            max(other_id for other_id, other in payloads if other == payload)
            if len(payload) >= 1000
            else page_id
        )
        record_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert sorted_rows(queries.archived_pages(spark, str(odd_tables))) == sorted_rows(
        expected
    )
