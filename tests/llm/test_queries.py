"""Test the built-in queries against their reference SQL and on empty tables."""

import pytest

from orbitloom.llm import queries, queries_sql
from orbitloom.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    assert_matches_sql,
    read_generated_rows,
    write_corpus,
)

EXPECTED_SCHEMAS = {
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "near_duplicate_texts": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    "token_file_checksums": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
    "rule_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    "token_digests": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "page_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "near_duplicate_embeddings": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the smallest generated corpus, extended with synthetic duplicates and edge-case rows."""
    texts = [
        row[1] for row in read_generated_rows("documents", "sf0.001")
    ] + EDGE_CASE_TEXTS[:-1] * 2
    pages, vectors = read_generated_rows("pages", "sf0.001"), read_generated_rows(
        "embeddings", "sf0.001"
    )
    pages += [
        (-1, None, pages[7][2]),
        (900, "u", None),
        (901, "u", ""),
        (902, "u", pages[7][2]),
    ]
    perturbed_vectors = [
        [a + n / 40 * b for a, b in zip(vectors[0][1], vectors[1][1], strict=True)]
        for n in range(0, 9, 2)
    ]
    vectors += [
        (1000 + n, vector, None)
        for n, vector in enumerate(
            [*perturbed_vectors, None, [0.0], [None, 1.0], [1.0]]
        )
    ]
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        folder, documents=make_document_rows(texts), pages=pages, embeddings=vectors
    )


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_SCHEMAS if hasattr(queries_sql, name.upper())]
)
def test_query_matches_reference_sql(spark, corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, corpus),
        getattr(queries_sql, name.upper()),
        corpus,
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, name):
    result_df = getattr(queries, name)(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[name]}"
    )
    assert result_df.collect() == []


def test_cli_exposes_all_queries_and_writes_output(spark, corpus, tmp_path):
    assert {query.__name__ for query in queries.QUERIES} == EXPECTED_SCHEMAS.keys()
    main(["rule_verdicts", corpus, str(tmp_path / "verdicts")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "verdicts")),
        queries_sql.RULE_VERDICTS,
        corpus,
    )
