"""Tests for the predefined corpus queries on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from beatbook.llm import queries
from tests.llm.corpus import collect_by_id, make_documents_df
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_dedup, queries.NEAR_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.embedding_dedup, queries.EMBEDDING_DEDUP_SQL),
    ],
    ids=["near", "substring", "embedding"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(statement)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(rows(result_df), cursor.fetchall())


def test_packing_checksums_match_tokenizer_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in rows(
        queries.read_documents(spark, sample_dir).select("doc_id", "text")
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = {
            offset: token_ids[offset : offset + 2048]
            for offset in range(0, len(token_ids), 2048)
        }
        expected += [
            (doc_id, offset, len(piece), zlib.crc32(piece), len(token_ids))
            for offset, piece in pieces.items()
        ]
    actual = rows(queries.sequence_packing(spark, sample_dir))
    assert_same_rows([row[:5] for row in actual], expected)
    assert sum(row[2] for row in actual) > 0.99 * 2048 * len({row[5] for row in actual})


def test_reports_are_derived_from_spans(spark, tmp_path):
    # The password is a dummy test value.
    text = (
        "é passwd: "
        + "ab" * 12
        + " The MIT License, or the Apache License. All rights reserved. mit-license"
    )
    make_documents_df(spark, [text, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:34,hex:10:34"
    assert sorted(rows(queries.secret_scan(spark, str(tmp_path)))) == [
        (0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert sorted(rows(queries.license_scan(spark, str(tmp_path)))) == [
        (0, 15, 3, 4, 13, "apache,mit", "all-rights-reserved,apache,mit", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
    ]
    assert collect_by_id(queries.source_mix(spark, str(tmp_path)))[0][:5] == (
        0,
        14,
        14,
        14.0,
        14,
    )
