"""Tests for Arrow batch sizes and memory retention in Python workers. The texts and password are synthetic."""

import gc
import mmap
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from beatbook.llm import runtime
from beatbook.llm.near_duplicates import near_duplicate_groups
from beatbook.llm.packing import tokenize_and_split, pack_pieces
from beatbook.llm.queries import PACKING_TOKENIZER, tokenizer_file
from beatbook.llm.runtime import make_arrow_udf, map_batches
from beatbook.llm.secret_scan import _redact_batch
from beatbook.llm.token_ids import Encoder, get_shared_encoder
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_words,
)

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    """Yield the Spark session with its Arrow batch byte limit unset."""
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    yield spark
    spark.conf.unset(MAX_BATCH_BYTES_CONF)


def long_texts(spark):
    return spark.range(1600, numPartitions=1).selectExpr(
        "id as doc_id", "array_join(sequence(100000000, 100000999), ' ') as text"
    )


def measure_batch_sizes(docs_df):
    def measure_batch(batch):
        yield pa.record_batch(
            {"length": [1], "rows": [len(batch)], "bytes": [batch.nbytes]}
        )

    return map_batches(
        docs_df, measure_batch, "length bigint, rows bigint, bytes bigint"
    )


def test_packing_reads_all_texts_in_small_batches(session):
    batches = pack_pieces(measure_batch_sizes(long_texts(session)), 16).collect()
    assert (
        sum(batch.rows for batch in batches) == 1600
        and max(batch.bytes for batch in batches) < 5e6
    )
    assert session.conf.get(MAX_BATCH_BYTES_CONF, None) is None


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.blank_secrets]
)
def test_lazily_evaluated_stages_use_small_batches(session, stage):
    batches = measure_batch_sizes(stage(session, long_texts(session), "")).collect()
    assert (
        sum(batch.rows for batch in batches) == 1600
        and max(batch.bytes for batch in batches) < 5e6
    )


def test_pipeline_unsets_batch_limit_after_run(session, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    make_documents_df(session, [" ".join(generate_words(1, 100))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert session.conf.get(MAX_BATCH_BYTES_CONF, None) is None


def test_session_batch_limit_is_preserved_without_splitting_texts_or_groups(session):
    session.conf.set(MAX_BATCH_BYTES_CONF, "100")
    texts = [
        " ".join(replace_random_words(generate_words(doc_id // 3, 300), doc_id, 1))
        for doc_id in range(6)
    ]
    groups = collect_by_id(near_duplicate_groups(make_documents_df(session, texts)))
    assert [groups[doc_id].component_id for doc_id in range(6)] == [0, 0, 0, 3, 3, 3]
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "100"


@pytest.mark.parametrize("by_column", [False, True])
def test_workers_evict_cached_tokenizer_before_unrelated_tasks(spark, by_column):
    def count_live_encoders(ids):
        return pa.array(
            [sum(type(obj) is Encoder for obj in gc.get_objects())] * len(ids)
        )

    docs_df = spark.range(24, numPartitions=24).selectExpr(
        "id as doc_id", "'some words' as text"
    )
    assert (
        tokenize_and_split(docs_df, tokenizer_file(PACKING_TOKENIZER), 1).count() == 24
    )
    if by_column:
        counts_df = docs_df.select(
            make_arrow_udf(spark, count_live_encoders, "bigint")("doc_id")
        )
    else:
        counts_df = map_batches(
            docs_df,
            lambda batch: [pa.record_batch({"n": count_live_encoders(batch)})],
            "n bigint",
        )
    assert [count for (count,) in counts_df.collect()] == [0] * 24


def test_tokenizer_is_reused_across_packing_tasks():
    tokenizer_json = Path(tokenizer_file(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    (first,), (second,) = (
        runtime._run_on_batches(
            lambda _: [get_shared_encoder(tokenizer_json)], [n], True
        )
        for n in (1, 2)
    )
    assert first is second


def test_freed_memory_is_returned_to_os_between_batches(spark):
    retained_blocks = []

    def fragment_heap():
        blocks = [b"x" * size for size in range(50_000, 54_000)]
        # Live blocks prevent the allocator from trimming the heap automatically.
        retained_blocks.extend(blocks[::-100])
        del blocks

    def measure_rss(batch):
        if batch["id"][0].as_py() == 0:
            fragment_heap()
        yield pa.record_batch(
            {
                "bytes": [
                    int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
                ]
            }
        )

    first_batch_rss, second_batch_rss = map_batches(
        spark.range(20_000, numPartitions=1), measure_rss, "bytes bigint"
    ).collect()
    assert first_batch_rss.bytes - second_batch_rss.bytes > 100e6


def test_redact_batch_returns_null_for_texts_without_candidate_secrets():
    texts = pa.array(["plain words " * 1000, "my password=opensesame", None, ""])
    assert _redact_batch("#", texts).to_pylist() == [None, "my #", None, None]
