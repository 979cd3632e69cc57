"""Test the corpus pipeline from raw documents to packed sequences. The password is a dummy value."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from beatbook.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
)
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    def make_text(seed, num_words=100):
        return " ".join(generate_words(seed, num_words))

    records = [
        (1, make_text(1), "a"),
        (1, make_text(1), "a"),
        (2, " ".join(replace_random_words(generate_words(1, 100), 0, 1)), "b"),
    ]
    records += [
        (3, make_text(3, 99) + " password=opensesame", "b"),
        (4, "again and " * 50, "a"),
        (None, make_text(5), None),
    ]
    records += [
        (6, make_text(6, 60_000), "a"),
        *((10 + index, text, "a") for index, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = make_documents_df(spark, records).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    assert Counter(row.doc_id for row in filtered) == {1: 2, 2: 1, 3: 1, None: 1, 6: 1}
    assert Counter(row.doc_id for row in deduplicated) == {1: 1, 3: 1, None: 1, 6: 1}
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (
        len(redacted) == 4
        and changed_row.text == make_text(3, 99) + " [REDACTED]"
        and changed_row.n_chars == len(changed_row.text)
    )
    sample_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(redacted) and sample_counts[3] == sample_counts[None] == 3
    assert (
        Counter(piece.doc_id for piece in packed if piece.start == 0) == sample_counts
    )
    assert Counter(corpus_pipeline.run(spark, str(tmp_path)).collect()) == Counter(
        packed
    )


def test_redaction_and_mixing_handle_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)]
    )
    counts = {
        name: stage(spark, docs, "").count()
        for name, stage in corpus_pipeline.STAGES[2:4]
    }
    assert counts == {"secret_scan": 10, "source_mix": 5}


def test_empty_input_returns_no_pieces(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
