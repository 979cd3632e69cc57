"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the
last returns documents with the input schema. Each result is materialized as Parquet in shared storage, so losing
an executor requires recomputing at most one stage.

The first stage drops null, empty and short texts, and the second drops duplicate rows. Null ids, null sources
and extra columns of any name are passed through. Texts are never truncated, and empty input produces empty
output.

All stages share the same executors, so the whole pipeline uses small Arrow batches. The quality and secret
stages are evaluated lazily, so calling them directly leaves the batch size limit set. `run` restores the
previous setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from beatbook.llm.mixing import mix_sources
from beatbook.llm.near_duplicates import drop_near_duplicates
from beatbook.llm.quality import filter_by_quality
from beatbook.llm.queries import SOURCE_WEIGHTS, packed_pieces, read_documents
from beatbook.llm.runtime import limit_arrow_batch_size, small_batches
from beatbook.llm.secret_scan import redact_secrets
from beatbook.sources.storage import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is missing, too short or too repetitive. Values exactly at a threshold pass."""
    limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Rows are also deduplicated by id. Rows with a null id or no words never count as near-duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No documents are dropped, and null texts stay null."""
    limit_arrow_batch_size(spark)
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears up to three times, with its original id.

    Null is treated as its own source. Duplicate rows count as one document, and texts with no words are excluded.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece an offset in a 2048-token sequence.

    A null or empty text yields one piece containing only the EOS token. Long texts are split into multiple pieces.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("secret_scan", blank_secrets),
    ("source_mix", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Intermediate tables are deleted before returning."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with small_batches(spark), workspace(spark) as write:
        for _, stage in upstream_stages:
            docs = write(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
