"""Queries that run the corpus operators on the full tables in a data directory, with production settings.

Each query takes a session and the directory, and returns flat columns covering every document. Where DuckDB
can express the same result, the equivalent SQL follows the query and reads from a view named `documents`.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from beatbook.llm.embeddings import embedding_duplicate_groups
from beatbook.llm.license_templates import LICENSE_NAMES
from beatbook.llm.licenses import scan_licenses
from beatbook.llm.mixing import plan_mix
from beatbook.llm.near_duplicates import near_duplicate_groups
from beatbook.llm.packing import tokenize_and_split, pack_pieces
from beatbook.llm.quality import assess_quality
from beatbook.llm.secret_scan import PATTERN_KINDS, scan_secrets
from beatbook.llm.sketches import Similarity
from beatbook.llm.substrings import remove_duplicate_substrings
from beatbook.llm.token_counts import count_tokens
from beatbook.llm.toxicity import score_toxicity, train_chain
from beatbook.llm.words import WORD_PATTERN

# Weights assigned to the sources round-robin, in name order.
SOURCE_WEIGHTS = (1, 2, 3)

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"

_WORDS_SQL = f"SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(threshold=0.85)
    )


NEAR_DEDUP_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, translate(shingle, '{ascii_uppercase}', '{ascii_lowercase}') AS shingle
        FROM (
            SELECT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
            FROM ({_WORDS_SQL}) WHERE len(words) > 0)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    held AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM held x JOIN held y USING (shingle)
        GROUP BY a, b, x.n_shingles, y.n_shingles
        HAVING 100 * count(*) >= 85 * (x.n_shingles + y.n_shingles - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage of 20 or more words, and hash the remaining words."""
    normalized_text = array_join(
        regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0), " "
    )
    deduplicated = remove_duplicate_substrings(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
    WITH texts AS ({_WORDS_SQL}),
    windows AS (
        SELECT doc_id, unnest([{{'start': i, 'run': words[i:i + 19]}}
            FOR i IN generate_series(1, len(words) - 19)], max_depth := 2) FROM texts),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place
        FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1)),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        ANTI JOIN removed USING (doc_id, place) GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return assess_quality(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document mentions or quotes. The base columns cover only the three most common names."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    base_names = [template.name for template in LICENSE_NAMES]
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed 2048-token sequences, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece."""
    return packed_pieces(read_documents(spark, data_dir))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and duplicate group within its label, using a cosine threshold of 0.98."""
    return embedding_duplicate_groups(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


EMBEDDING_DEDUP_SQL = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
            AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
        WHERE a <> b AND list_cosine_similarity(x.vector, y.vector) >= 0.98),
    reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
        vec_id = min(other) AS kept
    FROM reached GROUP BY 1"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count alongside the count from the vocabulary's native encoder."""
    return count_tokens(
        read_documents(spark, data_dir),
        tokenizer_file(COUNTING_VOCABULARY),
        cross_check=True,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with at most three epochs per source."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain that predicts text quality first."""
    docs = read_documents(spark, data_dir)
    chain = train_chain(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ["quality", "toxic"]
    )
    return score_toxicity(docs, chain).select(
        "doc_id", "toxic", "toxic_score", "quality_score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of those detected by pattern alone."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
