"""Detect licenses by k-gram matching and diagonal voting, using only built-in Spark functions.

Every word k-gram of every document is hashed and joined to the template k-grams. Each hit votes for a
diagonal: the document offset where the template would begin. A verbatim copy puts all its votes on one diagonal,
and each inserted or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged into one
span. A span is reported if its words match the template's, in order, and meet its minimum coverage.

The documents are scanned once. The template index is broadcast, and only votes are shuffled, never the text.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from beatbook.llm.license_templates import TEMPLATES, Template

# After ASCII lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum total word count across all templates, which bounds the broadcast size.
MAX_TEMPLATE_WORDS = 500_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    drift: int = 4,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches`: each document's template matches, sorted by position.

    A match has `start` and `end` (0-based word offsets, end exclusive), `template`, `label` and `score`, the
    fraction of the template's words found. Diagonals at most `drift` words apart are merged, except for templates
    that must match in full. A template of fewer than `k` words is matched as a single shorter n-gram.

    The result has one row per distinct id and text, so duplicate rows count once, and a null id is treated like
    any other. A null or empty text has no words or matches. Texts are not truncated; other columns are ignored.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(_LOWER))
        for template in templates
    ]
    if not (
        template_words
        and all(template_words)
        and sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"each template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
        )
    ngrams = _extract_ngrams(
        docs, sorted({min(k, len(words)) for words in template_words})
    )
    template_index = _build_template_index(docs.sparkSession, templates, k)

    joined = ngrams.join(broadcast(template_index), "hash", "left")
    # Always keep a document's first n-gram, so that documents without hits don't need a second scan.
    candidates = joined.filter(col("template").isNotNull() | (col("position") == 0))
    # Guard against hash collisions: a vote counts only if the words are equal too.
    vote = when(
        col("gram") == col("template_gram"), struct("position", "template_position")
    )
    diagonal = (col("position") - col("template_position")).alias("diagonal")
    diagonals = candidates.groupBy(*_DOCUMENT_COLUMNS, "template", diagonal).agg(
        collect_set(vote).alias("votes")
    )

    spans = _verify_alignments(
        _merge_adjacent_diagonals(diagonals.repartition(*_DOCUMENT_COLUMNS), drift)
    )
    doc_matches = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list("match")).alias("matches")
    )
    return doc_matches.drop("text_hash")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )


def _extract_ngrams(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the n-gram of each length at each position, padded with nulls at the end of the text."""
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id", xxhash64(text).alias("text_hash"), _tokenize(text).alias("words")
    )
    shifted = (
        F.slice("words", offset + 1, size("words")).alias(f"w{offset}")
        for offset in range(lengths[-1])
    )
    word_windows = tokenized.select(
        "doc_id",
        "text_hash",
        size("words").cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("runs"),
    ).select(*_DOCUMENT_COLUMNS, posexplode_outer("runs").alias("position", "run"))
    ngrams = array(
        *(
            array(*(col(f"run.w{offset}") for offset in range(length)))
            for length in lengths
        )
    )
    position = coalesce("position", lit(0)).alias("position")
    return word_windows.select(
        *_DOCUMENT_COLUMNS, position, explode(ngrams).alias("gram")
    ).withColumn("hash", xxhash64("gram"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    rows = (
        struct(
            lit(template.name).alias("name"),
            lit(template.label).alias("label"),
            lit(float(template.min_coverage)).alias("min_coverage"),
            lit(template.text).alias("text"),
        )
        for template in templates
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .withColumn("words", _tokenize(col("text")))
    )
    with_sizes = tokenized.withColumns(
        {"size": size("words"), "k": least(size("words"), lit(k))}
    )
    starts = sequence(lit(1), col("size") - col("k") + 1)
    ngrams = transform(starts, lambda start: F.slice("words", start, col("k")))
    return with_sizes.select(
        struct("name", "label", "min_coverage", "size", "k").alias("template"),
        posexplode(ngrams).alias("template_position", "template_gram"),
    ).withColumn("hash", xxhash64("template_gram"))


def _merge_adjacent_diagonals(diagonals: DataFrame, drift: int) -> DataFrame:
    """Merge nearby diagonals into one row per band, with its votes sorted by document position."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    can_merge = (col("diagonal") - lag("diagonal").over(window) <= drift) & (
        col("template.min_coverage") < 1
    )
    flagged = diagonals.withColumn("opens", when(can_merge, 0).otherwise(1))
    by_band = flagged.withColumn("band", F.sum("opens").over(window)).groupBy(
        *_DOCUMENT_COLUMNS, "template", "band"
    )
    return by_band.agg(sort_array(flatten(collect_list("votes"))).alias("votes"))


def _verify_alignments(bands: DataFrame) -> DataFrame:
    """Score each band by the words aligned in order with the template; `match` is null below the minimum coverage."""
    template = col("template")

    def make_state(n_words: Column, end: Column, template_end: Column) -> Column:
        return struct(
            n_words.alias("words"), end.alias("end"), template_end.alias("template_end")
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        end = vote["position"] + template["k"]
        template_end = vote["template_position"] + template["k"]
        n_new_words = least(
            template["k"], end - acc["end"], template_end - acc["template_end"]
        )
        return when(
            n_new_words > 0, make_state(acc["words"] + n_new_words, end, template_end)
        ).otherwise(acc)

    aligned = bands.withColumn(
        "walk", aggregate("votes", make_state(lit(0), lit(0), lit(0)), extend_alignment)
    )
    score = col("walk.words") / template["size"]
    match = struct(
        get("votes", 0)["position"].cast("long").alias("start"),
        col("walk.end").cast("long").alias("end"),
        template["name"].alias("template"),
        template["label"].alias("label"),
        score.alias("score"),
    )
    return aligned.select(
        *_DOCUMENT_COLUMNS,
        when(score >= template["min_coverage"], match).alias("match"),
    )
