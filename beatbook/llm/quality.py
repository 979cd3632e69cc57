"""Quality rules that reject documents that are too short or too repetitive.

Repetition is measured as coverage: the fraction of a text's characters that fall in a word n-gram or
line that occurred earlier in the same text. This takes one pass over the documents and no shuffle.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from beatbook.llm.runtime import make_arrow_udf
from beatbook.llm.words import (
    Chunk,
    Words,
    iter_chunks,
    coverage_mask,
    mix64,
    lengths_to_offsets,
)

# Characters that are common in markup and spam and rare in prose.
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` in a window of
    `window_words` that occurs more than once. The other rules cap the fraction of word characters in duplicate
    lines and, for each (n, fraction) in `max_ngram_shares`, in duplicate n-grams. Short n-grams recur in any
    prose, so their thresholds are higher.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.2
    max_ngram_shares: tuple[tuple[int, float], ...] = (
        (3, 0.4),
        (5, 0.25),
        (7, 0.2),
        (10, 0.18),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and a pass/fail flag for every document.

    Besides `doc_id`, each row has `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (lines that contain a word and duplicate an earlier line), `n_repeat_words` (words in repeated windows, including
    the first occurrence), `base_failed`, `kept`, `dup_line_share` and a `dup_<n>gram_share` for each n.

    Rows are evaluated independently, including duplicates and rows with a null id. A null or empty text scores 0
    on every metric and fails. Thresholds are inclusive. Texts are not truncated, and other columns are ignored.
    """
    with_metrics = docs.select("doc_id", _metrics_column(docs, rules).alias("measures"))
    metrics = col("measures")
    return with_metrics.select(
        "doc_id",
        *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _passes_all_rules(metrics, rules).alias("kept"),
        *(
            _char_fraction(metrics, name).alias(f"{name}_share")
            for name in _fraction_limits(rules)
        ),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` keeps, with all their columns."""
    return docs.filter(_passes_all_rules(_metrics_column(docs, rules), rules))


def _fraction_limits(rules: QualityRules) -> dict[str, float]:
    return {"dup_line": rules.max_line_share} | {
        f"dup_{n}gram": limit for n, limit in rules.max_ngram_shares
    }


def _char_fraction(metrics: Column, name: str) -> Column:
    return metrics[name] / greatest(metrics["word_chars"], lit(1))


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    return (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )


def _passes_all_rules(metrics: Column, rules: QualityRules) -> Column:
    violations = (
        _char_fraction(metrics, name) > limit
        for name, limit in _fraction_limits(rules).items()
    )
    return ~reduce(or_, violations, _fails_base_rules(metrics, rules))


def _metrics_column(docs: DataFrame, rules: QualityRules) -> Column:
    names = [*_COUNT_COLUMNS, *_fraction_limits(rules)]
    return_type = ", ".join(f"{name} bigint" for name in names)
    return make_arrow_udf(
        docs.sparkSession, partial(_compute_metrics_batch, rules, names), return_type
    )(col("text"))


def _compute_metrics_batch(
    rules: QualityRules, names: list[str], texts: pa.Array
) -> pa.Array:
    results = [_compute_metrics(chunk, rules) for chunk in iter_chunks(texts)]
    return pa.StructArray.from_arrays(
        [np.concatenate([metrics[name] for metrics in results]) for name in names],
        names,
    )


def _compute_metrics(chunk: Chunk, rules: QualityRules) -> dict[str, np.ndarray]:
    words = Words(chunk)
    char_counts = (
        words.ends - words.starts - _bytes_per_word(words, chunk.data & 0xC0 == 0x80)
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": words.per_text(char_counts),
        "n_symbols": words.per_text(_bytes_per_word(words, _IS_SYMBOL[chunk.data])),
    }
    metrics["n_dup_lines"], metrics["dup_line"] = _count_duplicate_lines(
        words, char_counts
    )

    starts = np.arange(len(words))
    for n in sorted({rules.window_words, *(n for n, _ in rules.max_ngram_shares)}):
        starts = starts[starts + n <= words.first[words.owner[starts] + 1]]
        has_duplicate, seen_before = _flag_duplicates(
            words.rolling_hashes(starts, n), words.owner[starts]
        )
        metrics[f"dup_{n}gram"] = words.per_text(
            char_counts
            * coverage_mask(starts[seen_before], starts[seen_before] + n, len(words))
        )
        # A longer n-gram can only repeat where its prefix does.
        starts = starts[has_duplicate]
        if n == rules.window_words:
            metrics["n_repeat_words"] = words.per_text(
                coverage_mask(starts, starts + n, len(words))
            )
    return metrics


def _bytes_per_word(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.searchsorted(words.ends, np.flatnonzero(byte_mask), "right"),
        minlength=len(words),
    )


def _flag_duplicates(
    hashes: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for items repeated within a text: all occurrences, and all occurrences after the first."""
    keys = hashes.view(np.uint64) + mix64(doc_idx)
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    has_duplicate = np.zeros(len(keys), bool)
    has_duplicate[order[ties]] = has_duplicate[order[ties + 1]] = True
    duplicate_idx = np.flatnonzero(has_duplicate)
    seen_before = has_duplicate.copy()
    seen_before[duplicate_idx[np.unique(keys[duplicate_idx], return_index=True)[1]]] = (
        False
    )
    return has_duplicate, seen_before


def _count_duplicate_lines(
    words: Words, char_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the lines that repeat an earlier line and their word characters. Skip lines with no words."""
    chunk = words.chunk
    newlines = np.flatnonzero(chunk.data == ord("\n"))
    starts = np.sort(np.concatenate([chunk.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([chunk.offsets[1:], newlines]))
    first_word = np.searchsorted(words.starts, starts)
    end_word = np.searchsorted(words.starts, ends)
    lines = np.flatnonzero(end_word > first_word)
    lines = lines[
        _flag_duplicates(
            chunk.hash_bytes(starts[lines], ends[lines]), words.owner[first_word[lines]]
        )[1]
    ]
    doc_idx = words.owner[first_word[lines]]
    char_offsets = lengths_to_offsets(char_counts)
    line_chars = char_offsets[end_word[lines]] - char_offsets[first_word[lines]]
    return np.bincount(doc_idx, minlength=len(chunk)), np.bincount(
        doc_idx, line_chars, len(chunk)
    ).astype(np.int64)
