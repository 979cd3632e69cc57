"""Deduplicate exact substrings across a corpus using seed-and-extend.

Seed: winnowing selects the k-gram with the smallest hash in each `min_words` window as its anchor. Identical
windows select the same anchor, so no duplicate is missed, while only about one word in seven emits a row.
Each occurrence of an anchor is then joined to its first occurrence.

Extend: each match is extended in both directions across all windows that selected its anchor, by comparing
rolling hashes. This succeeds immediately inside a duplicated passage, but fails at the passage boundaries or
when the source is a third document. In those cases the anchor is extended word by word, for every left/right
split that reaches `min_words`, and compared with all other occurrences extended the same way.

Remove: each document's extended matches are merged into maximal duplicate spans, which are removed.

Occurrences are only compared with an aggregate, so even very common passages cause no pairwise join explosion.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from beatbook.llm.runtime import map_batches, deduplicate_by_id, stepwise
from beatbook.llm.words import (
    Words,
    binary_array,
    iter_chunks,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
)
from beatbook.operators.skew import join_on
from beatbook.sources.storage import materialize

_SEED_SCHEMA = "anchor bigint, doc_id bigint, start int, windows int, extension bigint"
_EXTENSION_SCHEMA = "anchor bigint, doc_id bigint, start int, extension bigint"
_SPAN_TYPE = "struct<start: bigint, end: bigint>"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, repeats array<{_SPAN_TYPE}>, text string"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position, and the first is kept. Duplicates are detected on
    the original input, and words are compared without normalization. `anchor_words` only affects performance.

    Returns `doc_id`, `n_words`, `n_removed`, `repeats` (the maximal removed word ranges, zero-based and
    end-exclusive) and `text`, in which the remaining words keep their trailing whitespace.

    Null texts stay null and have no words; texts shorter than `min_words` are unchanged. Rows are deduplicated
    by id, keeping the lexicographically greatest text. Rows with a null id cannot be ordered, so they pass
    through unchanged without affecting other rows. Texts are processed in full. Other columns are ignored.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("runs and anchors need at least one word")
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    with_ids = texts.filter(col("doc_id").isNotNull())
    with stepwise(docs.sparkSession) as stage:
        with stepwise(docs.sparkSession) as stage_temp:
            winnow = partial(_seed_batch, min_words, min(anchor_words, min_words))
            seeds = stage(
                _filter_repeated_anchors(
                    stage_temp(map_batches(with_ids, winnow, _SEED_SCHEMA))
                )
            )
        matches = stage(_match_first_occurrence(seeds, min_words))

        pending = matches.filter(~col("extends_fully")).groupBy("doc_id")
        pending = pending.agg(
            collect_list(struct("anchor", "start", "end")).alias("spans")
        )
        extend = partial(_extend_batch, min_words)
        extended = stage(
            map_batches(
                with_ids.join(pending.hint("shuffle_hash"), "doc_id"),
                extend,
                _EXTENSION_SCHEMA,
            )
        )

        spans = (
            matches.filter("extends_fully")
            .select("doc_id", "start", "end")
            .union(_find_duplicate_extensions(extended, min_words))
        )
        repeats = materialize(
            spans.groupBy("doc_id").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    return map_batches(
        texts.join(repeats.hint("shuffle_hash"), "doc_id", "left"),
        _remove_spans_batch,
        _RESULT_SCHEMA,
    )


def _filter_repeated_anchors(seeds: DataFrame) -> DataFrame:
    repeated_anchors = (
        seeds.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    return join_on(seeds, repeated_anchors, ["anchor"], "left_semi")


def _match_first_occurrence(seeds: DataFrame, min_words: int) -> DataFrame:
    """Return candidate duplicate seeds, flagging those that fully match their anchor's first seed.

    A first seed is never a duplicate. It is included, with `extends_fully` false, only if needed for comparison.
    """
    seed = struct("doc_id", "start", "extension")
    first_seeds = seeds.groupBy("anchor").agg(
        F.min(seed).alias("first"),
        (F.min("extension") != F.max("extension")).alias("varies"),
    )
    is_later = seed != col("first")
    return (
        join_on(seeds, first_seeds, ["anchor"])
        .filter(is_later | col("varies"))
        .select(
            "anchor",
            "doc_id",
            "start",
            (col("start") + col("windows") + (min_words - 1)).alias("end"),
            (is_later & (col("extension") == col("first.extension"))).alias(
                "extends_fully"
            ),
        )
    )


def _find_duplicate_extensions(extensions: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of `min_words`-word extensions that match an earlier occurrence of the same anchor."""
    pos = struct("doc_id", "start")
    stats = extensions.groupBy("anchor", "extension").agg(
        F.min(pos).alias("first"), count("*").alias("n")
    )
    duplicates = join_on(
        extensions, stats.filter(col("n") > 1), ["anchor", "extension"]
    ).filter(pos != col("first"))
    return duplicates.select("doc_id", "start", (col("start") + min_words).alias("end"))


def _seed_batch(
    min_words: int, anchor_words: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one seed per run of consecutive windows that share an anchor, with a hash of the words they cover."""
    for chunk in iter_chunks(batch["text"]):
        words = Words(chunk)
        windows = words.window_starts(min_words)
        if not len(windows):
            continue
        kgram_hashes = words.rolling_hashes(
            np.arange(len(words) - anchor_words + 1), anchor_words
        )
        anchor_idx = _sliding_window_argmin(kgram_hashes, min_words - anchor_words + 1)[
            windows
        ]
        run_starts = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
        starts = windows[run_starts]
        counts = np.diff(run_starts, append=len(windows))
        doc_idx = words.owner[starts]
        yield pa.record_batch(
            {
                "anchor": kgram_hashes[anchor_idx[run_starts]],
                "doc_id": batch["doc_id"][chunk.rows].take(doc_idx),
                "start": (starts - words.first[doc_idx]).astype(np.int32),
                "windows": counts.astype(np.int32),
                "extension": words.rolling_hashes(starts, counts + min_words - 1),
            }
        )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & 0xFFFFFFFF


def _flatten_spans(
    spans: pa.Array, words: Words
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's flattened spans, their document indices and their chunk-relative start and end word offsets."""
    flat = spans.flatten()
    doc_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return (
        flat,
        doc_idx,
        *(
            flat.field(bound).to_numpy() + words.first[doc_idx]
            for bound in ("start", "end")
        ),
    )


def _extend_batch(min_words: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batch["text"]):
        words = Words(chunk)
        seeds, doc_idx, starts, ends = _flatten_spans(batch["spans"][chunk.rows], words)
        counts = ends - starts - min_words + 1
        window_starts = concat_ranges(starts, counts)
        seed_idx = np.repeat(np.arange(len(seeds)), counts)
        yield pa.record_batch(
            {
                "anchor": seeds.field("anchor").take(seed_idx),
                "doc_id": batch["doc_id"][chunk.rows].take(doc_idx[seed_idx]),
                "start": (window_starts - words.first[doc_idx[seed_idx]]).astype(
                    np.int32
                ),
                "extension": words.rolling_hashes(window_starts, min_words),
            }
        )


def _remove_spans_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batch["text"]):
        words = Words(chunk)
        removed = coverage_mask(
            *_flatten_spans(batch["spans"][chunk.rows], words)[2:], len(words)
        )
        continues = np.zeros(len(words) + 1, bool)
        continues[1:-1] = removed[1:] & removed[:-1]
        continues[words.first] = False
        starts = np.flatnonzero(removed & ~continues[:-1])
        ends = np.flatnonzero(removed & ~continues[1:]) + 1
        doc_idx = words.owner[starts]
        spans = pa.StructArray.from_arrays(
            [starts - words.first[doc_idx], ends - words.first[doc_idx]],
            ["start", "end"],
        )

        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(chunk.data))[ends], chunk.offsets[doc_idx + 1]
        )
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(chunk.data),
        )
        keep = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(starts, words.first)
        deduped = binary_array(
            chunk.data[keep],
            chunk.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][chunk.rows],
                "n_words": words.counts,
                "n_removed": words.per_text(removed),
                "repeats": pa.ListArray.from_arrays(span_offsets, spans),
                "text": pc.if_else(
                    batch["text"][chunk.rows].is_valid(),
                    deduped.cast(batch["text"].type),
                    None,
                ),
            }
        )
