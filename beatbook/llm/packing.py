"""Pack tokenized documents into training sequences with little padding.

`tokenize_and_split` produces the pieces, `pack_pieces` assigns each a sequence and offset, and
`assemble_sequences` concatenates the token ids. The planner only receives the histogram of piece lengths. Each
piece is then mapped to a slot in the plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from beatbook.llm.packing_plan import PackingPattern, plan_sequences
from beatbook.llm.runtime import map_batches, small_batches
from beatbook.llm.token_ids import get_shared_encoder
from beatbook.llm.words import (
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from beatbook.operators.skew import with_row_number
from beatbook.sources.storage import staged

CONTEXT_LENGTH = 2048

# Larger chunks have a lower proportion of distinct words.
_CHUNK_BYTES = 2 << 20
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into full windows plus at most one shorter remainder.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`,
    encoded as little-endian uint32. The tokenizer file is read on the driver and shipped with the job.

    A null or empty text yields only `end_id`. Every row is processed, including duplicates (as in a data mix)
    and rows with a null id. Texts are not truncated, and other columns are ignored.
    """
    tokenize = partial(
        _tokenize_and_split_batch,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        window,
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"),
        tokenize,
        schema,
        remembers=True,
    )


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3
) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` within it, so that pieces are contiguous.

    `pieces` must have a `length` from 1 to `window`; null or out-of-range values raise ValueError. Other
    columns are preserved, but existing `sequence_id` and `offset` columns are replaced. Pieces of equal length
    are ordered by row hash, so the result is deterministic and each sequence mixes documents from across the corpus.
    """
    payload = pieces.drop("sequence_id", "offset")
    wrapped = payload.select(col("length").cast("long"), struct("*").alias("piece"))
    with small_batches(pieces.sparkSession), staged(wrapped) as staged_pieces:
        histogram = np.zeros(window + 1, np.int64)
        length_or_zero = when(
            col("length").between(1, window), col("length")
        ).otherwise(0)
        for length, count in staged_pieces.groupBy(length_or_zero).count().collect():
            histogram[length] = count
        if histogram[0]:
            raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
        ranked = with_row_number(staged_pieces, ["length"], [xxhash64("piece")], "rank")

    # Every pattern exhausts a length or a combination, so the plan size is bounded by the window size.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, depth))
    )
    slot_rank = col("rank") - 1 - col("first_rank")
    assigned = ranked.join(broadcast(slots), "length").filter(
        (slot_rank >= 0) & (col("rank") <= col("end_rank"))
    )
    return assigned.select(
        "piece.*",
        (col("first_sequence") + floor(slot_rank / col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_rank % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into sequences with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    Sequences are padded to `window` unless their token count is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padded_ids = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _tokenize_and_split_batch(
    definition: str, end_id: int, window: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
        ids, offsets = get_shared_encoder(definition).encode(chunk)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // window)
        doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
        starts = window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][chunk.rows].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": binary_array(ids, 4 * lengths_to_offsets(lengths)).cast(
                    pa.binary()
                ),
            }
        )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, with its rank range and its first piece's sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T.copy()),
        _SLOT_COLUMNS,
    )
