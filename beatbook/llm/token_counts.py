"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass then tracks only the best
score and its token count at each position, so no lattice or backtracking is needed. Texts are split at
boundaries that no piece can span, and each distinct fragment is counted once. No shuffle is required.
"""

from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from beatbook.llm.fragment_cache import FragmentCache
from beatbook.llm.runtime import make_arrow_udf
from beatbook.llm.words import Chunk, iter_chunks, lengths_to_offsets

# SentencePiece's space symbol, and its unknown-character penalty relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Appending this protobuf message to a model disables its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def count_tokens(
    docs: DataFrame, model_path: str, cross_check: bool = False
) -> DataFrame:
    """Return `doc_id` and `n_tokens`, the length of each text's best segmentation, excluding BOS and EOS tokens.

    Pieces, scores and normalization rules come from a SentencePiece model file, which is read on the driver
    and shipped to the executors. Scores are summed in double precision. Other model types, such as BPE, are
    also treated as unigram vocabularies, so their own encoders will segment differently. Set `cross_check` to
    add the encoder's exact count as `n_encoder_tokens`.

    As in the tokenizer, ties between paths to a position are broken in favor of the longer last piece.
    With byte fallback, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise
    consecutive unknown characters count as a single token.

    Null or empty texts have 0 tokens. Each row is counted independently and in full, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    names = ["n_tokens", "n_encoder_tokens"] if cross_check else ["n_tokens"]
    schema = ", ".join(f"{name} bigint" for name in names)
    count_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_count_batch, Path(model_path).read_bytes(), names),
        schema,
    )
    return docs.select("doc_id", count_udf(col("text")).alias("counts")).select(
        "doc_id", "counts.*"
    )


class UnigramCounter:
    """Counts the tokens in normalized text, given the score of each vocabulary piece."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._can_cut = self._unspanned_byte_pairs().ravel()
        self._count_fragments = FragmentCache(
            lambda fragments: list(map(self.count, fragments))
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of a text."""
        pieces_by_end = [[] for _ in text]
        for end_idx, piece in self._automaton.iter(text):
            pieces_by_end[end_idx].append(piece)
        scores, counts, prev_unknown = [0.0], [0], False
        for char, pieces in zip(text, pieces_by_end):
            best_score, best_length = -inf, 0
            for length, score in pieces:
                path_score = scores[-length] + score
                if path_score > best_score or (
                    path_score == best_score and length > best_length
                ):
                    best_score, best_length = path_score, length
            if (
                char not in self._scores
                and scores[-1] + self._unknown_score > best_score
            ):
                scores.append(scores[-1] + self._unknown_score)
                counts.append(
                    counts[-1]
                    + (len(char.encode()) if self._byte_fallback else not prev_unknown)
                )
                prev_unknown = True
            else:
                scores.append(best_score)
                counts.append(counts[-best_length] + 1)
                prev_unknown = False
        return counts[-1]

    def count_all(
        self, chunk: Chunk, *cross_checks: FragmentCache[int]
    ) -> list[np.ndarray]:
        """Return per-text token counts from this counter, then from each of `cross_checks` on the same fragments."""
        split_mask = np.zeros(len(chunk.data), bool)
        split_mask[1:] = self._can_cut[
            chunk.data[:-1].astype(np.uint16) << 8 | chunk.data[1:]
        ]
        distinct, fragment_idx, fragment_offsets = chunk.fragments(split_mask)
        all_counts = (
            np.array(counter(distinct), np.int64)
            for counter in (self._count_fragments, *cross_checks)
        )
        return [
            np.diff(lengths_to_offsets(counts[fragment_idx])[fragment_offsets])
            for counts in all_counts
        ]

    def _unspanned_byte_pairs(self) -> np.ndarray:
        """Return a boolean matrix of the byte pairs that are split by a token boundary in every segmentation."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        if not self._byte_fallback:
            maybe_unknown = [
                byte > 0x7F or chr(byte) not in self._scores for byte in range(256)
            ]
            can_split[np.ix_(maybe_unknown, maybe_unknown)] = False
        return can_split


@lru_cache(maxsize=1)
def _load_model(
    model: bytes,
) -> tuple[SentencePieceProcessor, UnigramCounter, FragmentCache[int]]:
    """Load the model once per worker. Space symbols are replaced with plain spaces so that each is one byte."""
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    regular_ids = (
        i for i in ids if not any(is_special(i) for is_special in special_checks)
    )
    scores = {
        processor.id_to_piece(i).replace(SPACE_MARK, " "): processor.get_score(i)
        for i in regular_ids
    }
    encoder = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
    encoder_counter = FragmentCache(
        lambda fragments: list(map(len, encoder.encode(fragments, num_threads=1)))
    )
    return (
        processor,
        UnigramCounter(scores, byte_fallback=any(map(processor.is_byte, ids))),
        encoder_counter,
    )


def _count_batch(model: bytes, names: list[str], texts: pa.Array) -> pa.Array:
    processor, counter, encoder_counter = _load_model(model)
    checks = [encoder_counter] if "n_encoder_tokens" in names else []
    counts = []
    for raw in iter_chunks(texts):
        normalized = [
            processor.normalize(text or "").replace(SPACE_MARK, " ")
            for text in texts[raw.rows].to_pylist()
        ]
        counts += (
            counter.count_all(chunk, *checks)
            for chunk in iter_chunks(pa.array(normalized), 2 * len(raw.data))
        )
    return pa.StructArray.from_arrays(list(np.concatenate(counts, axis=1)), names)
