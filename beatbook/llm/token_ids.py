"""Batch-encode texts to token ids using a `tokenizers` JSON definition."""

import json
import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from beatbook.llm.fragment_cache import ArrowFragmentCache
from beatbook.llm.words import (
    Chunk,
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    to_single_chunk,
)
from beatbook.llm.worker_memory import remembered

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(
    [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Approximate input size per tokenizer call, kept small because the result objects are large.
_CALL_BYTES = 8192
# Concatenate fragments to about this size, since the per-input overhead is nearly the cost of encoding a word.
_STRING_BYTES = 256


class Encoder:
    """Produces exactly the same ids as the tokenizer, without adding special tokens.

    A byte-level tokenizer never merges across certain boundaries, such as the start of a word. Texts are
    split there and each distinct fragment is encoded once. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._splits_words = _splits_words(config)
        # Added tokens are extracted first, so the preceding whitespace is not attached to them.
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._begins_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )
        self._token_bytes = (
            _token_bytes(config, self._tokenizer) if self._splits_words else None
        )
        self._encode_fragments = ArrowFragmentCache(
            self._encode if self._token_bytes is None else self._encode_joined
        )

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        splits = (
            _find_split_points(chunk, self._begins_word)
            if self._splits_words
            else np.zeros(len(chunk.data), bool)
        )
        distinct, fragment_idx, fragment_offsets = chunk.arrow_fragments(splits)
        encoded = to_single_chunk(self._encode_fragments(distinct).take(fragment_idx))
        return encoded.data.view(np.uint32), encoded.offsets[fragment_offsets] // 4

    def _encode_joined(self, fragments: pa.Array) -> pa.Array:
        """Concatenate fragments only at valid split points, encode them, and map the ids back by token byte length."""
        chunk = to_single_chunk(fragments)
        starts = chunk.offsets[:-1]
        joined = _find_split_points(chunk, self._begins_word)[starts] & (
            np.diff(starts // _STRING_BYTES, prepend=-1) == 0
        )
        strings = binary_array(chunk.data, np.append(starts[~joined], len(chunk.data)))
        ids = to_single_chunk(self._encode(strings)).data.view(np.uint32)
        return binary_array(
            ids,
            4
            * np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), chunk.offsets
            ),
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        for chunk in iter_chunks(texts, _CALL_BYTES):
            inputs = texts[chunk.rows].cast(pa.large_string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return binary_array(np.frombuffer(ids, np.uint32), 4 * np.array(offsets))


def get_shared_encoder(tokenizer_json: str) -> Encoder:
    """Return an encoder shared by all tasks on a worker, cached until the worker switches workloads."""
    return remembered(Encoder, tokenizer_json)


def _splits_words(config: dict) -> bool:
    """Check for a standard ByteLevel pre-tokenizer, no normalizer and no added token that spans a split point."""
    pre_tok = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex", True)
        and not pre_tok.get("add_prefix_space")
    )
    crosses_split = (
        token["lstrip"]
        or token["rstrip"]
        or any(char.isspace() or char in ".," for char in token["content"])
        for token in config["added_tokens"]
    )
    return is_standard and config["normalizer"] is None and not any(crosses_split)


def _token_bytes(config: dict, tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a byte-level tokenizer's byte length per id, or None unless its tokens cover every input exactly."""
    model = config["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if (
        model.get("type") != "BPE"
        or has_affixes
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    ):
        return None
    added_tokens = tokenizer.get_added_tokens_decoder()
    ids = np.array([*model["vocab"].values(), *added_tokens])
    lengths = np.array(
        [
            *map(len, model["vocab"]),
            *(len(token.content.encode()) for token in added_tokens.values()),
        ]
    )
    lengths_by_id = np.zeros(ids.max() + 1, np.int64)
    lengths_by_id[ids] = lengths
    # An added token may share its id with a vocabulary token of a different length.
    return lengths_by_id if (lengths_by_id[ids] == lengths).all() else None


def _find_split_points(chunk: Chunk, is_word_start: np.ndarray) -> np.ndarray:
    """Mark split points before the last whitespace preceding a word, and between a letter and a period or comma."""
    data = chunk.data
    splits = np.zeros(len(chunk.data), bool)
    splits[:-1] = chunk.blanks()[:-1] & is_word_start[data[1:]]
    # Ignore the lookahead at the last byte of each text, since the next byte belongs to a different text.
    splits[chunk.offsets[chunk.offsets > 0] - 1] = False
    splits[1:] |= ((data[:-1] | 0x20) - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return splits
