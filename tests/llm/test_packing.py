"""Test sequence packing: token ids against the tokenizer, plans against length histograms, and round trips."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from beatbook.llm import fragment_cache
from beatbook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from beatbook.llm.packing_plan import nonnegative_least_squares, plan_sequences
from beatbook.llm.queries import PACKING_TOKENIZER, tokenizer_file
from beatbook.llm.token_ids import Encoder
from beatbook.llm.words import Chunk, iter_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import make_df, rows

EDGE_CASE_FRAGMENTS = [
    *"ab Z  \n\n\t\r\x0b\x1c.,.'!1_",
    "'s",
    "'ll",
    "é",
    " ",
    "\u0085",
    " ",
    "　",
    "語",
    "😀",
    "—",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", " the", "extraordinarily" * 3]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(fragment_cache, "MAX_FRAGMENTS", 256)
    rng = Random(3)
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(4000)
    ]
    encoder, actual = Encoder(tokenizer_json), []
    for ids, offsets in map(encoder.encode, iter_chunks(pa.array(texts), 3000)):
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        e.ids
        for e in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def encode_to_lists(encoder, texts, chunk_bytes=1 << 20):
    results = map(
        encoder.encode, iter_chunks(pa.array(texts, pa.string()), chunk_bytes)
    )
    return [
        part.tolist()
        for ids, offsets in results
        for part in np.split(ids, offsets[1:-1])
    ]


def make_spy_encoder():
    """Return an encoder and a function that lists every input passed to its tokenizer."""
    encoder = Encoder(
        Path(tokenizer_file(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    return encoder, lambda: [
        text for call in spy.encode_batch_fast.call_args_list for text in call.args[0]
    ]


def test_uncached_words_are_batched_and_tokenized_once():
    (encoder, get_inputs), text = make_spy_encoder(), "".join(
        f" word{index}" for index in range(5000)
    )
    expected = (
        Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(encoder, ["", text, None, text], 1) == [
        [],
        expected,
        [],
        expected,
    ]
    assert sum(map(len, get_inputs())) == len(text) and len(get_inputs()) < 500


def test_cache_eviction_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(fragment_cache, "MAX_FRAGMENTS", 256)
    encoder, get_inputs = make_spy_encoder()
    for start in range(0, 3000, 100):
        encode_to_lists(
            encoder,
            [
                " common"
                + "".join(f" rare{index}" for index in range(start, start + 100))
            ],
        )
    assert "".join(get_inputs()).count(" common") == 1
    assert len(encoder._encode_fragments) <= 256


def test_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        Chunk,
        "hash_bytes",
        lambda _, starts, ends: (ends - starts).astype(np.uint64) % 3,
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    texts = [" ".join(generate_words(seed, 40)) for seed in range(30)]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encode_to_lists(Encoder(tokenizer.to_str()), texts, 500) == expected


@pytest.mark.parametrize(
    ("missing", "options", "added"),
    [
        ("", {}, ["語語"]),
        ("", {}, ["é"]),
        ("a", {}, []),
        ("ab", {"unk_token": "?", "fuse_unk": True}, []),
        ("", {"continuing_subword_prefix": "##"}, []),
        ("", {"end_of_word_suffix": "</w>"}, []),
    ],
)
def test_token_ids_match_when_token_and_text_lengths_differ(missing, options, added):
    vocabulary = [*sorted(set(ByteLevel.alphabet()) - set(missing)), "##a", "a</w>"]
    tokenizer = Tokenizer(
        BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)},
            [],
            **options,
        )
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(added)
    rng = Random(4)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS + added, k=rng.randrange(25)))
        for _ in range(300)
    ]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encode_to_lists(Encoder(tokenizer.to_str()), texts, 3000) == expected


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.integers(0, 100, 12).astype(float)
    solution = nonnegative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient[solution > 0]).max() < 1e-6
    )


@pytest.mark.parametrize(
    ("lengths", "most_padding"),
    [
        (
            np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 2048 + 1,
            0.005,
        ),
        (np.random.default_rng(0).integers(1, 30, 50_000), 0.005),
        (np.array([1] * 4096 + [2048] * 5), 0),
        # Greedy longest-first packing alone would pair the longest pieces and need one sixth more sequences.
        (np.array([824, 616, 608] * 600), 0),
        (np.array([1025] * 9), 0.5),
    ],
)
def test_plan_uses_each_piece_once_within_padding_limit(lengths, most_padding):
    patterns = plan_sequences(np.bincount(lengths, minlength=2049))
    planned_counts = Counter()
    for pieces, repeats in patterns:
        assert repeats > 0 and 0 < sum(pieces.elements()) <= 2048
        planned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert planned_counts == Counter(lengths.tolist())
    assert (
        1 - lengths.sum() / 2048 / sum(repeats for _, repeats in patterns)
        <= most_padding
    )


def test_documents_round_trip_through_packed_sequences(scattered):
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    seq_len = 96
    texts = (
        [" ".join(generate_words(seed, seed % 70)) for seed in range(300)]
        + EDGE_CASE_TEXTS
        + [" a" * 95, " a" * 96]
    )
    records = [
        *enumerate(texts),
        (None, "no id"),
        *[(1000, "taken again and again")] * 150,
    ]
    packed = pack_pieces(
        tokenize_and_split(
            make_documents_df(scattered, records), tokenizer_path, 1, seq_len
        ),
        seq_len,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 7, seq_len).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, token_counts = Counter(), defaultdict(int)
    for piece in packed.orderBy("sequence_id", "offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + seq_len])
            for start in range(0, len(ids), seq_len)
        )
    assert actual == expected

    for sequence_id, num_tokens in token_counts.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[num_tokens:].tolist()
        assert num_tokens <= seq_len and padding == (
            [] if num_tokens.bit_count() == 1 else [7] * (seq_len - num_tokens)
        )
    assert sum(token_counts.values()) > 0.99 * seq_len * len(sequences)


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(300).selectExpr(
        "id", "id % 7 + 1 as length", "'old' as offset", "id as rank", "id as piece"
    )
    first, second = (
        pack_pieces(pieces.repartition(num_partitions), 16) for num_partitions in (2, 5)
    )
    assert first.columns == ["id", "length", "rank", "piece", "sequence_id", "offset"]
    assert sorted(rows(first)) == sorted(rows(second))


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        rows(
            pack_pieces(
                tokenize_and_split(
                    make_documents_df(spark, []), tokenizer_file(PACKING_TOKENIZER), 1
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(spark, [(0,), (None,), (9,), (8,)], {"length": "bigint"}), 8
        )
