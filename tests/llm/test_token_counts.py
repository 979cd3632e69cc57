"""Tests for token counts against a reference unigram tokenizer with the same vocabulary."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from beatbook.llm.queries import COUNTING_VOCABULARY, tokenizer_file
from beatbook.llm.token_counts import UnigramCounter, count_tokens
from beatbook.llm.words import iter_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(6))
def test_counts_match_tokenizer_on_ties_and_unknown_characters(seed, byte_fallback):
    rng = Random(seed)
    candidate_pieces = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("abé ", repeat=length)
    ]
    scores = {
        piece: -float(rng.randint(1, 4))
        for piece in candidate_pieces
        if rng.random() < 0.7 / len(piece)
    }
    reserved_tokens = [
        ("<unk>", -1.0),
        *((f"<0x{byte:02X}>", -1.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        Unigram([*reserved_tokens, *scores.items()], 0, byte_fallback)
    )
    texts = [
        "".join(rng.choices("aaabbéé  x😀", k=rng.randrange(30))) for _ in range(1500)
    ]
    (chunk,) = iter_chunks(pa.array(texts))
    (counts,) = UnigramCounter(scores, byte_fallback).count_all(chunk)
    assert counts.tolist() == [
        len(encoding.ids) for encoding in tokenizer.encode_batch(texts)
    ]


def test_tie_break_prefers_longer_final_piece():
    assert (
        UnigramCounter(
            {"a": -1, "b": -1, "cd": -1, "abc": -2, "d": -1}, byte_fallback=False
        ).count("abcd")
        == 3
    )


def test_count_tokens_uses_model_file_vocabulary(spark):
    model_path = tokenizer_file(COUNTING_VOCABULARY)
    model = SentencePieceProcessor(model_file=model_path)
    tokenizer = Tokenizer(
        Unigram(
            [(model.id_to_piece(n), model.get_score(n)) for n in range(len(model))],
            0,
            True,
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "Zwölf  Boxkämpfer\njagen    Viktor, 語 ▁quer. ",
        " ".join(generate_words(1, 200_000)),
    ]
    records = [*enumerate(texts), (3, "one"), (None, "no id")]
    expected = [
        (doc_id, len(tokenizer.encode(model.normalize(text or "")).ids))
        for doc_id, text in records
    ]
    assert expected[:2] == [(0, 0), (1, 0)]
    assert_same_rows(
        rows(count_tokens(make_documents_df(spark, records), model_path)), expected
    )
    expected_cross_check = [
        (*row, len(model.encode(text or "")))
        for row, (_, text) in zip(expected, records)
    ]
    assert_same_rows(
        rows(
            count_tokens(
                make_documents_df(spark, records), model_path, cross_check=True
            )
        ),
        expected_cross_check,
    )
    assert rows(count_tokens(make_documents_df(spark, []), model_path)) == []
