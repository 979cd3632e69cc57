"""Tests for byte-level word splitting and hashing against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm.linking import merge_roots
from beatbook.llm.words import Words, iter_chunks
from tests.llm.corpus import reference_components, words_of

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(
    st.lists(
        st.none() | st.text("aAbé😀\0 \t\n\x0b\x0c\r\x1c ", max_size=30), min_size=2
    ),
    st.integers(1, 60),
)
def test_words_respect_document_boundaries_for_any_chunk_size(texts, chunk_size):
    actual = []
    for chunk in iter_chunks(pa.array(texts, pa.string())[1:], chunk_size):
        words = Words(chunk)
        decoded_words = [
            bytes(chunk.data[start:end]).decode()
            for start, end in zip(words.starts, words.ends)
        ]
        actual += [
            decoded_words[doc_start:doc_end]
            for doc_start, doc_end in zip(words.first, words.first[1:])
        ]
    assert actual == [words_of(text) for text in texts[1:]]


def test_word_hash_depends_on_length_and_every_byte():
    distinct_words = {"a" * length for length in range(1, 50)} | {
        "a" + "\0" * length for length in range(40)
    }
    distinct_words |= {
        "a" * offset + "b" + "a" * (length - offset)
        for length in range(45)
        for offset in range(length + 1)
    }
    (chunk,) = iter_chunks(pa.array([" ".join(distinct_words)] * 2))
    first_hashes, second_hashes = np.split(Words(chunk).hashes, 2)
    assert (first_hashes == second_hashes).all() and len(set(first_hashes)) == len(
        distinct_words
    )


def test_rolling_hashes_depend_on_word_order_not_offset():
    (chunk,) = iter_chunks(pa.array(["a b c b a", "x\ta  b\nc"]))
    words = Words(chunk)
    abc, bcb, cba, xab, second_abc = words.rolling_hashes(words.window_starts(3), 3)
    assert abc == second_abc and len({abc, bcb, cba, xab}) == 4


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_root_is_smallest_node_in_each_connected_component(edges):
    assert merge_roots(np.arange(20), *np.array(edges).T).tolist() == list(
        reference_components(range(20), edges).values()
    )
