"""Test the batch tokenizer and suffix array against pure Python reference implementations."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.llm.suffixes import narrow_intervals, build_suffix_array
from feedsift.llm.words import Words, slice_by_bytes
from tests.llm.corpus import ascii_lower, words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\x00", " ", "\n", "\x0b", "\xa0", "abcdefgh", "y" * 31]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [words_of(ascii_lower(text)) for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    pairs = set(zip(itertools.chain(*expected), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slice_by_bytes_keeps_texts_intact_and_limits_batch_size():
    texts = ["x" * 5_000, None, *["y" * 100] * 20]
    batches = [
        texts[batch_slice] for batch_slice in slice_by_bytes(pa.array(texts), 2_000)
    ]
    assert sum(batches, []) == texts and max(map(len, batches)) <= 4


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
def test_suffixes_are_sorted_and_ranked_up_to_depth(tokens, depth):
    suffix_array, rank = build_suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tokens[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(tokens))) and prefixes == sorted(
        prefixes
    )
    assert rank[suffix_array].tolist() == [
        prefixes.index(prefix) for prefix in prefixes
    ]


def test_narrow_intervals_finds_all_occurrences():
    tokens = np.array([1, 0, 2, 0, 2, 0, 9])
    suffix_array, _ = build_suffix_array(tokens, 7)
    low, high = np.zeros(2, np.int64), np.full(2, 7)
    for depth, query_tokens in enumerate([(0, 2), (2, 2)]):
        low, high = narrow_intervals(
            tokens, suffix_array, low, high, depth, np.array(query_tokens)
        )
    assert sorted(suffix_array[low[0] : high[0]]) == [1, 3] and low[1] == high[1]
