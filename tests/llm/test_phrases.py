"""Phrases against plain counting of all of them, and the guarantee of merged summaries."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviscope.llm.ngrams import filter_slice, from_planes, ngrams, part_and_key, planes
from reviscope.llm.phrases import merge_summary, without_rare_pairs


@given(st.lists(st.integers(0, 2 ** 32 - 1)))
def test_packed_numbers_come_back(numbers):
    assert from_planes(planes(np.array(numbers, np.uint32))).tolist() == numbers


def test_longer_phrases_are_sent_only_if_their_pairs_are_frequent():
    a, b, c, d = words = np.array([11, 22, 33, 44], np.uint64)
    text = np.array([a, b, c, d, 0, b, c, d, a], np.uint64)
    pairs = dict(zip("ab bc cd bc cd da".split(), list(ngrams(text, 2))[1][2]))
    keys = part_and_key(np.array([pairs["bc"], pairs["cd"]]), 1)[1]
    left = without_rare_pairs(text, np.frombuffer(filter_slice(keys, 1 << 16), np.uint8), 1)
    whole = list(ngrams(words[1:], 3))[2][2].tolist()
    assert [h.tolist() for _, _, h in ngrams(left, 4)][2:] == [whole * 2, []]


@given(st.lists(st.lists(st.integers(0, 40), min_size=1, max_size=60), min_size=1, max_size=8), st.integers(1, 12),
       st.integers(1, 9))
def test_summaries_keep_what_reaches_the_threshold(chunks, capacity, threshold):
    held = (np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    for chunk in chunks:
        held = merge_summary(held, *np.unique(np.array(chunk, np.uint64), return_counts=True), capacity, threshold)
    kept = dict(zip(held[0].tolist(), held[1].tolist()))
    for value, count in Counter(x for c in chunks for x in c).items():
        assert kept.get(value, 0) <= count <= kept.get(value, 0) + held[2]
        assert count < threshold or kept[value] + held[2] >= threshold
