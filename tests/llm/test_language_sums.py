"""Word probabilities against a plain sum over all segmentations, whatever the length of the word."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from barwise.llm import language_id

VOCABULARY = ["a", "b", "c", "ab", "bab", "abca", "cc", "漢字"]


def plain_sum(word: str, prob_of: dict[str, float]) -> float:
    if not word:
        return 1.0
    first = prob_of.get(word[0], language_id.UNKNOWN) * plain_sum(word[1:], prob_of)
    return first + sum(p * plain_sum(word[len(s) :], prob_of) for s, p in prob_of.items() if len(s) > 1 and word.startswith(s))


@pytest.fixture(scope="module")
def pieces():
    return language_id.Pieces(VOCABULARY)


@pytest.fixture(scope="module")
def prob(pieces):
    table = np.random.default_rng(3).random((pieces.size, 2)) / pieces.size
    table[0], table[1] = 0, language_id.UNKNOWN
    return table


@pytest.mark.parametrize("longest", [3, 20])
def test_equals_sum_over_all_segmentations(pieces, prob, monkeypatch, longest):
    monkeypatch.setattr(language_id, "LONGEST_RUN", longest)
    letters = random.Random(5)
    words = ["", "x", "xxxxxx", *("".join(letters.choices("abcx漢字", (9, 9, 5, 1, 1, 1), k=k)) for k in range(1, 15))]
    number = {p: int(pieces.ending(pieces.codes([p])[0])[-1, len(p) - 1]) for p in {*VOCABULARY, "漢", "字"}}
    found = language_id.log_probabilities(pieces, words, prob)
    for language in (0, 1):
        prob_of = {p: prob[i, language] for p, i in number.items()}
        assert found[:, language] == pytest.approx([math.log(plain_sum(w, prob_of)) for w in words])


def test_long_words_have_finite_sums(pieces, prob):
    words = ["ab" * 20_000, "x" * 5_000, "漢字" * 5_000]
    found = language_id.log_probabilities(pieces, words, prob * 1e-12)
    assert np.isfinite(found).all() and (found < 0).all()
    assert "".join(pieces.parts("abxcc漢字ab")) == "abxcc漢字ab"
    assert pieces.parts("xx漢字漢字c") == ["x", "x", "漢字", "漢字", "c"]
