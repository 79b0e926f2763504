"""Removal of repeated passages against a plain search for every window."""

from __future__ import annotations

import re

import numpy as np
import pytest

from barwise.llm import repeated_passages as rp


def plain(texts: dict[int, str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        results.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return results


def made_texts() -> dict[int, str | None]:
    """Made up for the test: passages copied whole, in part and with changed words, and odd texts."""
    draw = np.random.default_rng(3)
    line = lambda n, kinds=5000: [f"w{i}" for i in draw.integers(kinds, size=n)]
    passages = [line(60) for _ in range(4)]
    texts = []
    for _ in range(60):
        words = line(30)
        for p in draw.integers(4, size=2):
            start, stop = sorted(draw.integers(61, size=2))
            part = list(passages[p][start:stop])
            if part and draw.random() < 0.3:
                part[len(part) // 2] = "changed"
            words += part + line(int(draw.integers(4)), 3)
        texts.append(" ".join(words))
    odd = [None, "", " \n\t", "one", "la " * 500, "la " * 30, "a b \x1c c\x0b\x0cd " * 12, texts[5], texts[5], " ".join(line(400, 2))]
    return {i * 3: t for i, t in enumerate([*odd, *texts, *odd])}


@pytest.mark.parametrize("share", [500, rp.REFERENCE_SHARE])
def test_equals_plain_search(spark, monkeypatch, share):
    monkeypatch.setattr(rp.repeated_windows, "__defaults__", (rp.PASSAGE_WORDS, rp.SEED_WORDS, share))
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, first int, runs string")
    for length in (20, 9):
        found = rp.without_repeats(docs.repartition(4), length)
        assert sorted(map(tuple, found.collect())) == plain(texts, length)
    assert rp.without_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = rp.without_repeats(docs).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0), (1, 0), (2, 50), (None, 0)]


def test_first_ends_of_random_words():
    draw = np.random.default_rng(4)
    for _ in range(200):
        passages = [[b"%d" % i for i in draw.integers(3, size=draw.integers(1, 40))] for _ in range(3)]
        automaton, joined = rp.SuffixAutomaton(), []
        for p in passages:
            automaton.add(p)
            joined.append(p)
        query, length = [b"%d" % i for i in draw.integers(3, size=50)], int(draw.integers(1, 7))
        want = []
        for i in range(len(query) - length + 1):
            before, ends = 0, []
            for p in joined:
                ends += [before + j + length - 1 for j in range(len(p) - length + 1) if p[j : j + length] == query[i : i + length]]
                before += len(p)
            want.append(min(ends, default=-1))
        assert automaton.first_ends(query, length).tolist() == want
