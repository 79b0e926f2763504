"""Lexicon matches against a plain search, and exceptions learned from made-up documents."""

from __future__ import annotations

import random

from barwise.llm import toxicity
from barwise.llm.toxicity import Lexicon, fold


def plain_matches(lexicon: Lexicon, folded: str) -> dict[int, float]:
    found = {}
    for start in range(len(folded)):
        weights = [w for e, w in lexicon.weights.items() if folded.startswith(e, start)]
        inside = any(
            folded.startswith(e, s) and s <= start < s + len(e) - 1 for e in lexicon.exceptions for s in range(start + 1)
        )
        if weights and not inside:
            found[start] = max(weights)
    return found


def test_equals_plain_search():
    # Made-up words: one insult, words that begin like it, and phrases in which it is harmless.
    lexicon = Lexicon({" grub": 3.0, " grubnik ": 5.0, " zorp ": 4.0}, {" grubber ", " sea grubnik ", " zorp club "})
    choice = random.Random(1)
    words = ["grubnik", "GRUBN1K", "grubber", "grubs", "sea", "zorp", "club", "a"]
    for n in range(60):
        folded = fold(" ".join(choice.choices(words, k=n % 9)))
        assert toxicity.matches(lexicon.automaton(), folded) == plain_matches(lexicon, folded)


def test_phrases_are_learned_as_exceptions(spark):
    # Made-up rows: an invented insult is toxic, except in the name of an invented animal.
    rows = [(i, "you {} of the {} town".format("grubnik" if i % 3 == 1 else "friend", i)) for i in range(900)]
    rows += [(i, f"a sea grubnik swims past pier {i}") for i in range(900, 912)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 900 and i % 3 == 1)) for i, _ in rows], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, labels)
    assert " sea grubnik " in lexicon.exceptions and " grubnik " not in lexicon.exceptions
    found = {r[0]: r[1] >= 0.5 for r in toxicity.score(docs, lexicon).collect()}
    assert found == {i: i < 900 and i % 3 == 1 for i, _ in rows}
