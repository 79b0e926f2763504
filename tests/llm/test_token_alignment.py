"""Token alignment against a plain version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from barwise.llm import token_alignment as ta

# Made up for the tests: nulls, white space of all kinds, control strings, letters outside both vocabularies.
TEXTS = [
    None, "", " ", "x", " lead", "trail ", "a  b\n\n c\t d ", "\x00    é", "漢字 🙂🙂 naïveté", "<|endoftext|> it's <s> <0x0A>",
    "a ▁ b", "unbelievable misunderstandings don't happen", "unbelievable misunderstandings don't happen", "word " * 3000,
    "x \x1c y　z", "tokenization of tokenizers, tokenized", "12345 67,890.12 $%&",
]


def plain(texts: list[str | None]) -> list[tuple]:
    """All columns but doc_id, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, ta.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_FILE))
    chars = ta.byte_of_char()
    found = []
    for text in texts:
        want = b" " + (text or "").encode()
        left = [(i, bytes(chars[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text or "")
        ]
        if not text or not want == b"".join(t for _, t in left) == b"".join(t for _, t in right):
            found.append(None)
            continue
        spans = []
        for side in (left, right):
            at, rows = 0, []
            for i, token in side:
                rows.append((i, at, at + len(token)))
                at += len(token)
            spans.append(rows)
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, s, e in rows if low <= s and e <= high) for rows in spans)
            for low, high in zip([0, *ends], ends)
        ]
        links, j = [], 0
        for i, s, e in spans[0]:
            while spans[1][j][2] <= s:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((i, spans[1][k][0]))
                k += 1
        found.append((len(left), len(right), groups, links))
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (
            *(len(x) if isinstance(x, list) else x for x in f),
            sum(counts[p] == best[p[0]] for p in f[3]),
            sum(counts[p] for p in f[3]),
            hashlib.sha256(";".join(f[2]).encode()).hexdigest(),
        )
        if f
        else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


@pytest.mark.parametrize("pairs_sent", [0, 12, ta.PAIRS_SENT])
def test_alignment_equals_plain_version(spark, pairs_sent):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)] + [(3, "x", "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row int").repartition(3)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (ta.BYTE_LEVEL_FILE, ta.PIECE_FILE)]
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = ta.link_support(ta.aligned(docs, *files), pairs_sent).select(columns).collect()
    assert sorted(map(tuple, found)) == sorted((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows])))
    assert ta.link_support(ta.aligned(docs.limit(0), *files), pairs_sent).count() == 0
