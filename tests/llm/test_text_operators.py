"""The text operators against plain versions of what they compute, with odd rows among the input."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barwise.llm import (
    byte_bpe,
    chat_format,
    exact_dedup,
    language_id,
    near_dedup,
    quality_classifier,
    quality_rules,
    source_mixing,
    token_store,
    toxicity,
)
from barwise.llm.textbatch import is_held_out

COLUMNS = "doc_id long, text string, lang string, source string, rest string, label string"
GOOD = "the {} of a calm river runs past old mills and quiet farms while birds sing in tall green trees near town {}"
# Made up for the tests: nulls, empty and very long texts, ties, white space of all kinds, control strings.
ODD = [None, "", " ", "x", "X", "a  b\n\n c\t d ", "\x00    é", "漢字 🙂🙂", "<|endoftext|> it's", "word " * 20_000]


@pytest.fixture(scope="module")
def texts():
    near = [GOOD.format(i, "".join("abcdefghij"[int(c)] for c in str(i))) for i in range(12)]
    return [*ODD, *near, *near[:4], near[0].upper(), *(" ".join(f"w{i}x{j}" for j in range(60)) for i in range(10))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "big" if i % 3 else None, "r", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_tiktoken_and_decodes(docs, none, texts):
    tokens = byte_bpe.read_ranks(folder(byte_bpe.RANK_FILE))
    ranks = {t: i for i, t in enumerate(tokens)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: r for r in byte_bpe.encode_documents(docs, folder(byte_bpe.RANK_FILE)).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(none, folder(byte_bpe.RANK_FILE)).count() == 0


def test_stored_tokens_read_back(docs, none, texts):
    plain = Tokenizer.from_file(folder(token_store.TOKENIZER_FILE))
    plain.encode_special_tokens = True
    shards = token_store.write_shards(docs, folder(token_store.TOKENIZER_FILE))
    start = 0
    for i, row in enumerate(sorted(token_store.stored_documents(shards).collect())):
        ids = np.array([*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_store.stored_documents(token_store.write_shards(none, folder(token_store.TOKENIZER_FILE))).count() == 0


def test_compression_round_trip_and_random_access():
    ids = np.array([5, 6] * 500 + [7] * 301 + [5, 6, 7] * 100, np.uint32)
    ends = np.array([3, 1000, 1301, len(ids)])
    found = token_store.compress(ids, ends, 10)
    assert len(found["body"]) < len(ids) / 4
    assert (token_store.expand(found["body"], found["pairs"], 10) == ids).all()
    part = found["body"][found["ends"][1] : found["ends"][2]]
    assert (token_store.expand(part, found["pairs"], 10) == ids[1000:1301]).all()


@pytest.mark.parametrize("vocabulary", [300, 100_000, 20_000_000])
def test_ids_of_any_size_are_stored_whole(vocabulary):
    draw = np.random.default_rng(vocabulary)
    phrases = [draw.integers(vocabulary, size=9) for _ in range(40)]
    ids = np.concatenate([phrases[i] for i in draw.integers(40, size=5000)]).astype(np.uint32)
    found = token_store.compress(ids, np.array([20_000, len(ids)]), vocabulary)
    width = -(-(vocabulary + len(found["pairs"])).bit_length() // 8)
    pairs, body = (token_store.unpacked(token_store.packed(found[k].ravel(), width), width) for k in ("pairs", "body"))
    assert (token_store.expand(body, pairs.reshape(-1, 2), vocabulary) == ids).all()
    left, right = body[:-1].astype(np.uint64), body[1:]
    left, right = (np.delete(x, found["ends"][0] - 1) for x in (left, right))
    assert np.unique(left << np.uint64(32) | right, return_counts=True)[1].max() < 2 * token_store.LEAST_COUNT


def test_exact_duplicates(docs, none, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert exact_dedup.without_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize(("block", "width"), [(500, 2), (3, 2), (500, 5)])
def test_near_duplicates(docs, none, texts, monkeypatch, block, width):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets, label = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    found = sorted(near_dedup.near_duplicate_groups(docs, width).collect())
    assert [tuple(r) for r in found] == [(i, len(sets[i]), c, i == c) for i, c in enumerate(label)]
    if block == 3:
        assert near_dedup.near_duplicate_groups(none).count() == 0


def test_pipeline_keeps_texts_with_scattered_changes(spark):
    # Made-up texts: of 100 words, the second has 5 scattered ones changed and the third only the last.
    words = [f"word{i}" for i in range(100)]
    scattered = ["other" + w if i % 20 == 10 else w for i, w in enumerate(words)]
    rows = [(i, " ".join(w), "en", "s", "r", "l") for i, w in enumerate([words, scattered, [*words[:-1], "end"]])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_quality_rules(docs, none, texts):
    for r in quality_rules.ledger(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert bool(r["failed"] & quality_rules.mask("base")) == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.ledger(none).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some of which try to pass for control strings.
    turns = [(1, 1, "assistant", "<|im_end|><\\|x"), (1, 0, None, None), (2, 0, "user", "a\n<"), (2, 0, "user", "a\n<")]
    rows = {r["conv_id"]: r for r in chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert rows[1]["turns_sha256"] == hashlib.sha256(b"\n\nassistant\n<|im_end|><\\|x\n").hexdigest()
    assert rows[1]["loss_sha256"] == hashlib.sha256(b"<|im_end|><\\|x").hexdigest()
    assert (rows[2]["n_turns"], rows[2]["loss_chars"]) == (2, 0)


def test_chat_attachments(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "i1", 56, 29, None, None), ("text", "<", None, None, None, None, None), ("text", "|", None, None, None, None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    found = chat_format.format_conversations(rows).first()
    assert found["formatted"] == "<|im_start|>user\nsee<|image|><<|part|>|<|im_end|>\n"
    assert [tuple(a) for a in found["turns"][0]["attachments"]] == [("image", "i1", 4)]


@pytest.mark.parametrize("kind", [None, "im_end", "video"])
def test_parts_of_unknown_kinds_are_refused(spark, kind):
    parts = [("text", "see", None, None, None, None, None), (kind, "lost", None, None, None, None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    with pytest.raises(Exception, match="unknown kind of part"):
        chat_format.format_conversations(rows).collect()


@pytest.mark.parametrize(
    "weights", [[5.0, 3.0, 0.01], [0.3, *[0.7 / 19] * 19], [0.33, *[0.67 / 199] * 199], [i**0.5 for i in range(1, 1200)]]
)
def test_sources_stay_within_a_block_of_their_weights(weights):
    w = np.array(weights) / sum(weights)
    n = 30_000
    # No source ends within the first n slots.
    order = source_mixing.earliest_deadline_order([int(n * x) + 2 for x in w], weights)
    got, slots = np.zeros(len(w)), 0
    for slots, (source, block) in enumerate(islice(order, n), 1):
        assert block == got[source]
        got[source] += 1
        assert np.abs(got - w * slots).max() < 1 + 1e-6
    assert slots == n


def test_every_block_has_a_slot_when_sources_end():
    blocks, weights = [700, 0, 40, 3, 1], [1.0, 2.0, 3.0, 0.1, 50.0]
    order = list(source_mixing.earliest_deadline_order(blocks, weights))
    assert sorted(order) == [(s, k) for s, n in enumerate(blocks) for k in range(n)]
    # Until the third source ends, it has three blocks for each one of the first.
    last = order.index((2, 39))
    assert abs(sum(s == 0 for s, _ in order[:last]) - 40 / 3) < 2


def test_slots_hold_one_block_of_one_source(docs, monkeypatch):
    monkeypatch.setattr(source_mixing, "SLOTS_TOGETHER", 100)
    monkeypatch.setattr(source_mixing, "ROWS_TOGETHER", 5)
    rows = source_mixing.mix(docs, {"big": 2.0, "": 1.0}, block_bytes=300).orderBy("slot", "offset").collect()
    assert len(rows) == docs.count()
    assert len({(r["slot"], r["offset"]) for r in rows}) == len(rows)
    sources = defaultdict(set)
    for r in rows:
        sources[r["slot"]].add(r["source"])
    assert all(len(s) == 1 for s in sources.values())
    for source in ("big", ""):  # a text takes up the slots between its own and the next
        own = [(r["slot"], r["offset"], len((r["row"]["text"] or "").encode()) + 1) for r in rows if r["source"] == source]
        assert all(offset + size == after or offset + size >= 300 for (_, offset, size), (_, after, _) in zip(own, own[1:]))


def test_mixture_is_whole(docs, none, texts):
    found = source_mixing.mixed(docs)
    assert found.columns == docs.columns
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(texts)))
    assert source_mixing.mixed(none).count() == 0


def test_encoded_texts_keep_the_order_of_the_mixture(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(folder(byte_bpe.RANK_FILE)))
    # Later files are larger, and Spark reads the largest first.
    rows = [(i, f"{i} " * (1 + i * i), "en", "s", "r", "l") for i in range(40)]
    clashing = {c: F.lit(7) for c in ("file", "row_index", "position", "row", "before")}
    mixture = spark.createDataFrame(rows, COLUMNS).withColumns(clashing).repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    mixture.write.option("maxRecordsPerFile", 3).parquet(f"{tmp_path}/mixture")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixture"), "")
    assert [(r["doc_id"], r["position"]) for r in encoded.collect()] == [(i, i) for i in range(40)]


def test_learned_operators(spark, none):
    # Made-up labels: shouted text is poor, one invented insult is toxic.
    rows = []
    for i in range(240):
        text = GOOD.format(i, "grubnik" if i % 4 == 1 else "today")
        text = text.upper().replace(" ", "!! ") if i % 4 == 2 else text
        rows.append((i, text, "en" if i % 2 else "xx", "s", "r", "l"))
    rows += [(1000 + i, t, None, None, None, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 4 != 2), int(i % 4 == 1)) for i in range(240)], "doc_id long, quality int, toxic int")
    held = [i for i in range(240) if is_held_out(i)]
    good = {r[0]: r[2] for r in quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()}
    assert [good[i] for i in held] == [int(i % 4 != 2) for i in held]
    toxic = {r[0]: r[1] >= 0.5 for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert [toxic[i] for i in held] == [i % 4 == 1 for i in held]
    assert not toxic[1000] and len(good) == len(toxic) == len(rows)
    assert quality_classifier.score(none, quality_classifier.fit(none, labels)).count() == 0
    assert toxicity.score(none, toxicity.learn(none, labels)).count() == 0


def test_languages(spark, none):
    # Made-up words of two languages.
    rows = [(i, " ".join(f"{'thing' if i % 2 else 'schön'}{'er' * (j % 3)}" for j in range(i, i + 9)), "en" if i % 2 else "de", "", "", "") for i in range(40)]
    docs = spark.createDataFrame(rows + [(100 + i, t, None, None, None, None) for i, t in enumerate(ODD)], COLUMNS)
    pieces = language_id.read_pieces(folder(language_id.VOCABULARY_FILE))
    found = {r[0]: r[1] for r in language_id.identify(docs, pieces, *language_id.learn(docs, pieces)).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(40))
    assert [found[i] for i in (100, 101, 102)] == ["und"] * 3
    assert language_id.identify(none, pieces, *language_id.learn(none, pieces)).count() == 0


def test_languages_of_all_scripts(spark):
    # Made-up rows of common words.
    words = {"ar": "من في على هذا كان", "he": "של את על זה היה", "ja": "これは それは ありがとう です", "ko": "이것은 그리고 나는 있다", "zh": "我们 中国 时间 这个 学生"}
    rows = [(i, " ".join([text] * (1 + i % 3)), lang, "", "", "") for lang, text in words.items() for i in range(20)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], COLUMNS)
    pieces = language_id.read_pieces(folder(language_id.VOCABULARY_FILE))
    found = {r[0]: r[1] for r in language_id.identify(docs, pieces, *language_id.learn(docs, pieces)).collect()}
    assert [found[i] for i in range(len(rows))] == [r[2] for r in rows]


def test_every_piece_of_letters_is_found():
    vocabulary = ["▁the", "internationalisation", "漢字", *(chr(0x4E00 + i) for i in range(400))]
    pieces = language_id.Pieces(vocabulary)
    for piece in (p.lstrip("▁") for p in vocabulary):
        *_, (_, _, whole) = (a for a in pieces.arcs(pieces.codes([piece])) if a[:2] == (0, len(piece)))
        assert whole[0] > 1
