"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary. Each language has a probability
for every piece; the probability of a word is the sum over all ways to cut it
into pieces, which a forward pass computes letter by letter. Probabilities are
learned by expectation maximisation on a bounded sample for each language.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.llm.textbatch import WordSums, held_out, text_slices

VOCABULARY_FILE = "piece_bpe_32k.model"
#: The most frequent letters, whose transitions have a place for each state; those of others are listed.
TABLE_LETTERS = 250
#: Runs of letters that are worked out together; longer ones are parted or take a pass of their own.
LONGEST_RUN = 20
DOCUMENTS_PER_LANGUAGE, ROUNDS = 400, 3
#: Tasks that the search for the documents to learn a language from is shared among.
SAMPLE_PARTS = 32
#: Expected count that every piece has beforehand, and the probability of an unknown letter.
PRIOR_COUNT, UNKNOWN = 0.05, 1e-7
UNDETERMINED = "und"


def letters_of(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


class Pieces:
    """A vocabulary as a table of transitions from letter to letter."""

    def __init__(self, pieces: list[str]):
        plain = {p.lstrip("▁").lower() for p in pieces}
        plain = {p for p in plain if p.isalpha()}
        common = Counter(c for p in plain for c in p)
        self.letters = {c: i + 1 for i, c in enumerate(sorted(common, key=lambda c: (-common[c], c)))}
        plain = sorted(plain | set(self.letters))
        self.longest = max(map(len, plain), default=1)
        states = {"": 1} | {s: i + 2 for i, s in enumerate(sorted({p[:n] for p in plain for n in range(1, len(p) + 1)}))}
        self.next = np.zeros((len(states) + 1, TABLE_LETTERS + 1), np.int32)
        self.piece = np.zeros(len(states) + 1, np.int32)  # 0: what is read so far isn't a piece
        listed = {-1: 0}
        for s, i in states.items():
            if s:
                before, letter = states[s[:-1]], self.letters[s[-1]]
                if letter <= TABLE_LETTERS:
                    self.next[before, letter] = i
                else:
                    listed[before * (len(self.letters) + 1) + letter] = i
        self.listed = np.array(sorted(listed.items()), np.int64).T
        for i, p in enumerate(plain):
            self.piece[states[p]] = i + 2
        self.size = len(plain) + 2  # piece 1 is an unknown letter

    def codes(self, runs: list[str]) -> np.ndarray:
        """Letter numbers of runs of the same length."""
        get = self.letters.get
        return np.array([[get(c, 0) for c in r] for r in runs], np.int32).reshape(len(runs), -1)

    def after(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The states that letters lead to; 0 if no piece goes on with them."""
        rare = np.flatnonzero(letter > TABLE_LETTERS)
        if not len(rare):
            return self.next[state, letter]
        found = self.next[state, np.where(letter > TABLE_LETTERS, 0, letter)]
        keys, states = self.listed
        wanted = state[rare].astype(np.int64) * (len(self.letters) + 1) + letter[rare]
        at = np.searchsorted(keys, wanted, "right") - 1
        found[rare] = np.where(keys[at] == wanted, states[at], 0)
        return found

    def arcs(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each start and end in order, the piece that each run has there, or 0."""
        length = codes.shape[1]
        for i in range(length):
            state = np.ones(len(codes), np.int32)
            for j in range(i + 1, min(i + self.longest, length) + 1):
                state = self.after(state, codes[:, j - 1])
                piece = self.piece[state]
                yield i, j, np.where(codes[:, i] == 0, 1, piece) if j == i + 1 else piece

    def ending(self, codes: np.ndarray) -> np.ndarray:
        """For each letter of one run, the pieces of 1, 2 and more letters that end with it, or 0."""
        found = np.zeros((len(codes), min(self.longest, len(codes))), np.int32)
        state = np.ones(len(codes), np.int32)
        for d in range(found.shape[1]):
            state = self.after(state[: len(codes) - d], codes[d:])
            found[d:, d] = self.piece[state]
        found[codes == 0, 0] = 1
        return found

    def parts(self, word: str) -> list[str]:
        """A word cut wherever no piece reaches across, so no segmentation is lost."""
        found = self.ending(self.codes([word])[0])
        lengths = found.shape[1] - (found[:, ::-1] != 0).argmax(1)
        starts = np.arange(1, len(word) + 1) - lengths  # of the longest piece that ends with each letter
        least = np.minimum.accumulate(starts[::-1])[::-1]
        edges = [*np.flatnonzero(least == np.arange(len(word))).tolist(), len(word)]
        return [word[i:j] for i, j in zip(edges, edges[1:])]


def forward(arcs: Iterator[tuple[int, int, np.ndarray]], n: int, length: int, prob: np.ndarray) -> np.ndarray:
    """Probability of all beginnings of each run in each language, over all segmentations."""
    sums = np.zeros((length + 1, n, prob.shape[1]))
    sums[0] = 1
    for i, j, piece in arcs:
        sums[j] += sums[i] * prob[piece]
    return sums


def log_sum(ending: np.ndarray, prob: np.ndarray) -> np.ndarray:
    """Log probability of one run of any length in each language, over all segmentations.

    Sums are kept relative to the latest one, so they can't vanish.
    """
    recent = np.zeros((ending.shape[1], prob.shape[1]))
    recent[0] = 1
    totals = np.empty((len(ending), prob.shape[1]))
    for total, piece in zip(totals, ending):
        np.sum(prob[piece] * recent, axis=0, out=total)
        recent[1:] = recent[:-1] / total
        recent[0] = 1
    return np.log(totals).sum(0)


def by_length(pieces: Pieces, words: list[str]) -> dict[int, tuple[list[int], list[str]]]:
    """Runs of letters by length, with the number of their word. Long words are parted where no piece reaches across."""
    found: dict[int, tuple[list[int], list[str]]] = defaultdict(lambda: ([], []))
    for k, word in enumerate(words):
        for run in filter(None, [word] if len(word) <= LONGEST_RUN else pieces.parts(word)):
            found[len(run)][0].append(k)
            found[len(run)][1].append(run)
    return found


def log_probabilities(pieces: Pieces, words: list[str], prob: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations."""
    out = np.zeros((len(words), prob.shape[1]))
    for length, (word, runs) in by_length(pieces, words).items():
        codes = pieces.codes(runs)
        if length > LONGEST_RUN:
            found = np.array([log_sum(pieces.ending(c), prob) for c in codes])
        else:
            found = np.log(forward(pieces.arcs(codes), len(runs), length, prob)[length])
        np.add.at(out, np.array(word), found)
    return out


def learn_language(pieces: Pieces, counts: dict[str, int]) -> np.ndarray:
    """Piece probabilities of a language from its words, by expectation maximisation.

    To learn from, runs that stay long are cut every ``LONGEST_RUN`` letters.
    """
    runs: Counter = Counter()
    for word, n in counts.items():
        for part in [word] if len(word) <= LONGEST_RUN else pieces.parts(word):
            for start in range(0, len(part), LONGEST_RUN):
                runs[part[start : start + LONGEST_RUN]] += n
    words = list(runs)
    n_of = np.array([runs[w] for w in words], float)
    groups = [(n_of[k], pieces.codes(same)) for k, same in by_length(pieces, words).values()]
    prob = np.full((pieces.size, 1), 1 / pieces.size)
    prob[0], prob[1] = 0, UNKNOWN
    for _ in range(ROUNDS):
        expected = np.zeros(pieces.size)
        for n, codes in groups:
            length, arcs = codes.shape[1], list(pieces.arcs(codes))
            ahead = forward(iter(arcs), len(codes), length, prob)[:, :, 0]
            behind = np.zeros((length + 1, len(codes)))
            behind[length] = 1
            for i, j, piece in reversed(arcs):
                behind[i] += behind[j] * prob[piece, 0]
            for i, j, piece in arcs:
                expected += np.bincount(piece, n * ahead[i] * prob[piece, 0] * behind[j] / ahead[length], pieces.size)
        expected[:2] = 0
        prob[2:, 0] = (expected[2:] + PRIOR_COUNT) / (expected.sum() + PRIOR_COUNT * (pieces.size - 2))
    return prob[:, 0]


def learn(docs: DataFrame, pieces: Pieces, per_language: int = DOCUMENTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities.

    Learns from up to ``per_language`` documents of each language, those with
    the least hash of doc_id among what isn't held out. Each language is
    learned in a task of its own, and only probabilities come to the driver.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # First among the rows of some input partitions, then among what those leave: no task gets a whole language.
    some, first = (Window.partitionBy("lang", *part).orderBy("order", "doc_id") for part in (["part"], []))
    chosen = (
        usable.select(F.col("doc_id").cast("long"), "lang", F.xxhash64(F.col("doc_id").cast("long")).alias("order"))
        .withColumn("part", F.spark_partition_id() % SAMPLE_PARTS)
        .withColumn("place", F.row_number().over(some))
        .where(F.col("place") <= per_language)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= per_language)
        .select("doc_id", "lang")
    )
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")

    def run(table: pa.Table) -> pa.Table:
        counts: Counter = Counter()
        for batch in table.to_batches():
            for _, texts in text_slices(batch):
                for text in texts:
                    counts.update(map(letters_of, text.lower().split()))
        del counts[""]
        prob = learn_language(pieces, counts)
        return pa.table({"lang": [table.column("lang")[0].as_py()], "prob": [prob.tobytes()]})

    found = sorted(sample.groupBy("lang").applyInArrow(run, "lang string, prob binary").collect())
    return [r["lang"] for r in found], np.array([np.frombuffer(r["prob"]) for r in found]).reshape(len(found), pieces.size).T


def identify(docs: DataFrame, pieces: Pieces, languages: list[str], prob: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (probability of that language), one row per row of ``docs``.

    A null text, or one without any letter, is ``und`` with score 0, as is
    everything if no language was learned. Equal scores go to the first
    language by name. Columns other than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def logs(words: list[str]) -> np.ndarray:
            plain = [letters_of(w) for w in words]
            return np.column_stack([log_probabilities(pieces, plain, prob), [len(w) for w in plain]])

        table = WordSums(logs, len(languages) + 1)
        for batch in batches:
            for part, texts in text_slices(batch):
                sums = table.of([t.lower().split() for t in texts])
                known, likely = (sums[:, -1] > 0) & bool(languages), sums[:, :-1]
                best = likely.argmax(1) if languages else np.zeros(len(texts), int)
                share = np.exp(likely - likely.max(1, keepdims=True)).sum(1) if languages else np.ones(len(texts))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "lang_pred": [languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                        "score": pa.array(np.where(known, 1 / share, 0.0)),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return Pieces([model.id_to_piece(i) for i in range(model.get_piece_size())])


def document_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Languages of all documents under ``root``.

    ``tokenizers`` is the folder of the vocabulary; the environment variable
    TOKENIZER_DIR names it by default.
    """
    pieces = read_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs, pieces, *learn(docs, pieces))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
