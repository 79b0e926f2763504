"""Quality rules kept as a ledger: measured once, judged by any policy.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit for each rule that failed. A policy is a set of rules under a
version; applying another version, or asking what a rule does on its own, only
takes bit operations on the ledger, not another pass over the texts.

Words are separated by ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"

#: Rules by name; the order gives the bits. Each condition tells when a document fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
#: Rules of each policy version.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols", "repeated_lines", "word_length"],
}


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated(words: str) -> str:
    """SQL that counts the words in windows which occur twice or more.

    Windows are compared by hash. Only texts with an equal pair are looked at
    further: sorting puts equal windows side by side, and the windows found
    cover the sum of the gaps between their starts, at most a window's length each.
    """
    starts = _let(
        "sort_array(transform(hashes, (h, i) -> struct(h, i)))",
        "sorted",
        "sort_array(transform(filter(sorted, (s, k) -> (k > 0 and sorted[k - 1].h = s.h)"
        " or (k < size(sorted) - 1 and sorted[k + 1].h = s.h)), s -> s.i))",
    )
    covered = (
        f"aggregate({starts}, struct({-WINDOW} as last, 0L as total),"
        f" (a, i) -> struct(i as last, a.total + least({WINDOW}, i - a.last) as total), a -> a.total)"
    )
    hashes = f"transform(sequence(1, size({words}) - {WINDOW - 1}), i -> xxhash64(slice({words}, i, {WINDOW})))"
    found = _let(hashes, "hashes", f"if(size(array_distinct(hashes)) = size(hashes), 0L, {covered})")
    return f"if(size({words}) <= {WINDOW}, 0L, {found})"


def measure(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and the measurements that rules use."""
    text = F.coalesce("text", F.lit(""))
    body = F.btrim(text, F.lit(SPACES))
    parts = docs.select(
        "doc_id",
        F.struct(
            F.when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, r"[\x20\x09-\x0D]+"))
            .alias("words"),
            F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        ).alias("t"),
    )
    found = _let(
        "t",
        "t",
        "struct(cast(size(t.words) as long) as n_words, cast(length(array_join(t.words, '')) as long) as word_chars,"
        " t.n_symbols as n_symbols, cast(size(t.lines) as long) as n_lines,"
        " cast(size(t.lines) - size(array_distinct(t.lines)) as long) as n_dup_lines,"
        f" {_repeated('t.words')} as n_repeat_words)",
    )
    return parts.select("doc_id", F.expr(found).alias("m")).select("doc_id", "m.*")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document and ``failed``, with a bit for each rule that it fails.

    One row per row of ``docs``. A null or empty text has no words and fails
    the rule on few words only. Columns other than doc_id and text are not read.
    """
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", sum(bits[1:], bits[0]))


def mask(policy: str) -> int:
    """The bits of the rules in a policy version."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def fails(policy: str) -> F.Column:
    """Whether a document of the ledger fails any rule of a policy version."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and that only it removes.

    The ledger is first counted by its bits, which leaves at most one row for
    each set of rules, however many documents there are.
    """
    sets = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    named = [F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[policy]]
    each = sets.select("*", F.explode(F.array(*named)).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.expr("if(bits & r.bit != 0, n, 0)")).alias("n_failed"),
        F.sum(F.expr("if(bits = r.bit, n, 0)")).alias("n_failed_only"),
    )


def judged_documents(spark: SparkSession, root: str, policy: str = "v1") -> DataFrame:
    """The ledger of all documents under ``root`` with the verdicts of the base rules and a policy."""
    rows = ledger(spark.read.parquet(f"{root}/documents.parquet"))
    base = fails("base")
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & ~fails(policy)).alias("kept"),
        "failed",
    )
