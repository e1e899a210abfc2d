"""Quality rules evaluated once per document, kept as a ledger of failure bits.

The ledger holds each document's measurements and one integer whose bit i is set
where rule i fails.  Policies are versioned selections of rules.  Applying
another policy, or asking what a rule alone rejects, is integer arithmetic on
the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import BLANK_RUN, WORD, let, without_blanks

#: Words in a window that counts as repetition when a text holds it twice.
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements that a document fails when it is true."""

    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A version of the rules in force: a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]


#: A rule keeps its place, as that is its bit; new rules are added at the end.
RULES = (
    Rule("too_short", lambda: F.col("n_words") < 20),
    Rule("repetitive", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("odd_word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words"))
         | (F.col("word_chars") > 20 * F.col("n_words"))),
    Rule("many_repeated_lines", lambda: 10 * F.col("n_dup_lines") > F.col("n_words")),
)
BASE = Policy("base", ("too_short", "repetitive"))
STANDARD = Policy("standard-1", tuple(rule.name for rule in RULES))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text, the first occurrence included."""
    size = REPEAT_WINDOW

    def covered(windows: Column) -> Column:
        at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(at, lambda at: let(
            F.sort_array(F.transform(
                F.filter(at, lambda x, k: F.coalesce(x["h"] == F.get(at, k - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(at, k + 1)["h"], F.lit(False))),
                lambda x: x["i"])),
            lambda starts: F.aggregate(
                F.transform(starts, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - p,
                                                                                 F.lit(size)))),
                F.lit(0), lambda total, n: total + n)))

    def with_next(hashes: Column, distance: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))

    # Hashes of 1, 2, 4 and then 8 words, each made of two of the last kind.
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(
        with_next(one, 1), lambda two: let(with_next(two, 2), lambda four: with_next(four, 4))))
    return F.when(F.size(words) > size, let(
        F.slice(hashes, F.lit(1), F.size(words) - size + 1),
        lambda windows: F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0),
    )).otherwise(0)


def rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Measure every whole text and record which rules it fails.

    n_words: words; word_chars: code points in words; n_symbols: characters of
    :data:`SYMBOLS`; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in repeated 8-word windows.  A NULL text is measured
    as an empty one, all 0.  Each input row gives one row, also where an id is
    NULL or repeated; an empty table gives an empty ledger.

    Returns the id column, the five measurements and failures (bigint).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, BLANK_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    word_measures = let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("repeats")))
    measured = docs.select(
        F.col(id_col), word_measures.alias("w"),
        F.length(without_blanks(text)).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    measured = measured.select(id_col, F.col("w.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                               "n_dup_lines", F.col("w.repeats").cast("long").alias("n_repeat_words"))
    failures = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        failures = failures.bitwiseOR(F.when(rule.fails(), F.lit(1 << bit)).otherwise(0).cast("long"))
    return measured.withColumn("failures", failures)


def policy_mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the policy's rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in policy.rules)


def fails_policy(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """True where a ledger row fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) != 0


def rule_ablation(ledger: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of the policy: documents failing it, and those kept if only this rule were dropped.

    Documents are first counted per failure pattern, so what follows handles at
    most two to the number of rules rows.  Returns rule, n_failed, n_only.
    """
    mask = policy_mask(policy, rules)
    patterns = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures"))
                .agg(F.count(F.lit(1)).alias("n")))
    named = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, rule in enumerate(rules) if rule.name in policy.rules])
    return (patterns.select("failures", "n", F.explode(named).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
                 .alias("n_failed"),
                 F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
