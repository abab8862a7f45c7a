"""Quality filter by weak supervision: rules vote, and their accuracies are learned from agreement.

Each rule votes +1 (good), -1 (bad) or 0 (abstains).  Expectation-maximisation
over the counts of vote patterns estimates how often each rule is right, without
labels, and a document stays if its posterior probability of being good reaches
the threshold.  Only DataFrame functions touch the documents; the estimation
works on at most 3 ** rules pattern counts.

A null text counts as having no words.  Documents without words, or failing the
two base limits (too few words, too much repetition), are never kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import join_checked, let, store

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = ["the", "and", "of", "to", "in", "that", "is", "with", "der", "die", "und", "das", "nicht", "ein",
                  "le", "la", "les", "et", "des", "que", "dans", "pour", "el", "los", "de", "en", "una", "del"]


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def at_repeats(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["g"] == x["g"], F.lit(False))
            repeats = F.filter(s, lambda x, i: F.when(i > 0, same(x, i - 1)).otherwise(False) | same(x, i + 1))
            return F.aggregate(
                F.sort_array(F.transform(repeats, lambda x: x["i"])),
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                lambda acc, i: F.struct((i + 3).alias("end"), (acc["n"] + i + 3 - F.greatest(i, acc["end"])).alias("n")),
                lambda acc: acc["n"],
            )

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(placed, at_repeats))

    def windows(h: Column) -> Column:
        firsts = F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
        grams = F.transform(firsts, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))
        return let(grams, covered)

    return let(hashes, windows)


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, a hash of id and text, and the counts that the rules use, over the whole text."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " ", -1), "")
    has_word = lambda line: F.length(F.translate(line, BLANKS, "")) > 0

    def line_counts(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup"))

    def word_counts(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n"),
            F.size(F.array_distinct(w)).alias("distinct"),
            F.size(F.array_intersect(w, F.array(*map(F.lit, FUNCTION_WORDS)))).alias("function"),
            _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("repeated"),
        )

    return docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("document"),
        let(words, word_counts).alias("w"),
        let(F.filter(F.split(text, "\n", -1), has_word), line_counts).alias("l"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select(
        "doc_id", "document", F.col("w.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("l.dup").cast("long").alias("n_dup_lines"), F.col("w.repeated").cast("long").alias("n_repeat_words"),
        F.col("l.n").alias("n_lines"), F.col("w.distinct").alias("n_distinct_words"),
        F.col("w.function").alias("n_function_words"),
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules over ``text_measures``; each is -1, 0 or 1."""
    n = F.greatest("n_words", F.lit(1))
    per_word = lambda c: F.col(c) / n
    return {
        "length": _vote(F.col("n_words") < 30, F.col("n_words") >= 100),
        "word_length": _vote(~per_word("word_chars").between(2.5, 12), per_word("word_chars").between(3, 10)),
        "symbols": _vote(per_word("n_symbols") > 0.15, per_word("n_symbols") < 0.03),
        "symbol_chars": _vote(F.col("n_symbols") > 0.03 * F.col("word_chars"), F.col("n_symbols") < 0.01 * F.col("word_chars")),
        "dup_lines": _vote(F.col("n_dup_lines") > 0.5 * F.col("n_lines"), F.col("n_dup_lines") < 0.1 * F.col("n_lines")),
        "repetition": _vote(per_word("n_repeat_words") > 0.3, per_word("n_repeat_words") < 0.15),
        "vocabulary": F.when(F.col("n_words") < 30, 0).otherwise(
            _vote(per_word("n_distinct_words") < 0.1, per_word("n_distinct_words") > 0.25)),
        "function_words": F.when(F.col("n_words") < 30, 0).otherwise(
            _vote(F.col("n_function_words") == 0, F.col("n_function_words") >= 1)),
    }


@dataclass
class RuleModel:
    """Share of good documents, and for each rule how often it votes -1, 0 and 1 on good and on bad ones."""

    prior: float
    good: list[dict[int, float]]
    bad: list[dict[int, float]]

    def weights(self, rule: int) -> dict[int, float]:
        """Log odds that each vote of a rule adds in favour of good."""
        return {v: math.log(self.good[rule][v] / self.bad[rule][v]) for v in (-1, 0, 1)}

    def p_good(self, votes: tuple[int, ...]) -> float:
        odds = math.log(self.prior / (1 - self.prior)) + sum(self.weights(j)[v] for j, v in enumerate(votes))
        return 1 / (1 + math.exp(min(500.0, -odds)))


def fit_rules(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> RuleModel:
    """Expectation-maximisation over vote patterns and how many documents show each.

    It starts from the belief that a document with any vote against it is bad.
    Every rule starts from ten imagined votes on either side, nine of them right or
    abstaining, so no rule is trusted without limit.
    """
    p_good = {votes: 0.1 if -1 in votes else 0.95 for votes in patterns}
    width = len(next(iter(patterns), ()))
    for _ in range(rounds):
        good = [{-1: 0.1, 0: 4.0, 1: 5.9} for _ in range(width)]
        bad = [{-1: 3.0, 0: 4.0, 1: 3.0} for _ in range(width)]
        total = [1.8, 0.2]
        for votes, n in patterns.items():
            p = p_good[votes]
            total[0] += n * p
            total[1] += n * (1 - p)
            for j, v in enumerate(votes):
                good[j][v] += n * p
                bad[j][v] += n * (1 - p)
        share = lambda side: [{v: n / sum(c.values()) for v, n in c.items()} for c in side]
        model = RuleModel(total[0] / sum(total), share(good), share(bad))
        p_good = {votes: model.p_good(votes) for votes in patterns}
    return model


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per row of ``docs``: its measures, ``base_failed``, ``p_good`` and ``kept``."""
    measures = store(text_measures(docs), "quality-measures")
    votes = rule_votes()
    counted = measures.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    model = fit_rules({tuple(r)[:-1]: r["count"] for r in counted} or {(0,) * len(votes): 0})
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for j, vote in enumerate(votes.values()):
        w = model.weights(j)
        odds = odds + F.when(vote == -1, w[-1]).when(vote == 1, w[1]).otherwise(w[0])
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return (measures.withColumn("base_failed", failed)
            .withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    judged = judge_quality(docs, threshold)
    good = store(judged.where("kept").select("document").distinct(), "quality-kept")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    return join_checked(rows, good, "document", "left_semi").select("row.*")
