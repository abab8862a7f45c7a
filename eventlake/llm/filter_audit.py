"""What each document filter removes, alone and after the others, in every order of the filters.

A document fails filter

* ``A`` with fewer than 50 words,
* ``B`` if less than 65% of its words are different,
* ``C`` if more than 5% of its characters are capital letters A to Z,
* ``D`` if it has any of ``#$%&*|``,
* ``E`` if a document with a smaller ``doc_id`` has the same text, whether or not a filter removes that one.

Failures are combined into one set of bits per document.  Their counts per part tell
the outcome of every order, so the documents are read no more often for 120 orders
than for one.

Words are separated by ASCII blanks.  A null text equals an empty one, a null source
is the part ''.  A row without ``doc_id`` neither is nor makes a copy.  Repeated rows
count each and are no copies of each other.  A document is good or toxic if any of
its labels says so.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import join_checked, let, store

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Copies of one text that one task compares.
SHARE = 4096


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def failed_rules() -> Column:
    """Bits of the filters A to D that the column ``text`` fails."""
    text = _text()
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    few = let(counts, lambda c: F.when(c["n"] < 50, 1).otherwise(0) + F.when(100 * c["different"] < 65 * c["n"], 2).otherwise(0))
    return (few + F.when(100 * capitals.cast("long") > 5 * F.length(text), 4).otherwise(0)
            + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0))


def _copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``doc_id``, ``hash`` and ``part`` of rows whose text has a smaller doc_id elsewhere.

    Only texts with a repeated hash are compared.  Those with a smaller id are reduced to
    the first of each text, and a text with very many copies is dealt over several tasks.
    """
    groups = store(hashes.groupBy("hash").agg(F.min("doc_id").alias("first"), F.ceil(F.count(F.lit(1)) / SHARE).alias("shares"),
                                              F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "audit-repeated")
    same = join_checked(docs.select("doc_id", F.xxhash64(_text()).alias("hash"), _part().alias("part"), _text().alias("text")),
                        groups, "hash", "inner", 32)
    later = same.where("doc_id > first").withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares"))
    earliest = (same.groupBy("hash", "text").agg(F.min("doc_id").alias("smaller"), F.first("shares").alias("shares"))
                .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))))
    exists = ((later["hash"] == earliest["hash"]) & (later["share"] == earliest["share"]) & (later["text"] == earliest["text"])
              & (earliest["smaller"] < later["doc_id"]))
    return later.join(earliest, exists, "left_semi").select("doc_id", "hash", "part")


def _part() -> Column:
    return F.coalesce("source", F.lit(""))


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, bits of the ``failed`` filters, and number of ``rows`` alike in these and the text."""
    rules = store(docs.select("doc_id", F.xxhash64(_text()).alias("hash"), _part().alias("part"), failed_rules().alias("failed")),
                  "audit-rules")
    copies = _copies(docs, rules).withColumn("failed", F.lit(COPY)).withColumn("rows", F.lit(0))
    return (rules.withColumn("rows", F.lit(1)).unionByName(copies).groupBy("doc_id", "hash", "part")
            .agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")).drop("hash"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step removes from the part."""
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    rows = lambda mark: F.sum(F.when(F.col(mark) == 1, F.col("rows")).otherwise(0)).alias(mark)
    combined = store(failures(docs).join(marks, "doc_id", "left").groupBy("part", "failed")
                     .agg(F.sum("rows").alias("n"), rows("good"), rows("toxic")), "audit-combined")
    # ``before``: the filters already applied; the outcome does not depend on their order.
    steps = (combined.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))))
             .withColumn("own", F.explode(F.array(*[F.lit(1 << i) for i in range(len(FILTERS))])))
             .where(F.col("before").bitwiseAND(F.col("own")) == 0))
    has = lambda bits: F.col("failed").bitwiseAND(bits) != 0
    fails, gone = has(F.col("own")), has(F.col("before"))
    total = lambda where, n, name: F.sum(F.when(where, n).otherwise(0)).alias(name)
    orders = math.factorial(len(FILTERS))
    outcomes = steps.groupBy("part", "before", "own").agg(
        total(~fails & ~gone, F.col("n"), "kept"), total(fails & ~gone, F.col("n"), "removed"),
        total(fails & gone, F.col("n"), "redundant"), total(F.col("failed") == F.col("own"), F.col("n"), "unique_fails"),
        total(fails & ~gone, F.col("good"), "good_lost"), total(fails & ~gone, F.col("toxic"), "toxic_lost"),
        # Each of the k filters that a document fails comes first in one of k orders.
        total(fails, F.col("n") * F.expr(f"{orders} div greatest(bit_count(failed), 1)"), "shapley"))
    return outcomes.join(F.broadcast(_orders(docs)), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _orders(docs: DataFrame) -> DataFrame:
    """Every step of every order, with its filter's bit and those of the filters before it."""
    rows = []
    for order in itertools.permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            rows.append((name, step, before, 1 << i))
            before |= 1 << i
    return docs.sparkSession.createDataFrame(rows, "filter_order string, step int, before int, own int")
