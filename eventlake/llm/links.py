"""Groups of similar items: comparisons within shared buckets, and the connected groups that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import join_checked, store

#: Members of a large bucket whose comparisons one task makes.
SHARE = 256
#: Bytes of text in a block of bucket members that one task compares with each other.
BLOCK_BYTES = 2 << 20
#: With more members outside its largest group than this, a bucket is crowded.
FEW = 8


class Likeness(NamedTuple):
    """What a task needs to compare texts."""

    #: The parts of each text of a column, and whether two texts are similar by their parts.
    split: Callable[[pa.Array], list]
    alike: Callable[[object, object], bool]
    #: Least number of equal bytes in the sketches of similar items.
    agreeing: int


class Within(NamedTuple):
    """How the members of a bucket are compared with each other."""

    #: From a table of ``id``: ``id``, ``keys`` of narrower buckets, and a ``sketch``.
    narrower: Callable[[DataFrame], DataFrame]
    #: ``id`` and ``text`` of all items that share a bucket.
    texts: Callable[[], DataFrame]
    likeness: Likeness


def similar_groups(items: DataFrame, verify: Callable[[DataFrame], DataFrame], within: Within | None = None) -> DataFrame:
    """``id`` and ``root`` (smallest id of its group) of items linked to others, but for the roots.

    ``items`` has distinct ``id`` and the ``keys`` of its buckets.  First the members of a
    bucket are compared with the smallest, which gathers most copies at a cost in
    proportion to their number.  Then each member meets those of its bucket that are in
    other groups, as likeness to one member says nothing of likeness to the others.

    A crowded bucket can hold very many items that are somewhat alike, but not enough.  Its
    members are dealt into narrower buckets from fresh hashes; the same two steps follow
    there, but only pairs whose sketches agree are compared.  Without ``within`` every pair
    of every bucket is given to ``verify``.

    ``verify`` takes distinct pairs (``a`` < ``b``) and returns those that are similar.
    All items of later pairs are in the pairs of the first call.
    """
    met = _shared(items)
    links = store(verify(_with_pivots(met)), "links-similar")
    groups = connected(links)
    apart = _apart(met, groups)
    if apart is None:
        return groups
    if within is None:
        return connected(links.unionByName(store(verify(_between_groups(apart)), "links-similar")))
    links = links.unionByName(store(_links_within(apart.where(F.col("outside") <= FEW), within), "links-similar"))
    groups = connected(links)
    many = store(apart.where(F.col("outside") > FEW).select("id").distinct(), "links-crowded")
    if many.isEmpty():
        return groups
    dealt = store(within.narrower(many), "links-narrower")
    narrow = _shared(dealt)
    links = links.unionByName(store(verify(_with_pivots(_still_apart(narrow, groups))), "links-similar"))
    groups = connected(links)
    apart = _apart(narrow, groups)
    if apart is None:
        return groups
    return connected(links.unionByName(store(_links_within(apart, within, dealt.select("id", "sketch")), "links-similar")))


def _links_within(rows: DataFrame, within: Within, sketches: DataFrame | None = None) -> DataFrame:
    """Links (``a``, ``b``) between different groups of a bucket, enough to connect all that are similar.

    Members travel with their texts, not pairs with two texts each.  A task compares the
    members of one bucket; a bucket with much text is cut into blocks, and a task
    compares those of two blocks.
    """
    texts = within.texts()
    if sketches is not None:
        texts = texts.join(sketches, "id")
    else:
        texts = texts.withColumn("sketch", F.lit(None).cast("binary"))
    sizes = store(texts.select("id", F.octet_length("text").alias("bytes")), "links-sizes")
    blocks = store(join_checked(rows.select("key", "id"), sizes, "id", "inner", 64).groupBy("key")
                   .agg(F.ceil(F.sum("bytes") / BLOCK_BYTES + F.lit(1e-9)).alias("blocks")), "links-blocks")
    dealt = (join_checked(rows.select("key", "id", "root"), blocks, "key", "inner", 32)
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("id", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "root")
             .join(texts, "id").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))
    kind, likeness = rows.schema["id"].dataType.simpleString(), within.likeness

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            first, second = _similar_members(bucket, likeness)
            ids = bucket.column("id").combine_chunks()
            yield pa.record_batch([ids.take(pa.array(v, pa.int64())) for v in (first, second)], ["x", "y"])

    pairs = dealt.mapInArrow(compare, f"x {kind}, y {kind}")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key``, ``low`` and ``high``, also across batches."""
    kept, last = [], None
    for batch in batches:
        names = np.stack([batch.column(c).to_numpy() for c in ("key", "low", "high")], axis=1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if stop == start:
                continue
            name = tuple(names[start].tolist())
            if kept and name != last:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(start, stop - start))
            last = name
    if kept:
        yield pa.Table.from_batches(kept)


def _similar_members(bucket: pa.Table, likeness: Likeness) -> tuple[list[int], list[int]]:
    """Rows of similar members; two that others connect already are not compared."""
    groups = {}
    top = [groups.setdefault(root, row) for row, root in enumerate(bucket.column("root").to_pylist())]
    block, two = bucket.column("block").to_numpy(), bucket.column("low")[0] != bucket.column("high")[0]
    sketch = None
    if bucket.column("sketch")[0].is_valid:
        sketch = np.frombuffer(b"".join(bucket.column("sketch").to_pylist()), np.uint8).reshape(len(bucket), -1)
    parts, top = None, np.array(top)
    first, second = [], []
    for i in range(len(top) - 1):
        others = np.flatnonzero((top[i + 1:] != top[i]) & ((block[i + 1:] != block[i]) | (not two))) + i + 1
        if sketch is not None and len(others):
            others = others[(sketch[others] == sketch[i]).sum(axis=1) >= likeness.agreeing]
        for j in others.tolist():
            if top[i] == top[j]:
                continue
            parts = parts or likeness.split(bucket.column("text").combine_chunks())
            if likeness.alike(parts[i], parts[j]):
                first.append(i)
                second.append(j)
                top[top == top[j]] = top[i]
    return first, second


def _shared(items: DataFrame) -> DataFrame:
    """``key``, ``id`` and smallest member (``pivot``) of every bucket with two members or more."""
    members = items.select("id", F.explode("keys").alias("key"))
    pivots = members.groupBy("key").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return store(join_checked(members, store(pivots.drop("n"), "links-pivots"), "key", "inner", 32), "links-met")


def _with_pivots(met: DataFrame) -> DataFrame:
    return met.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    return join_checked(members, groups, "id", "left", 64).withColumn("root", F.coalesce("root", "id"))


def _still_apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Members that are not in their pivot's group yet."""
    roots = groups.select(F.col("id").alias("pivot"), F.col("root").alias("pivot_root"))
    return (join_checked(_placed(met, groups), roots, "pivot", "left", 64)
            .where(F.col("root") != F.coalesce("pivot_root", "pivot")).select("key", "id", "pivot"))


def _apart(met: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Members of buckets that hold several groups, with the bucket's largest group (``main``) and how
    many members are ``outside`` it; None if there is no such bucket."""
    placed = _placed(met.select("key", "id"), groups)
    mixed = store(placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
                  .agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
                  .select("key", "main", "n", F.ceil(F.col("n") / SHARE).alias("shares"), (F.col("n") - F.col("most")).alias("outside")),
                  "links-mixed")
    return None if mixed.isEmpty() else store(join_checked(placed, mixed, "key", "inner", 64), "links-apart")


def _between_groups(rows: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of bucket members in different groups.

    Every such pair has a member outside the bucket's largest group, so only these look for partners.
    """
    outside = rows.where("root != main").select(
        "key", F.pmod(F.xxhash64("id"), "shares").alias("share"), F.col("id").alias("x"), F.col("root").alias("x_root"))
    every = rows.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), "id", "root", "main")
    return (outside.hint("merge").join(every, ["key", "share"])
            .where("x_root != root and (root = main or x < id)")
            .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id of its group) for every item in ``links`` but the roots.

    Union-find over the cluster: each round hangs all neighbours of an item under
    the smallest of them, first larger neighbours, then smaller ones, until every
    item hangs under its root.  Rounds grow with the logarithm of a group's width.
    """
    tree = store(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                 .where("id != root").distinct(), "groups")
    state = None
    while True:
        now = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root") % 1_000_003)).first()
        if now == state or not now[0]:
            return tree
        state = now
        both = tree.unionByName(tree.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("top"))
        larger = (both.where("root > id").join(least, "id")
                  .select(F.col("root").alias("id"), F.col("top").alias("root")).distinct())
        top = larger.groupBy("id").agg(F.min("root").alias("top"))
        smaller = larger.join(top, "id").where("root != top").select(F.col("root").alias("id"), F.col("top").alias("root"))
        tree = store(smaller.unionByName(top.withColumnRenamed("top", "root")).distinct(), "groups")
