"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is its five-word shingles, weighted by how often each occurs.  Every
shingle is a Poisson process whose rate is its weight; its arrivals fall on
random components of the signature, which keep their earliest arrival.  A
shingle stops as soon as its next arrival is later than all of them.  Two
signatures agree in a component with the documents' probability Jaccard
similarity.  Bands of components propose pairs; the exact similarity of the
texts decides.

Words are separated by ASCII blanks.  A shorter text is one shingle; texts
without words are alike only if equal.  Equal texts always share a group,
whatever their ids.  A null text equals an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import Parts, byte_slices, join_checked, mix64, store
from eventlake.llm.links import Likeness, Within, similar_groups

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
#: Narrower buckets for crowded ones: so many fresh components, and bands of so many drawn from them.
#: Documents of 0.8 similarity meet in 98 of 100 cases, those of 0.6 in 13.
NARROW_COMPONENTS, NARROW_BANDS, NARROW_ROWS = 256, 64, 12
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def text_hash() -> Column:
    """128 bits that stand for a text."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def shingles(column: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles of a string column, and the row of each."""
    texts = pa.compute.fill_null(column, "").cast(pa.binary())
    data = np.frombuffer(b"\n".join(texts.to_pylist()) + b"\n", np.uint8)
    row_ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    inside = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = ends - starts
    chars = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    powers = np.multiply.accumulate(np.full(int(lengths.max()), 0x100000001B3, np.uint64))
    chars *= powers[np.arange(len(chars)) - np.repeat(first, lengths)]
    words = mix64(np.add.reduceat(chars, first))
    rows = np.searchsorted(row_ends, starts, side="right")
    # Windows of ``width`` words in the same row; a row with fewer words is one window.
    total = np.bincount(rows, minlength=len(column))
    place = np.arange(len(words)) - np.repeat(np.cumsum(total) - total, total)
    begin = np.flatnonzero((place + width <= total[rows]) | ((place == 0) & (total[rows] < width)))
    h = np.zeros(len(begin), np.uint64)
    for i in range(width):
        at = np.minimum(begin + i, len(words) - 1)
        word = np.where(place[begin] + i < total[rows[begin]], words[at], np.uint64(0))
        h = mix64(h * np.uint64(3) + word)
    return h, rows[begin]


def weighted(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, row) with how often each occurs, ordered by row and hash."""
    order = np.lexsort((hashes, rows))
    h, r = hashes[order], rows[order]
    new = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (r[1:] != r[:-1])))) if len(h) else np.zeros(0, int)
    return h[new], r[new], np.diff(np.append(new, len(h)))


def signatures(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, size: int, seed: int = 0) -> np.ndarray:
    """ProbMinHash signatures (``n_rows`` x ``size``) of weighted elements; 0 where a row has none."""
    # One number holds an arrival time (upper half) and a name of its element (lower half).
    best = np.full(n_rows * size, np.iinfo(np.uint64).max)
    name = mix64(hashes) & np.uint64(0xFFFFFFFF)
    state, time, scale = mix64(hashes + np.uint64(seed)) if seed else hashes.copy(), np.zeros(len(hashes)), 1.0 / weights
    rows = rows.astype(np.int64)
    while len(rows):
        state = mix64(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) * scale
        component = (mix64(state) % np.uint64(size)).astype(np.int64)
        when = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(best, rows * size + component, when | name)
        latest = best.reshape(n_rows, size).max(axis=1)
        active = when <= latest[rows]
        rows, state, time, scale, name = rows[active], state[active], time[active], scale[active], name[active]
    found = best & np.uint64(0xFFFFFFFF)
    found[best == np.iinfo(np.uint64).max] = 0
    return found.reshape(n_rows, size)


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key per row and band of signature components."""
    parts = found.reshape(len(found), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(found), 1))
    for i in range(parts.shape[2]):
        keys = mix64(keys * np.uint64(5) + parts[:, :, i])
    return keys.view(np.int64)


def narrow_keys(found: np.ndarray) -> np.ndarray:
    """Bucket keys of signatures for bands whose components are drawn at random, the same for all rows."""
    drawn = np.random.default_rng(11).permuted(np.tile(np.arange(found.shape[1]), (NARROW_BANDS, 1)), axis=1)[:, :NARROW_ROWS]
    return band_keys(found[:, drawn.ravel()], NARROW_BANDS)


def agreeing(threshold: float) -> int:
    """Equal bytes in the sketches of items that are similar enough, but for one pair in a thousand."""
    return int(NARROW_COMPONENTS * threshold - 3 * np.sqrt(NARROW_COMPONENTS * threshold * (1 - threshold)))


def with_keys(texts: DataFrame, sign: Callable[[pa.Array], np.ndarray], keys: Callable[[np.ndarray], np.ndarray], max_bytes: int,
              sketched: bool = False) -> DataFrame:
    """``id`` and bucket ``keys`` of a table of ``id`` and ``text``, from the signatures that ``sign`` gives.

    With ``sketched`` also the ``sketch``, one byte of each component.
    """
    rows = texts.select("id", "text")
    schema = T.StructType([rows.schema["id"], T.StructField("keys", T.ArrayType(T.LongType()))])
    if sketched:
        schema.add("sketch", T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(batch.column("text"), max_bytes):
                signed = sign(part)
                found = keys(signed)
                out = [batch.column("id").slice(start, len(part)), pa.ListArray.from_arrays(
                    np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())]
                if sketched:
                    out.append(pa.array([r.tobytes() for r in (mix64(signed) >> np.uint64(56)).astype(np.uint8)], pa.binary()))
                yield pa.record_batch(out, schema.names)
                start += len(part)

    return rows.mapInArrow(run, schema)


def split_weighted(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes of each text's shingles, and how often each occurs."""
    out = []
    for part in byte_slices(texts):
        hashes, rows, weights = weighted(*shingles(part))
        ends = np.searchsorted(rows, np.arange(len(part) + 1))
        out += [(hashes[a:b].copy(), weights[a:b].astype(float)) for a, b in zip(ends[:-1], ends[1:])]
    return out


def at_least(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], threshold: float) -> bool:
    """Whether the probability Jaccard similarity of two weighted sets reaches the threshold."""
    (h, x), (g, y) = a, b
    if not len(h) or not len(g):
        return False
    at = np.minimum(np.searchsorted(g, h), len(g) - 1)
    both = g[at] == h
    at = at[both]
    # No similarity is above the probability that the two distributions have in common.
    if np.minimum(x[both] / x.sum(), y[at] / y.sum()).sum() < threshold - 1e-9:
        return False
    only = np.delete(y, at)
    return similarity(np.concatenate([x[both], x[~both], np.zeros(len(only))]),
                      np.concatenate([y[at], np.zeros(len(h) - len(at)), only])) >= threshold


def probability_jaccard(a: pa.Scalar, b: pa.Scalar) -> float:
    """Exact probability Jaccard similarity of the word shingles of two texts."""
    hashes, rows, weights = weighted(*shingles(pa.array([a, b], pa.string())))
    first, second = (dict(zip(hashes[rows == r].tolist(), weights[rows == r].tolist())) for r in (0, 1))
    both = np.array([[first.get(h, 0), second.get(h, 0)] for h in first.keys() | second.keys()], float).reshape(-1, 2)
    return similarity(both[:, 0], both[:, 1])


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard of two weight vectors: sum over i of 1 / sum over j of max(x_j / x_i, y_j / y_i)."""
    with np.errstate(divide="ignore"):
        order = np.argsort(y / np.where(x > 0, x, np.nan), kind="stable")  # ratio y / x; only in y: last
    x, y = x[order], y[order]
    up_to, after = np.cumsum(x), y.sum() - np.cumsum(y)
    shared = (x > 0) & (y > 0)
    return float((1 / (up_to[shared] / x[shared] + after[shared] / y[shared])).sum())


def _signed(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, text hash ``id`` and its band ``keys`` (none without words)."""
    rows = docs.select("doc_id", text_hash().alias("id"), "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("id", T.BinaryType()),
                           T.StructField("keys", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(batch.column("text"), 2 << 20):
                elements = weighted(*shingles(part))
                keys = band_keys(signatures(*elements, len(part), BANDS * ROWS), BANDS)
                filled = np.bincount(elements[1], minlength=len(part)) > 0
                lists = [k if ok else [] for k, ok in zip(keys, filled)]
                here = batch.slice(start, len(part))
                start += len(part)
                yield pa.record_batch([here.column("doc_id"), here.column("id"), pa.array(lists, pa.list_(pa.int64()))],
                                      schema.names)

    return rows.mapInArrow(sign, schema)


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, every_pair: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, text hash ``id``, its group's ``root`` hash, lowest ``class_id`` and size.

    With ``every_pair`` crowded buckets are not made narrower but compared as a whole.
    """
    signed = store(_signed(docs), "near-signed")
    distinct = store(signed.groupBy("id").agg(F.first("keys").alias("keys")), "near-distinct")
    texts = None

    def similar(pairs: DataFrame) -> DataFrame:
        nonlocal texts
        texts = texts or candidates(pairs)  # later pairs have no other items
        sides = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                 .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
        return sides.select("a", "b", "text_a", "text_b").mapInArrow(check, "a binary, b binary")

    def candidates(pairs: DataFrame) -> DataFrame:
        wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-wanted")
        found = join_checked(docs.select(text_hash().alias("id"), "text"), wanted, "id", "left_semi", 64)
        return store(found.groupBy("id").agg(F.first("text").alias("text")), "near-texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(split_weighted, lambda p: len(p[0]))
        for batch in batches:
            sides = (parts.of(batch.column(i).to_pylist(), batch.column(f"text_{i}")) for i in "ab")
            close = [at_least(x, y, threshold) for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    def narrower(ids: DataFrame) -> DataFrame:
        sign = lambda part: signatures(*weighted(*shingles(part)), len(part), NARROW_COMPONENTS, seed=1)
        return with_keys(join_checked(texts, ids, "id", "left_semi", 64), sign, narrow_keys, 1 << 20, sketched=True)

    groups = similar_groups(distinct, similar, None if every_pair else Within(
        narrower, lambda: texts, Likeness(split_weighted, lambda a, b: at_least(a, b, threshold), agreeing(threshold))))
    members = store(signed.select("doc_id", "id").join(groups, "id", "left")
                    .select("doc_id", "id", F.coalesce("root", "id").alias("root")), "near-members")
    first = store(members.groupBy("root").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1"), "near-classes")
    return join_checked(members, first, "root", "left", 64).select(
        "doc_id", "id", "root", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the lowest doc_id stays.

    Rows that repeat the kept row's doc_id go too; rows whose ids are all null keep one.
    """
    kept = store(near_duplicates(docs, threshold).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
                 .groupBy("class_id", "root").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")), "near-kept")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash().alias("id"))
    same = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("id") == F.col("kept_id"))
    single = join_checked(rows, kept.where("n = 1"), same, "inner", 96).select("row.*")
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return single
    one = rows.join(repeated, same).groupBy("root").agg(F.first("row").alias("row")).select("row.*")
    return single.unionByName(one)
