"""Keep one line of every group of near-identical lines across all documents.

Lines are sets of seven-character shingles.  MinHash signatures (one hash per
shingle, whose range is cut into bins that keep their minimum) in high-recall
bands propose pairs, their exact Jaccard similarity decides, and union-find
gathers the links into groups.  The first line of a group stays, by document id,
line number and text; all others are cut from their documents.

Lines end at a line feed.  Empty lines always stay.  Identical rows count as one
document and keep the same lines.  A null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import Parts, code_points, join_checked, let, mix64, store
from eventlake.llm.links import Likeness, Within, similar_groups
from eventlake.llm.near_dedup import NARROW_COMPONENTS, agreeing, band_keys, narrow_keys, with_keys

SHINGLE = 7
SIMILARITY = 0.8
BANDS, ROWS = 8, 4
#: Per bin of a signature, the order in which an empty one asks the others for their value.
_LENDERS = np.random.default_rng(7).permuted(np.tile(np.arange(BANDS * ROWS), (BANDS * ROWS, 1)), axis=1)


def shingles(line: str) -> set[str]:
    """Seven characters from every place of a line; fewer at its end."""
    return {line[i:i + SHINGLE] for i in range(len(line))}


def split_shingles(lines: pa.Array) -> list[np.ndarray]:
    """The different shingles of non-empty lines as sorted 44-bit hashes."""
    chars, bounds = code_points(lines)
    row = np.repeat(np.arange(len(lines)), np.diff(bounds))
    # Zeros between lines, so that the last shingles of a line hold nothing of the next.
    at = np.arange(len(chars)) + row * (SHINGLE - 1)
    h = np.zeros(len(chars) + len(lines) * (SHINGLE - 1), np.uint64)
    h[at] = chars + np.uint64(1)
    for step in (1, 2, SHINGLE - 4):  # runs of 2, 4 and 7 characters
        h = mix64(h)
        h = mix64(h[:-step] * np.uint64(3)) + h[step:]
    # One sort puts the hashes in order within their lines.
    keys = np.sort((mix64(h[at]) >> np.uint64(20)) | (row.astype(np.uint64) << np.uint64(44)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    ends = np.searchsorted(keys, np.arange(len(lines) + 1, dtype=np.uint64) << np.uint64(44)).tolist()
    keys &= np.uint64((1 << 44) - 1)
    return [keys[a:b].copy() for a, b in zip(ends[:-1], ends[1:])]


def at_least(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches the threshold."""
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return False
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return both >= threshold * (len(a) + len(b) - both)


def shingle_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the shingles of non-empty lines, one after the other, and how many each line has."""
    chars, bounds = code_points(lines)
    lengths, row = np.diff(bounds), np.arange(len(lines))
    # Zeros between lines, so that the last shingles of a line hold nothing of the next.
    at = np.arange(len(chars)) + np.repeat(row * (SHINGLE - 1), lengths)
    h = np.zeros(len(chars) + len(lines) * (SHINGLE - 1), np.uint32)
    h[at] = chars + np.uint32(1)
    width = 1
    while width < SHINGLE:  # the hash of a run joins those of two shorter ones, which may overlap
        step = min(width, SHINGLE - width)
        h = (h[:-step] ^ (h[:-step] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + h[step:] * np.uint32(0x01000193)
        width += step
    h = h[at]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(13)
    h *= np.uint32(0x85EBCA6B)
    return h, lengths


def signatures(lines: pa.Array) -> np.ndarray:
    """MinHash signatures of non-empty lines, one row each."""
    h, lengths = shingle_hashes(lines)
    row = np.arange(len(lines))
    bins, none = len(_LENDERS), np.uint32(0xFFFFFFFF)
    least = np.full(len(lines) * bins, none)
    np.minimum.at(least, np.repeat(row * bins, lengths) + (h.astype(np.int64) * bins >> 32), h)
    least = least.reshape(-1, bins)
    found = least.astype(np.uint64)
    line, place = np.nonzero(least == none)
    for turn in range(bins):
        found[line, place] = least[line, _LENDERS[place, turn]]
        still = found[line, place] == none
        line, place = line[still], place[still]
    return found


def fresh_signatures(lines: pa.Array) -> np.ndarray:
    """MinHash signatures of non-empty lines with a hash function of their own for each component."""
    h, lengths = shingle_hashes(lines)
    first = np.cumsum(lengths) - lengths
    factors = np.random.default_rng(13).integers(0, 2**32, (2, NARROW_COMPONENTS), np.uint32)
    found = np.empty((len(lines), NARROW_COMPONENTS), np.uint64)
    for i, (a, b) in enumerate(factors.T):
        x = (h ^ b) * (a | np.uint32(1))
        found[:, i] = np.minimum.reduceat((x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D), first)
    return found


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """Non-empty lines: ``columns`` of their document, number ``line``, hash ``id`` and ``text``."""
    return (docs.select(*columns, _document().alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
            .where("text != ''").withColumn("id", F.xxhash64("text")))


def _signed(docs: DataFrame) -> DataFrame:
    """Hash ``id`` and band ``keys`` of every non-empty line."""
    return with_keys(_lines(docs), signatures, lambda found: band_keys(found, BANDS), 1 << 17)


def repeated_lines(docs: DataFrame, threshold: float = SIMILARITY, every_pair: bool = False) -> DataFrame:
    """Per document (``doc``) that loses lines: ``dropped``, the numbers of these lines from 0.

    With ``every_pair`` crowded buckets are not made narrower but compared as a whole.
    """
    distinct = store(_signed(docs).groupBy("id").agg(F.first("keys").alias("keys"), F.count(F.lit(1)).alias("n")), "lines-distinct")
    texts = None

    def similar(pairs: DataFrame) -> DataFrame:
        nonlocal texts
        texts = texts or candidates(pairs)  # later pairs have no other items
        sides = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                 .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
        return sides.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")

    def candidates(pairs: DataFrame) -> DataFrame:
        wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "lines-wanted")
        found = join_checked(_lines(docs).select("id", "text"), wanted, "id", "left_semi")
        return store(found.groupBy("id").agg(F.first("text").alias("text")), "lines-texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(split_shingles, len)
        for batch in batches:
            sides = (parts.of(batch.column(i).to_pylist(), batch.column(f"text_{i}")) for i in "ab")
            close = [at_least(a, b, threshold) for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    def narrower(ids: DataFrame) -> DataFrame:
        return with_keys(join_checked(texts, ids, "id", "left_semi"), fresh_signatures, narrow_keys, 1 << 17, sketched=True)

    groups = similar_groups(distinct.select("id", "keys"), similar, None if every_pair else Within(
        narrower, lambda: texts, Likeness(split_shingles, lambda a, b: at_least(a, b, threshold), agreeing(threshold))))
    # Only lines that occur again, or resemble others, need their places.
    own = distinct.where("n > 1").select("id").unionByName(groups.select(F.col("root").alias("id")))
    repeated = store(groups.unionByName(own.withColumn("root", F.col("id"))).groupBy("id").agg(F.min("root").alias("root")),
                     "lines-repeated")
    places = store(join_checked(_lines(docs, "doc_id").select("id", F.struct("doc_id", "line", "doc").alias("place")),
                                repeated, "id", "inner", 32).select("root", "place"), "lines-places")
    first = store(places.groupBy("root").agg(F.min("place").alias("kept")), "lines-kept")
    return store(join_checked(places, first, "root", "inner", 64).where("place != kept").groupBy("place.doc")
                 .agg(F.array_distinct(F.collect_list("place.line")).alias("dropped")), "lines-dropped")


def dedup_lines(docs: DataFrame, threshold: float = SIMILARITY, keep_emptied: bool = True) -> DataFrame:
    """The rows of ``docs`` with only the first line of each group of similar lines in ``text``.

    With ``keep_emptied`` off, a document goes if it had words and none is left.
    """

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    rows = docs.select(F.struct("*").alias("row"), _document().alias("doc"))
    joined = join_checked(rows, repeated_lines(docs, threshold), "doc", "left", 64)
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(let(F.split("row.text", "\n", -1), rest))
    cut = joined.select(F.col("row").withField("text", text).alias("row"), F.col("dropped").isNotNull().alias("cut"))
    if not keep_emptied:
        cut = cut.where(~F.col("cut") | F.col("row.text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.select("row.*")
