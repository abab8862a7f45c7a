"""The best documents for each query text, ranked by word frequency and rarity.

A word that occurs ``tf`` times in a document of ``n`` words has the impact
``1000000000 * tf div (1000 * tf + 20 * m)``, where ``m = 50 + 50 * n * N div L``; ``N``
documents have words, ``L`` in all.  A score is the sum of impact times weight over
the query's different words; a word that ``df`` documents hold weighs
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.

The documents are read once for an index of the words that queries have.  Then the
impacts of a document fold into a sketch, the largest impact per hashed coordinate.
Weights looked up in the sketches of a block of documents bound all scores of all
queries from above in one matrix product.  Documents are scored exactly in descending
order of their bound, until no bound reaches the query's threshold, the lowest score
among its best so far.  So no document that belongs to the best is missed.

Null and empty texts have no words.  A document without ``doc_id`` counts in the
statistics but is not ranked.  Repeated rows rank each.  Rows with equal ``item_id``
are one query.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import byte_slices, mix64, store
from eventlake.llm.terms import hashed_terms, places_in

TOP = 50
COORDINATES = 1024
#: Documents whose sketches are compared with all queries at once, and queries per reading of the documents.
BLOCK, QUERIES = 2048, 1024


def _query_batches(items: DataFrame) -> Iterator[dict]:
    """Word hashes by item_id, for at most ``QUERIES`` items at a time."""
    batch = defaultdict(set)
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if row["item_id"] not in batch and len(batch) == QUERIES:
            yield batch
            batch = defaultdict(set)
        batch[row["item_id"]].update(hashed_terms(pa.array([row["text"]], pa.string()))[0].tolist())
    if batch:
        yield batch


def word_index(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document: ``doc_id``, number of words ``n``, and which ``known`` hashes it has how often."""
    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(batch.column("text"), 2 << 20):
                hashes, row = hashed_terms(part)
                at = places_in(known, hashes)
                pairs, counts = np.unique((row * len(known) + at)[at >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (pairs % len(known), counts)]
                n = np.bincount(row, minlength=len(part))
                yield pa.record_batch([batch.column("doc_id").slice(start, len(part)), pa.array(n, pa.int64()), *lists], schema.names)
                start += len(part)

    return rows.mapInArrow(index, schema)


class Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        """The least score that could still enter; a tie can, if its id is lower."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.threshold
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def sketches(rows: np.ndarray, coordinates: np.ndarray, impacts: np.ndarray, n_rows: int) -> np.ndarray:
    """The largest impact per row and coordinate."""
    found = np.zeros(n_rows * COORDINATES)
    np.maximum.at(found, rows * COORDINATES + coordinates, impacts)
    return found.reshape(n_rows, COORDINATES)


def _search(queries: list[tuple[np.ndarray, np.ndarray]], known: np.ndarray, n_docs: int, n_words: int, top: int):
    """A function that finds each query's best documents among the index rows of a task."""
    coordinate = (mix64(known) % np.uint64(COORDINATES)).astype(np.int64)
    lookup = np.zeros((COORDINATES, len(queries)))
    for q, (terms, weights) in enumerate(queries):
        np.add.at(lookup[:, q], coordinate[terms], weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Best]]:
        best = [Best(top) for _ in queries]
        weight = np.zeros(len(known), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                ids, n, terms, counts = batch.slice(start, BLOCK).columns
                ids, n = ids.to_numpy(zero_copy_only=False), n.to_numpy(zero_copy_only=False)
                lengths = pc.list_value_length(terms).to_numpy(zero_copy_only=False).astype(np.int64)
                terms, tf = (c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (terms, counts))
                begins, rows = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(ids)), lengths)
                m = 50 + 50 * n * n_docs // n_words
                impacts = 1_000_000_000 * tf // (1000 * tf + 20 * m[rows])
                bounds = sketches(rows, coordinate[terms], impacts, len(ids)) @ lookup
                for q, (wanted, weights) in enumerate(queries):
                    left = np.flatnonzero(bounds[:, q] >= best[q].threshold)
                    left = left[np.argsort(-bounds[left, q], kind="stable")]
                    weight[wanted] = weights
                    step = top
                    while len(left) and bounds[left[0], q] >= best[q].threshold:
                        now, left = left[:step], left[step:]
                        size = lengths[now]
                        first = np.cumsum(size) - size
                        at = np.arange(size.sum()) + np.repeat(begins[now] - first, size)
                        best[q].add(np.add.reduceat(weight[terms[at]] * impacts[at], first), ids[now])
                        step *= 2
                    weight[wanted] = 0
        yield from enumerate(best)

    return search


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of each item's ``top`` best documents with a score above 0.

    Equal scores rank by ascending ``doc_id``.
    """
    schema = T.StructType([items.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for batch in _query_batches(items):
        found = found.unionByName(_best_of_tasks(docs, batch, schema, top))
    # Spark keeps the best of each partition before it brings an item's rows together.
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _best_of_tasks(docs: DataFrame, batch: dict, schema: T.StructType, top: int) -> DataFrame:
    """Each item's best documents per task of the index; they hold the best of all."""
    known = np.array(sorted(set().union(*batch.values())), np.uint64)
    none = docs.sparkSession.createDataFrame([], schema)
    if not len(known):
        return none
    index = store(word_index(docs, known), "search-index")
    n_docs, n_words = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return none
    weight = np.zeros(len(known), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per word of the queries
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    terms = [places_in(known, np.array(sorted(hashes), np.uint64)) for hashes in batch.values()]
    search = _search([(t, weight[t]) for t in terms], known, n_docs, n_words, top)
    items = list(batch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, best in search(batches):
            yield pa.RecordBatch.from_pylist([{"item_id": items[q], "doc_id": int(d), "score": int(s)} for d, s in zip(best.ids, best.scores)], arrow)

    arrow = pa.schema([("item_id", _arrow_type(schema["item_id"].dataType)), ("doc_id", pa.int64()), ("score", pa.int64())])
    return index.where("doc_id is not null and size(terms) > 0").mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    return {T.StringType(): pa.string(), T.IntegerType(): pa.int32()}.get(kind, pa.int64())
