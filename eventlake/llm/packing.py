"""Pack documents into fixed token windows whose content follows target source proportions.

Deficit round-robin: in each round every source queue earns credit by its target
share and is served while its credit lasts; what it could not use, or overdrew,
is carried into the next windows, over as many as it takes.  Documents are dealt at random into lanes of
about ``lane_tokens``, which are packed in parallel.  A lane serves everything it
holds, so the deficits that the next lane starts with are known from token sums
alone, and lanes need not wait for each other.

Each document is encoded, closed with an end id and laid out whole, cut where
windows or turns end.  The last tokens of a lane fill windows of falling powers
of two, so nothing is padded.  A null text is empty (its end id alone); a null
source is a source of its own; repeated rows are packed each time.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import store

WINDOW = 2048
#: Shortest turn of a source, unless its document ends sooner.
MIN_TURN = 512
LANE_TOKENS = 1_000_000
#: Lanes whose deficits one task works out, from the sums of all chains of lanes before.
CHAIN = 1024
#: Largest part of a round's earnings by which a source repays or makes good a carried deficit.
REPAID = 0.5
#: How a byte-level vocabulary splits text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_encoding(tokenizer: bytes):
    """A byte-level BPE ``tokenizer.json`` as a tiktoken encoding, which gives the same ids several times faster."""
    import tiktoken

    spec = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Byte-level files write each byte as a printable character: itself, or the next one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in printable}
    as_byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encoded(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``n`` tokens and their ids as little-endian 32-bit ``ids``, compressed."""
    rows = docs.select("doc_id", "source", "text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([rows.schema["doc_id"], rows.schema["source"], T.StructField("n", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(shared.value)
        narrow = "<u2" if encoding.max_token_value < 1 << 16 else "<u4"
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [np.append(encoding.encode_to_numpy(t or "", allowed_special="all"), end_id).astype(narrow)
                       for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), part.column("source"), pa.array(map(len, ids), pa.int64()),
                                       pa.array([x.tobytes() for x in ids], pa.binary())], schema.names)

    return rows.mapInArrow(encode, schema)


def _repaid(owed: dict, earned: dict) -> dict:
    """What sources get of what they are owed in a round; those ahead give up as much as those behind get."""
    part = {s: min(REPAID * earned[s], max(-REPAID * earned[s], owed[s])) for s in earned}
    behind, ahead = sum(max(0.0, x) for x in part.values()), sum(max(0.0, -x) for x in part.values())
    even = min(behind, ahead)
    return {s: x * even / (behind if x > 0 else ahead) if x and even else 0.0 for s, x in part.items()}


def turns(queues: dict, share: dict, carry: dict, window: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Serve all queues by deficit round-robin: (document, start, length) turns.

    ``queues`` holds (document, length) lists by source, next document last.  The
    credit of a source that has run out goes to the others.  Of the deficits in ``carry``
    a round makes good only a part, so that no window is given to one source alone.
    """
    credit, owed = dict.fromkeys(queues, 0.0), {s: carry.get(s, 0.0) for s in queues}
    at = dict.fromkeys(queues, 0)
    ring = sorted(queues, key=str)
    while ring:
        whole = sum(share[s] for s in ring)
        earned = {s: window * (share[s] / whole if whole > 0 else 1 / len(ring)) for s in ring}
        repaid = _repaid(owed, earned)
        for s in ring:
            credit[s] += earned[s] + repaid[s]
            owed[s] -= repaid[s]
            while queues[s]:
                doc, length = queues[s][-1]
                left = length - at[s]
                take = min(left, int(credit[s]))
                if take < min(least, left):
                    break
                yield doc, at[s], take
                credit[s] -= take
                at[s] += take
                if at[s] == length:
                    queues[s].pop()
                    at[s] = 0
        ring = [s for s in ring if queues[s]]


def windows(served: Iterator[tuple[int, int, int]], total: int, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut turns at window ends: (document, start, length, window number, offset)."""
    capacity = lambda left: window if left >= window else 1 << left.bit_length() - 1
    number, offset, room = 0, 0, capacity(total) if total else 0
    for doc, start, length in served:
        while length:
            take = min(length, room - offset)
            yield doc, start, take, number, offset
            total, start, length, offset = total - take, start + take, length - take, offset + take
            if offset == room and total:
                number, offset, room = number + 1, 0, capacity(total)


def carried(lanes: DataFrame) -> DataFrame:
    """``lanes`` (``lane``, ``source``, ``share``, ``tokens``) with the deficit ``carry`` with which each starts.

    It is the source's share of all tokens in the lanes before, less its own tokens there.
    """
    chained = lanes.withColumn("chain", F.floor(F.col("lane") / CHAIN))
    before = Window.orderBy("chain").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda sums, window, name: sums.withColumn(name, F.coalesce(F.sum("tokens").over(window), F.lit(0))).drop("tokens")
    # One row per chain, which is a billion tokens.
    whole = earlier(chained.groupBy("chain").agg(F.sum("tokens").alias("tokens")), before, "before")
    served = earlier(chained.groupBy("chain", "source").agg(F.sum("tokens").alias("tokens")), before.partitionBy("source"), "served")
    schema = T.StructType([lanes.schema[c] for c in ("lane", "source", "share")] + [T.StructField("carry", T.DoubleType())])

    def follow(lanes: pa.Table, starts: pa.Table) -> pa.Table:
        served = dict(zip(starts["source"].to_pylist(), starts["served"].to_pylist()))
        before, ahead, last, carry = starts["before"][0].as_py(), 0, None, []
        lanes = lanes.sort_by("lane").select(["lane", "source", "share", "tokens"])
        for lane, source, share, tokens in zip(*(c.to_pylist() for c in lanes.columns)):
            if lane != last:
                before, ahead, last = before + ahead, 0, lane
            carry.append(share * before - served[source])
            served[source] += tokens
            ahead += tokens
        return lanes.drop_columns("tokens").append_column("carry", pa.array(carry, pa.float64()))

    starts = served.join(whole, "chain").select(F.col("chain").alias("of"), F.col("source").alias("source"), "served", "before")
    return chained.groupBy("chain").cogroup(starts.groupBy("of")).applyInArrow(follow, schema)


def pack(docs: DataFrame, tokenizer: bytes, end_id: int = 1, window: int = WINDOW, least: int = MIN_TURN,
         shares: dict[str, float] | None = None, lane_tokens: int = LANE_TOKENS) -> DataFrame:
    """One row per piece of a document; pieces fill sequences without gaps.

    ``shares`` are the target token proportions by source; by default those of
    ``docs``, so that every window looks like the whole.
    """
    tokens = store(encoded(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "pack-tokens")
    sums = tokens.groupBy("source").agg(F.sum("n").alias("of_source"))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    lane = F.pmod(F.xxhash64("row"), F.lit(max(1, math.ceil(total / lane_tokens)))).alias("lane")
    if shares is None:
        share = F.col("of_source") / F.lit(float(max(1, total)))
    else:
        share = F.lit(0.0)
        for source, value in shares.items():
            share = F.when(F.col("source") == source, F.lit(float(value))).otherwise(share)
    by_source = sums.select(F.col("source").alias("_source"), share.alias("share"))
    lanes = store(tokens.groupBy(lane, "source").agg(F.sum("n").alias("tokens"))
                  .join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "pack-lanes")

    def fill(key: tuple, rows: pa.Table, starts: pa.Table) -> pa.Table:
        lane, rows = key[0].as_py(), rows.sort_by("row")
        sources, sizes, ids = (rows[c].to_pylist() for c in ("source", "n", "ids"))
        queues: dict = {}
        for i in np.random.default_rng(lane).permutation(len(rows)).tolist():
            queues.setdefault(sources[i], []).append((i, sizes[i]))
        share, carry = (dict(zip(starts["source"].to_pylist(), starts[c].to_pylist())) for c in ("share", "carry"))
        width = len(ids[0]) // sizes[0]
        placed, out = [], []
        for i, start, length, number, offset in windows(turns(queues, share, carry, window, least), sum(sizes), window):
            piece = np.frombuffer(ids[i], f"<u{width}", length, start * width).astype("<u4")
            placed.append(i)
            out.append((start, length, zlib.crc32(piece.tobytes()), sizes[i], (lane << 32) + number, offset))
        return pa.table([rows["doc_id"].take(pa.array(placed)), *(pa.array(c, pa.int64()) for c in zip(*out))], result.names)

    result = T.StructType([tokens.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))])
    return tokens.withColumn("lane", lane).groupBy("lane").cogroup(carried(lanes).groupBy("lane")).applyInArrow(fill, result)
