"""Fingerprints that compare texts by edit distance: random walks over characters, then sampling.

All texts share one random rule that says, for each step and character, whether
the walk moves on to the next character or reads the same one again.  Where two
texts differ by an edit their walks fall out of step, and soon fall back into it,
so a small edit distance becomes a small Hamming distance between the characters
read.  A fingerprint keeps one hexadecimal digit for a sample of the steps.

Samples are nested: a longer text keeps one of every 2 ** level steps, and each
coarser sample is part of the finer one, so texts of different length still
compare.  Fingerprints of equal texts are equal.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import byte_slices, code_points, mix64
from eventlake.llm.links import similar_groups

#: Most digits of a fingerprint; a text longer than a few characters has at least half as many.
DIGITS = 256
BAND = 8
#: Bytes of the first text column whose rows are fingerprinted at once.
SLICE_BYTES = 2 << 20
_END = 64


def _level(length: int) -> int:
    return max(0, (int(_steps(np.float64(length))) - 1) // DIGITS).bit_length()


def _half(level: int, places: np.ndarray) -> np.ndarray:
    """Which of the two finer samples (0 or 1) each sample of a level is."""
    return (mix64(places.astype(np.uint64) + np.uint64(level << 40)) & np.uint64(1)).astype(np.int64)


@lru_cache(maxsize=64)
def _sampled_steps(level: int) -> np.ndarray:
    steps = np.arange(DIGITS)
    for finer in range(level, 0, -1):
        steps = 2 * steps + _half(finer, steps)
    return steps


def _random_moves(steps: int) -> np.ndarray:
    """For each step and each of 64 character classes whether the walk moves on; never at a text's end."""
    bits = np.unpackbits(mix64(np.arange(1, steps + 1, dtype=np.uint64)).view(np.uint8)).reshape(steps, 64)
    return np.pad(bits, ((0, 0), (0, 1)))


#: The random rule; it starts again after so many steps.
_MOVES = _random_moves(1 << 16)
_MOVES_OF_ONE = [row.tobytes() for row in _MOVES]
#: From so many texts on, walking side by side is faster than one by one.
_SIDE_BY_SIDE = 48


def _steps(length: np.ndarray) -> np.ndarray:
    """Steps that all but surely reach a text's end: two per character and some to spare."""
    return (2 * length + 8 * np.sqrt(length)).astype(np.int64)


def _walk_one(chars: np.ndarray, steps: int, level: int) -> np.ndarray:
    """Character classes that the walk over one text reads at the sampled steps."""
    text, at, done = chars.tobytes(), 0, 0
    read = np.full(DIGITS, _END, np.uint8)
    for column, sampled in enumerate(_sampled_steps(level)):
        if sampled >= steps:
            break
        while done < sampled:
            first = done % len(_MOVES)
            last = min(len(_MOVES), first + int(sampled) - done)
            for moves in _MOVES_OF_ONE[first:last]:
                at += moves[text[at]]
            done += last - first
        read[column] = text[at]
    return read


def _walk(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, level: int) -> np.ndarray:
    """The same for many texts of one level side by side, longest first."""
    steps = _steps(lengths)
    order = np.argsort(-steps, kind="stable")
    at, ends = starts[order].astype(np.int64), steps[order]
    read = np.full((len(order), DIGITS), _END, np.uint8)
    sampled = [int(s) for s in _sampled_steps(level)] + [-1]
    column = 0
    for block in range(0, int(ends[0]), 64):
        here = at[:int(np.searchsorted(-ends, -block, side="left"))]  # texts with steps left
        for step in range(block, min(block + 64, int(ends[0]))):
            seen = chars.take(here)
            if step == sampled[column]:
                read[:len(here), column] = np.where(ends[:len(here)] > step, seen, _END)
                column += 1
            here += _MOVES[step % len(_MOVES)].take(seen)
    out = np.empty_like(read)
    out[order] = read
    return out


def fingerprint(texts: list[str]) -> list[str]:
    """A fingerprint for each text: its level, a colon, and one digit per sampled step."""
    parts, lengths = [], []
    for i in range(0, len(texts), 256):
        points, bounds = code_points(pa.array(texts[i:i + 256], pa.string()))
        classes = (points * np.uint32(0x9E3779B1) >> np.uint32(26)).astype(np.uint8)
        parts.append(np.insert(classes, bounds[1:], _END))
        lengths.append(np.diff(bounds))
    if not texts:
        return []
    chars, sizes = np.concatenate(parts), np.concatenate(lengths)
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    levels = np.array([_level(int(n)) for n in sizes])
    digits = np.frombuffer(b"0123456789abcdef" * 4 + b"-", np.uint8)
    out = [""] * len(texts)
    for level in np.unique(levels):
        rows = np.flatnonzero(levels == level)
        if len(rows) < _SIDE_BY_SIDE:
            read = [_walk_one(chars[starts[r]:starts[r] + sizes[r] + 1], int(_steps(sizes[r])), int(level)) for r in rows]
        else:
            read = _walk(chars, starts[rows], sizes[rows], int(level))
        for row, line in zip(rows, read):
            out[row] = f"{level}:{digits[line].tobytes().decode().rstrip('-')}"
    return out


def likeness(a: str, b: str) -> float:
    """Share of equal digits of two fingerprints, from 0 to 1, at the coarser of their levels."""
    if a == b:
        return 1.0
    (low, x), (high, y) = sorted(((int(level), digits) for level, digits in (a.split(":"), b.split(":"))))
    u, v = np.frombuffer(x.encode(), np.uint8), np.frombuffer(y.encode(), np.uint8)
    for level in range(low + 1, high + 1):
        places = np.arange((len(u) + 1) // 2)
        finer = 2 * places + _half(level, places)
        u = u[finer[finer < len(u)]]
    both = min(len(u), len(v))
    return float((u[:both] == v[:both]).sum()) / max(len(u), len(v), 1)


def with_fingerprints(rows: DataFrame, columns: dict[str, str], near: dict[str, tuple[str, str]] | None = None,
                      keep_texts: bool = True) -> DataFrame:
    """Add to ``rows`` a fingerprint column for each text column: ``columns`` maps new names to texts.

    ``near`` maps names of further columns to the two fingerprints whose likeness they
    hold.  Without ``keep_texts`` the text columns are left out.
    """
    near = near or {}
    kept = [f for f in rows.schema.fields if keep_texts or f.name not in columns.values()]
    schema = T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in columns),
                           *(T.StructField(name, T.DoubleType()) for name in near)])
    names = [f.name for f in kept]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for piece in byte_slices(batch.column(next(iter(columns.values()))), SLICE_BYTES):
                part = batch.slice(start, len(piece))
                start += len(piece)
                texts = {name: [t or "" for t in part.column(text).to_pylist()] for name, text in columns.items()}
                distinct = list(dict.fromkeys(t for column in texts.values() for t in column))
                found = dict(zip(distinct, fingerprint(distinct)))
                prints = {name: [found[t] for t in column] for name, column in texts.items()}
                alike = [pa.array([likeness(a, b) for a, b in zip(prints[x], prints[y])], pa.float64()) for x, y in near.values()]
                yield pa.record_batch([*(part.column(n) for n in names), *(pa.array(p, pa.string()) for p in prints.values()), *alike],
                                      schema.names)

    return rows.mapInArrow(add, schema)


def _buckets(prints: pa.Array) -> pa.Array:
    """Runs of digits with their place, at a fingerprint's own level and the next coarser one."""
    out = []
    for text in prints.to_pylist():
        level, digits = text.split(":")
        places = np.arange((len(digits) + 1) // 2)
        finer = 2 * places + _half(int(level) + 1, places)
        coarse = "".join(digits[i] for i in finer if i < len(digits))
        out.append([f"{int(level) + up}:{i}:{d[i:i + BAND]}" for up, d in ((0, digits), (1, coarse))
                    for i in range(0, max(1, len(d) - BAND + 1), BAND)])
    return pa.array(out, pa.list_(pa.string()))


def similar_texts(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Distinct fingerprints of ``docs`` with the ``root`` of their group, where a group has several.

    Runs of sampled digits propose pairs; the whole fingerprints decide.
    """
    prints = with_fingerprints(docs.select("text"), {"id": "text"}).select("id").distinct()

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("id"), _buckets(batch.column("id"))], ["id", "keys"])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [likeness(a, b) >= threshold for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
            yield batch.filter(pa.array(near, pa.bool_()))

    items = prints.mapInArrow(bucket, "id string, keys array<string>")
    return similar_groups(items, lambda pairs: pairs.mapInArrow(close, "a string, b string"))
