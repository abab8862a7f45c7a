"""Words of texts as 64-bit hashes: runs of ASCII letters and digits and of all other non-ASCII characters.

Only A to Z are lower-cased.  Different words share a hash with a chance of about 1 in 10 ** 19.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlake.llm.common import mix64

#: Bytes hashed at once, so that memory does not grow with a text eightfold.
WINDOW = 4 << 20
#: What a byte of UTF-8 counts as; 0 between words.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 0
for _first, _last in (("0", "9"), ("a", "z")):
    _FOLDED[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _folded_windows(data: np.ndarray):
    """Beginning and folded bytes of consecutive windows that end between words."""
    begin = 0
    while begin < len(data):
        size = WINDOW
        while True:
            folded = _FOLDED[data[begin:begin + size]]
            if begin + size >= len(data):
                break
            after = int((folded[::-1] == 0).argmax())
            if folded[len(folded) - 1 - after] == 0:
                folded = folded[:len(folded) - after]
                break
            size *= 2  # inside one very long word
        yield begin, folded
        begin += len(folded)


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the row of each; a null has none."""
    texts = pc.fill_null(column, "").cast(pa.binary())
    data = np.frombuffer(b"\n".join(texts.to_pylist()) + b"\n", np.uint8)
    row_ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, folded in _folded_windows(data):
        inside = folded != 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        powers = np.multiply.accumulate(np.full(int(lengths.max()), 0x100000001B3, np.uint64))
        chars = folded[inside].astype(np.uint64)
        chars *= powers[np.arange(len(chars)) - np.repeat(first, lengths)]
        hashes.append(mix64(np.add.reduceat(chars, first)))
        rows.append(np.searchsorted(row_ends, starts + begin, side="right"))
    return np.concatenate(hashes), np.concatenate(rows)


def places_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted array ``known``; -1 if it doesn't."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)
