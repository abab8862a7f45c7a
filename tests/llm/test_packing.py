import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm import packing
from eventlake.llm.packing import carried, pack, turns
from tests.llm.conftest import words


def sequences(pieces):
    out = defaultdict(list)
    for p in pieces:
        out[p.sequence_id].append(p)
    return {k: sorted(v, key=lambda p: p.offset) for k, v in out.items()}


def test_every_token_once_and_no_padding(make_docs, odd_rows, tokenizer_file):
    rows = [r for r in odd_rows if r[0] != 4]
    rows += [(50, "a <|endoftext|> b  c   \n\n d", "a"), (51, odd_rows[3][1], "b")] + [(100 + i, words(300, i), "b") for i in range(40)]
    spec = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec.decode())
    pieces = pack(make_docs(rows), spec, lane_tokens=20_000).collect()
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for seq in sequences(pieces).values():
        at = 0
        for p in seq:
            assert p.offset == at
            at += p.length
        assert at <= 2048 and at & (at - 1) == 0


def test_windows_follow_the_source_proportions(make_docs, tokenizer_file):
    rows = [(i, words(400, i), "abbb"[i % 4]) for i in range(300)]
    pieces = pack(make_docs(rows), tokenizer_file("byte_bpe_50k.json"), lane_tokens=60_000).collect()
    full = [s for s in sequences(pieces).values() if sum(p.length for p in s) == 2048]
    shares = [sum(p.length for p in s if p.doc_id % 4 == 0) / 2048 for s in full]
    # Turns of at least 512 tokens: no window is further from a quarter than one turn and one carried deficit.
    assert np.mean(shares) == pytest.approx(0.25, abs=0.02)
    assert np.mean([abs(s - 0.25) <= 0.3 for s in shares]) > 0.95


def test_deficits_follow_all_lanes_before(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHAIN", 3)  # several chains
    share = {"a": 0.5, "b": 0.3, None: 0.2}
    rows = [(lane, s, share[s], 1000 * (lane * 7 + i * 5) % 9000 + 1) for lane in range(11) for i, s in enumerate(share) if (lane + i) % 4]
    found = {(r.lane, r.source): r.carry for r in
             carried(spark.createDataFrame(rows, "lane long, source string, share double, tokens long")).collect()}
    assert found == {(lane, s): pytest.approx(p * sum(r[3] for r in rows if r[0] < lane) - sum(r[3] for r in rows if r[0] < lane and r[1] == s))
                     for lane, s, p, _ in rows}


def test_large_deficits_are_made_good_over_many_windows():
    window, carry = 2048, 20_000
    queues = {s: [(f"{s}{i}", 700) for i in range(400)] for s in "ab"}
    served, at = {"a": 0, "b": 0}, []
    for doc, _, length in turns(queues, {"a": 0.5, "b": 0.5}, {"a": carry, "b": -carry}, window, 512):
        served[doc[0]] += length
        at.append((sum(served.values()), served["a"] - served["b"]))
    ahead = [a for n, a in at if 60 * window < n < 120 * window]
    assert min(ahead) > 2 * carry - 2 * window and max(ahead) < 2 * carry + 2 * window
    assert all(a <= 0.5 * n + 2 * window for n, a in at)  # never one source alone


def test_empty_table(make_docs, tokenizer_file):
    assert pack(make_docs([]), tokenizer_file("byte_bpe_50k.json")).count() == 0
