"""All addresses, numbers and accounts here are made up for the tests."""

import re
import time

from eventlake.llm.pii import BASE_KINDS, find_spans, luhn, mod97, private_spans
from tests.llm.conftest import words


def plain(text):
    """Base spans by the plain patterns."""
    out = []
    digits = lambda t: re.sub("[^0-9]", "", t)
    for kind, pattern, ok in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    ):
        out += [(m.start(), BASE_KINDS.index(kind), m.end()) for m in re.finditer(pattern, text) if ok(m[0])]
    return sorted(out)


CASES = ["a@b.c_d@e.f", "@@a@b", "x@y..z a@b.c-", "1.2.3.4.5.6.7.8", "999.1.1.1 10.0.0.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
         "12--34", "+1 (555) 010-9999.", "+44", "++49 30 1234567-", "é😀 me.x@mail.example.org 192.168.0.1", "a@b@c.de", "5" * 40]


def test_base_spans_equal_plain_patterns():
    for text in CASES + [" ".join(CASES), words(50) + " 4111111111111111 " + words(5)]:
        got = [(s.start, BASE_KINDS.index(s.kind), s.end) for s in find_spans(text) if s.kind in BASE_KINDS]
        assert got == plain(text), text


def test_context_and_checksums():
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert [s.kind for s in find_spans("IBAN GB82 WEST 1234 5698 7654 32 please")] == ["iban"]
    assert [s.kind for s in find_spans("please call 555-010-9999")] == ["local_phone"]
    assert find_spans("part 555-010-9999") == [] and find_spans("order id 123-45-6789") == []
    assert find_spans(words(500)) == []


def test_accounts_end_before_words_that_look_like_groups():
    account = "BE68 5390 0754 7034"
    for after in ("", " BIC", " EUR 100", " PLEASE PAY", " 2024 12", " BIC KREDBEBB"):
        assert [(s.kind, s.start, s.end) for s in find_spans(f"to {account}{after}")] == [("iban", 3, 22)], after
    both = find_spans(f"AB12 CDEF 3456 {account} GB82 WEST 1234 5698 7654 32")
    assert [(s.start, s.end) for s in both] == [(15, 34), (35, 62)]


def test_long_runs_take_linear_time():
    start = time.time()
    for run in ("a" * 300_000, "7" * 300_000, "a@" * 100_000, "1." * 150_000, "+1" * 100_000):
        find_spans(run)
    assert time.time() - start < 20


def test_odd_rows(make_docs, odd_rows):
    got = private_spans(make_docs(odd_rows + [(30, "me@example.org")])).collect()
    assert len(got) == len(odd_rows) + 1
    assert {r.doc_id: len(r.spans) for r in got}[30] == 1
    assert private_spans(make_docs([])).count() == 0
