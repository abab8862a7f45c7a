import random

import pytest

from eventlake.llm.token_counts import TokenCounter, token_counts
from tests.llm.conftest import words


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 5), (300, 20), (2000, 50)])
def test_spliced_counts_equal_whole_encoding(tokenizer_file, chunk, overlap):
    model = tokenizer_file("piece_bpe_32k.model")
    whole, spliced = TokenCounter(model, 10**9), TokenCounter(model, chunk, overlap)
    r = random.Random(5)
    texts = [words(2000, i) for i in range(10)] + [
        "a" * 3000, "日本語の文章です。é" * 200, " " * 2000 + "x" * 100, "\n\n" * 500, " a  b   c" * 300, "😀" * 500 + "ab \t c" * 99,
        "ab▁cd " * 300, "".join(r.choice("ab \n.é日") for _ in range(4000)), "</s><unk>" * 200, ""]
    assert spliced.count(texts) == whole.count(texts)


def test_odd_rows(make_docs, odd_rows, tokenizer_file):
    model = tokenizer_file("piece_bpe_32k.model")
    got = sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(make_docs(odd_rows), model).collect())
    texts = [t or "" for _, t, _ in odd_rows]
    counts = TokenCounter(model, 10**9).count(texts)
    assert got == sorted((len(t.encode()), n, n > 4096) for t, n in zip(texts, counts))
    assert token_counts(make_docs([]), model).count() == 0
