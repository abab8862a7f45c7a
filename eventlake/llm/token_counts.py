"""Token counts with a SentencePiece model, exact also for documents too long to encode at once.

A long text is encoded in overlapping chunks with offsets.  Two neighbours are
spliced at a boundary inside their overlap that both encodings share and that is
proven stable: no piece of the vocabulary contains the two characters around it,
so no merge can ever cross it.  If the overlap holds no such boundary it is
widened, in the worst case to the rest of the text.

A null or empty text has no tokens.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of a chunk and, at first, of an overlap.  Longer texts are spliced.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
BLANK = "▁"


class TokenCounter:
    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {pair for p in pieces for pair in zip(p.replace(BLANK, " "), p.replace(BLANK, " ")[1:])}

    def count(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, return_type="numpy", num_threads=1)]
        return [n if len(t) <= self.chunk else self.count_long(t) for t, n in zip(texts, counts)]

    def starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where each token of a chunk starts in the whole text."""
        found = self.model.encode(text[begin:end], return_type="offset_mapping")
        return [begin + start for start, _ in found["offsets"]]

    def count_long(self, text: str) -> int:
        total, counted, begin = 0, 0, 0
        end = min(len(text), self.chunk + self.overlap)
        here = self.starts(text, begin, end)
        while end < len(text):
            following = min(end - self.overlap, begin + self.chunk)
            next_end = min(len(text), following + self.chunk + self.overlap)
            after = self.starts(text, following, next_end)
            seam = self.seam(text, here, after, max(following, counted), end)
            width = self.overlap
            while seam is None and end < len(text):
                width *= 2
                end = min(len(text), following + width)
                next_end = max(next_end, min(len(text), end + self.chunk))
                here = self.starts(text, begin, end)
                after = self.starts(text, following, next_end)
                seam = self.seam(text, here, after, max(following, counted), end)
            if seam is None:
                break
            total += bisect_left(here, seam) - bisect_left(here, counted)
            counted, begin, end, here = seam, following, next_end, after
        return total + len(here) - bisect_left(here, counted)

    def seam(self, text: str, here: list[int], after: list[int], low: int, high: int) -> int | None:
        """The first stable boundary after ``low`` at which a token starts in both encodings."""
        both = set(here[bisect_left(here, low + 1):]) & set(after[:bisect_left(after, high)])
        return min((p for p in both if (text[p - 1], text[p]) not in self.joined), default=None)


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A tokenizer file as bytes, so that executors need no copy of it: from any path that Spark reads."""
    try:
        with open(path, "rb") as f:
            return f.read()
    except FileNotFoundError:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``docs``."""
    source = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([source.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            sizes, tokens = [], []
            for start in range(0, len(batch), 256):
                texts = [t or "" for t in batch.column("text").slice(start, 256).to_pylist()]
                sizes += [len(t.encode()) for t in texts]
                tokens += counter.count(texts)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                   pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return source.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
