"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

Evidence is the text itself (character trigrams), the language that the markup
declares, the ending of the address, and what is known of the host.  How far a
declaration or an ending can be trusted is learned from the pages: for each value
the text evidence of all pages that carry it is summed.  Host priors are smoothed
towards their domain's, and these towards all pages'; a page never counts as
evidence for itself.

A page without text, declaration and address gets the language of most pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import byte_slices, code_points, drawn, join_checked, store

#: Most labelled documents per language that the text model learns from.
TRAINING_ROWS = 5000
CLASSES = 1 << 15
#: Trigrams of a text overlap and repeat, so each counts as so much independent evidence, up to a limit.
TRIGRAM_WEIGHT, MOST_TRIGRAMS = 0.1, 300
#: Pages' worth of belief in the level above when a host or domain is estimated.
SMOOTHING = 5.0
_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;", re.S | re.I)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed classes of all character trigrams of lower-cased texts, and the row of each."""
    points, bounds = code_points(pa.compute.utf8_lower(texts))
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    h = (points[:-2] * np.uint32(0x85EBCA6B) + points[1:-1]) * np.uint32(0xC2B2AE35) + points[2:]
    h = (h ^ h >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(17)
    same = rows[:-2] == rows[2:]
    return h[same].astype(np.int64), rows[:-2][same]


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Log probabilities of trigram classes by language, from up to ``rows`` documents of each language.

    The documents are drawn by a hash; their counts are summed on the cluster.
    """
    share = {r["lang"]: min(1.0, rows / r["count"]) for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, s in share.items():
        chosen = chosen | ((F.col("lang") == lang) & drawn(s, "doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
                for part in byte_slices(texts):
                    sums[lang] = sums.get(lang, 0) + np.bincount(_trigrams(part)[0], minlength=CLASSES)
        for lang, n in sums.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(seen)), pa.array(seen), pa.array(n[seen])], ["lang", "class", "n"])

    counted = (docs.where(chosen).select("lang", "text").mapInArrow(count, "lang string, class long, n long")
               .groupBy("lang", "class").agg(F.sum("n").alias("n")).toArrow())
    model = {}
    for lang in sorted(share):
        part = counted.filter(pa.compute.equal(counted["lang"], lang))
        n = np.full(CLASSES, 0.5)
        n[part["class"].to_numpy()] += part["n"].to_numpy()
        model[lang] = np.log(n / n.sum())
    return model


def text_evidence(pages: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Per page: ``page_id``, ``declared`` language, ``ending``, ``host``, ``domain``, and log likelihoods ``text``."""
    table = np.stack(list(model.values()), axis=1)
    rows = pages.select(
        "page_id", F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)).alias("host"))
    schema = T.StructType([rows.schema["page_id"], T.StructField("declared", T.StringType()),
                           T.StructField("host", T.StringType()), T.StructField("text", T.ArrayType(T.DoubleType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(batch.column("html"), 1 << 20):
                classes, of = _trigrams(pa.array([_MARKUP.sub(" ", t) for t in part.to_pylist()], pa.string()))
                n = np.bincount(of, minlength=len(part))
                sums = np.stack([np.bincount(of, column[classes], len(part)) for column in table.T], axis=1)
                scale = TRIGRAM_WEIGHT * np.minimum(n, MOST_TRIGRAMS) / np.maximum(n, 1)
                here = batch.slice(start, len(part))
                start += len(part)
                yield pa.record_batch([here.column("page_id"), here.column("declared"), here.column("host"),
                                       pa.array((sums * scale[:, None]).tolist(), pa.list_(pa.float64()))], schema.names)

    return rows.mapInArrow(score, schema).select(
        "*", F.substring_index("host", ".", -1).alias("ending"), F.substring_index("host", ".", -2).alias("domain"))


def _normal(logs: Column) -> Column:
    """Log scores as probabilities that sum to 1."""
    top = F.array_max(logs)
    raw = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(raw, lambda x: x / F.aggregate(raw, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Per page: ``lang``, its ``probability``, and what text alone (``text_lang``) and markup (``declared``) say."""
    langs = list(model)
    each = range(len(langs))
    found = store(text_evidence(pages, model).withColumn("p", _normal(F.col("text"))), "language-evidence")
    sums = [F.coalesce(F.sum(F.col("p")[i]), F.lit(0.0)) for i in each]
    everywhere = list(found.agg(*sums).first())
    base = [(n + 1) / (sum(everywhere) + len(langs)) for n in everywhere]

    joined = found
    for name in ("declared", "ending", "domain", "host"):
        table = store(found.groupBy(name).agg(F.array(*sums).alias(f"of_{name}")), f"language-{name}")
        joined = join_checked(joined, table, name, "left", 128)
    others = lambda name, i: F.greatest(F.col(f"of_{name}")[i] - F.col("p")[i], F.lit(0.0))
    total = lambda name: sum((others(name, i) for i in each), F.lit(0.0))

    def likelihood(name: str, i: int) -> Column:
        """Log probability of the page's value if its language is ``i``, up to what all languages share."""
        value = F.log((others(name, i) + SMOOTHING * base[i]) / (total(name) + SMOOTHING) / base[i])
        return F.when(F.col(name) == "", 0.0).otherwise(value)

    domain = [(others("domain", i) + SMOOTHING * base[i]) / (total("domain") + SMOOTHING) for i in each]
    host = [(others("host", i) + SMOOTHING * domain[i]) / (total("host") + SMOOTHING) for i in each]
    fused = F.array(*[F.col("text")[i] + likelihood("declared", i) + likelihood("ending", i) + F.log(host[i]) for i in each])
    best = lambda p: F.get(F.array(*map(F.lit, langs)), (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return (joined.withColumn("fused", fused).withColumn("fused", _normal(F.col("fused")))
            .select("page_id", best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"),
                    best(F.col("p")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"), "host"))
