"""Software licence notices in texts, found by the places of their rarest words.

Every notice is indexed by those of its words that the fewest documents have (highest
inverse document frequency), each with its place in the notice.  Where a text has such
a word, the index proposes where the notice would begin.  Proposals that agree, give or
take some inserted or missing words, show the notice; it counts if enough of its rare
words are in place and all of its key phrases stand there word for word.

A phrase is the same with one word: each place of its rarest word proposes one
beginning, and the words that follow decide.  So every place of a phrase is found.

Words are runs of ASCII letters and digits and of all other non-ASCII characters; A to
Z are lower-cased.  Null and empty texts have no words.  Repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import byte_slices
from eventlake.llm.terms import hashed_terms, places_in

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    """The usual words of a notice, and phrases that it must have."""

    label: str
    text: str
    keys: tuple[str, ...]


#: Openings of common licences and the notices that they ask for.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the Software), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software", ("free of charge to any person", "deal in the software without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
           ("with or without fee is hereby granted",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met", ("source and binary forms",)),
    Notice("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
           "License at http://www.apache.org/licenses/LICENSE-2.0", ("except in compliance with the license", "license 2 0")),
    Notice("gpl-2", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
           "by the Free Software Foundation; either version 2 of the License", ("either version 2 of the license",)),
    Notice("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
           "by the Free Software Foundation, either version 3 of the License", ("either version 3 of the license",)),
    Notice("gpl-2", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
           ("mozilla public license v 2 0",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain.",
           ("unencumbered software released into the public domain",)),
)

#: Rare words that index a notice, the share of them that must be in place, and by how many words places may differ.
RARE, IN_PLACE, SLACK = 8, 0.7, 6


def words(text: str) -> np.ndarray:
    return hashed_terms(pa.array([text]))[0]


class NoticeIndex:
    """Where the rarest words of notices and phrases stand in them."""

    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...], frequency: dict[int, int] | None = None):
        keys = dict.fromkeys([*phrases, *(k for n in notices for k in n.keys)])
        self.phrases, self.notices = list(keys), notices
        self.known = np.unique(np.concatenate([words(t) for t in [*keys, *(n.text for n in notices)]]))
        df = np.array([(frequency or {}).get(i, 0) for i in range(len(self.known))])
        # Known words in order of rarity; ties by hash.
        self.rarity = np.empty(len(df), np.int64)
        self.rarity[np.lexsort((self.known, df))] = np.arange(len(df))
        self.phrase_words = [places_in(self.known, words(p)) for p in self.phrases]
        self.anchors = [int(self.rarity[p].argmin()) for p in self.phrase_words]
        self.postings = []  # (notice, word, place in the notice)
        for n, notice in enumerate(notices):
            text = places_in(self.known, words(notice.text))
            rare = sorted(set(text.tolist()), key=lambda w: self.rarity[w])[:RARE]
            self.postings += [(n, w, int(place)) for w in rare for place in np.flatnonzero(text == w)]

    def phrase_places(self, ids: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Per phrase, where it begins in ``ids``, texts one after the other; ``ends`` has the end of the text around each."""
        found = []
        for phrase, anchor in zip(self.phrase_words, self.anchors):
            begin = np.flatnonzero(ids == phrase[anchor]) - anchor
            begin = begin[begin >= 0]
            begin = begin[begin + len(phrase) <= ends[begin]]
            for i, word in enumerate(phrase):
                begin = begin[ids[begin + i] == word]
            found.append(begin)
        return found

    def notice_places(self, ids: np.ndarray, rows: np.ndarray, phrases: list[np.ndarray]) -> list[tuple[int, int, int, float]]:
        """(notice, row, place in ``ids``, share of its rare words in place) of every notice found."""
        votes = [np.zeros((0, 4), np.int64)]
        rare = np.zeros(len(self.known) + 1, bool)  # the last one stands for unknown words
        rare[[word for _, word, _ in self.postings]] = True
        places = np.flatnonzero(rare[ids])
        for p, (n, word, place) in enumerate(self.postings):
            at = places[ids[places] == word]
            votes.append(np.stack([np.full(len(at), n), rows[at], at - place, np.full(len(at), p)], axis=1))
        votes = np.concatenate(votes)
        votes = votes[np.lexsort((votes[:, 2], votes[:, 1], votes[:, 0]))]
        if not len(votes):
            return []
        step = np.diff(votes, axis=0)
        groups = np.split(votes, np.flatnonzero((step[:, 0] != 0) | (step[:, 1] != 0) | (step[:, 2] > SLACK)) + 1)
        size = np.bincount([n for n, _, _ in self.postings], minlength=len(self.notices))
        found = []
        for group in groups:
            n, row, begin, _ = group[0]
            share = len(np.unique(group[:, 3])) / size[n]
            if share < IN_PLACE:
                continue
            notice = self.notices[n]
            first, last = begin - SLACK, group[-1, 2] + len(notice.text.split()) + SLACK
            keys = [phrases[self.phrases.index(k)] for k in notice.keys]
            if all(((k >= first) & (k <= last) & (rows[np.minimum(k, len(rows) - 1)] == row)).any() for k in keys):
                found.append((int(n), int(row), int(group[:, 2].max()), share))
        return found


def word_frequency(docs: DataFrame, known: np.ndarray) -> dict[int, int]:
    """Number of documents that hold each known word; one count per word and task is summed up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(known), np.int64)
        for batch in batches:
            for part in byte_slices(batch.column("text"), 2 << 20):
                hashes, rows = hashed_terms(part)
                at = places_in(known, hashes)
                held += np.bincount(np.unique((rows * len(known) + at)[at >= 0]) % len(known), minlength=len(known))
        yield pa.record_batch([pa.array(range(len(known)), pa.int64()), pa.array(held)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}  # one row per word of the notices


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, number of words, and the licences found.

    ``found`` has each one's ``label``, its first word (``start``, from 0), whether one of
    the ``phrases`` names it, and the share of the notice's rare words in place (``score``;
    1 for phrases).
    """
    frequency = word_frequency(docs, NoticeIndex(phrases, notices).known)
    index = NoticeIndex(phrases, notices, frequency)
    rows_in = docs.select("doc_id", "text")
    found = T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("start", T.LongType()),
                                      T.StructField("phrase", T.BooleanType()), T.StructField("score", T.DoubleType())]))
    schema = T.StructType([rows_in.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("found", found)])
    names = ("label", "start", "phrase", "score")
    entry = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("phrase", pa.bool_()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(batch.column("text"), 2 << 20):
                hashes, rows = hashed_terms(part)
                n_words = np.bincount(rows, minlength=len(part))
                ends = np.cumsum(n_words)
                begins = ends - n_words
                ids = places_in(index.known, hashes)
                places = index.phrase_places(ids, ends[rows])
                licences = [[] for _ in range(len(part))]
                for phrase, at in zip(index.phrases, places):
                    if phrase in phrases:
                        for row, place in zip(rows[at].tolist(), at.tolist()):
                            licences[row].append((phrases[phrase], place - int(begins[row]), True, 1.0))
                for n, row, place, share in index.notice_places(ids, rows, places):
                    licences[row].append((index.notices[n].label, max(0, place - int(begins[row])), False, share))
                lists = [[dict(zip(names, x)) for x in sorted(v, key=lambda x: x[1])] for v in licences]
                yield pa.record_batch([batch.column("doc_id").slice(start, len(part)), pa.array(n_words, pa.int64()),
                                       pa.array(lists, entry)], schema.names)
                start += len(part)

    return rows_in.mapInArrow(scan, schema)
