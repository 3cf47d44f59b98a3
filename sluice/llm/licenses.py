"""Licence notices in texts, also with small edits.

A notice of which at most k characters were changed, lost or added still holds one of k + 1 parts exactly. An
Aho-Corasick automaton finds those parts, and the regex library's bounded-error matching checks the text around each.
Texts and notices are compared as words of letters and digits in lower case, joined by one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import map_batches, raw_texts, slices

#: Phrases that count wherever their words stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of public licence notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under a creative commons attribution": "cc",
    "licensed under cc by": "cc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}
#: One character in so many may differ.
CHARACTERS_PER_ERROR = 10
#: ASCII without letters and digits becomes a space; other bytes stay.
TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


class NoticeSearch:
    def __init__(self, notices: dict[str, str]):
        self._patterns = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // CHARACTERS_PER_ERROR
            self._patterns.append((regex.compile(rf"(?e)\b(?:{regex.escape(notice)}){{e<={errors}}}\b"), label,
                                   len(notice), errors))
            cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((i, a))
        self._seeds = ahocorasick.Automaton()
        for seed, of in seeds.items():
            self._seeds.add_word(seed, (len(seed), of))
        self._seeds.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start and end (characters), label and likeness of each notice in a text of joined words."""
        near: dict[int, list[list[int]]] = {}
        for end, (length, of) in self._seeds.iter(text):
            for i, offset in of:
                size, errors = self._patterns[i][2:]
                start = end + 1 - length - offset
                low, high = max(0, start - errors), start + size + errors
                regions = near.setdefault(i, [])
                if regions and low <= regions[-1][1]:
                    regions[-1][0] = min(low, regions[-1][0])
                    regions[-1][1] = max(high, regions[-1][1])
                else:
                    regions.append([low, high])
        found = []
        for i, regions in near.items():
            pattern, label, size, errors = self._patterns[i]
            for low, high in regions:
                if high - low < size - errors:
                    continue
                for match in pattern.finditer(text, low, high):
                    found.append((*match.span(), label, 1 - sum(match.fuzzy_counts) / size))
        return sorted(found)


@lru_cache(1)
def _search() -> NoticeSearch:
    return NoticeSearch(NOTICES)


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words at which ``phrase`` starts; ``joined`` has a space before, between and after its words."""
    places, wanted = [], b" %b " % phrase
    at = joined.find(wanted)
    word = joined.count(b" ", 0, at) if at >= 0 else 0
    while at >= 0:
        places.append(word)
        after = joined.find(wanted, at + 1)
        word += joined.count(b" ", at, after) if after >= 0 else 0
        at = after
    return places


FOUND = pa.struct({"start_word": pa.int64(), "end_word": pa.int64(), "label": pa.string(), "score": pa.float64(),
                   "phrase": pa.bool_()})


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found``, the places of each row's text, in order.

    A place has its first word and the word after its last, its label, a score (1: no edits) and whether it is one of
    ``PHRASES`` (else one of ``NOTICES``). Null texts count as empty.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search()
        for batch in slices(batches, "text"):
            counts, places = [], []
            for text in raw_texts(batch):
                words = text.lower().translate(TO_WORDS).split(b" ")
                words = [w for w in words if w]
                joined = b" %b " % b" ".join(words)
                found = [(at, at + phrase.count(" ") + 1, label, 1.0, True) for phrase, label in PHRASES.items()
                         for at in phrase_places(joined, phrase.encode())]
                plain = joined.decode(errors="replace")
                for start, end, label, score in search.find(plain):
                    first = plain.count(" ", 0, start + (plain[start] == " ")) - 1
                    found.append((first, first + len(plain[start:end].split(" ")), label, score, False))
                counts.append(len(words))
                places.append([dict(zip(FOUND.names, place, strict=True)) for place in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()),
                                              pa.array(places, pa.list_(FOUND))], names=["doc_id", "n_words", "found"])

    rows = docs.select("doc_id", "text")
    place = "struct<start_word: long, end_word: long, label: string, score: double, phrase: boolean>"
    return map_batches(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, found array<{place}>")


def summary(docs: DataFrame) -> DataFrame:
    """A row for each document: the phrases' number, first and last start, the labels, and the best score (0: nothing)."""
    labels = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    rows = scan(docs).withColumn("phrases", F.filter("found", lambda p: p["phrase"]))
    starts = F.transform("phrases", lambda p: p["start_word"])
    return rows.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                       F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                       labels(F.col("phrases")).alias("base_labels"), labels(F.col("found")).alias("labels"),
                       F.coalesce(F.array_max(F.transform("found", lambda p: p["score"])), F.lit(0.0)).alias("score"))
