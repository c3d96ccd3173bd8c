"""License wording in documents, matched by templates with optional and replaceable regions.

Templates are compiled into one automaton over words.  Optional regions are
ways around their words, replaceable ones take any words up to a number, and
all other words must be there as they are.  A text's words are led through the
automaton from every place where a template can begin; signs, line breaks and
the case of A to Z don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import read_table
from realign.llm.license_templates import LICENSES, PHRASES

# Most words that a replaceable region takes.
REGION = 30
# Bytes of text that are cut into words at once, and steps that an automaton remembers.
BLOCK, STEPS = 1 << 20, 200_000
# Words in UTF-8 after lower-casing: digits, letters and whatever isn't ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PART = re.compile(r"<<(optional|end|any)>>")


class Match(NamedTuple):
    """Where a template matches, in words from 0; the end is exclusive."""

    template: str
    start: int
    end: int


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return WORD.findall(text.lower())


class Automaton:
    """Word automaton of several templates.

    A state is a set of places in the templates; those that follow it by a
    word are worked out when first needed.
    """

    def __init__(self, templates: Mapping[str, str]) -> None:
        self.arcs: list[list[tuple[bytes | None, int]]] = []  # by word, or by any word
        self.free: list[list[int]] = []  # without a word
        self.ends: dict[int, str] = {}
        self.longest = 1
        starts = [self._compile(name, text) for name, text in templates.items()]
        self.words = {w for arcs in self.arcs for w, _ in arcs if w}
        self.start = self._reach(starts)
        self.firsts = {w for i in self.start for w, _ in self.arcs[i]}
        if None in self.firsts or any(i in self.ends for i in self.start):
            raise ValueError("a template must begin with fixed wording")
        self.known: dict[tuple[frozenset[int], bytes | None], tuple[frozenset[int], list[str]]] = {}

    def _place(self) -> int:
        self.arcs.append([])
        self.free.append([])
        return len(self.arcs) - 1

    def _compile(self, name: str, text: str) -> int:
        start = at = self._place()
        open_regions: list[int] = []
        length = 0
        for n, part in enumerate(PART.split(text)):
            if n % 2 == 0:
                for word in words_of(part.encode()):
                    self.arcs[at].append((word, self._place()))
                    at, length = len(self.arcs) - 1, length + 1
            elif part == "optional":
                open_regions.append(at)
            elif part == "end":
                if not open_regions:
                    raise ValueError(f"{name}: a region ends that has not begun")
                self.free[open_regions.pop()].append(at)
            else:
                places = [at, *(self._place() for _ in range(REGION))]
                for a, b in zip(places, places[1:]):
                    self.arcs[a].append((None, b))
                at = self._place()
                for a in places:
                    self.free[a].append(at)
                length += REGION
        if open_regions:
            raise ValueError(f"{name}: a region does not end")
        self.ends[at], self.longest = name, max(self.longest, length)
        return start

    def _reach(self, places: list[int]) -> frozenset[int]:
        found, ahead = set(places), list(places)
        while ahead:
            new = [i for i in self.free[ahead.pop()] if i not in found]
            found.update(new)
            ahead += new
        return frozenset(found)

    def step(self, state: frozenset[int], word: bytes) -> tuple[frozenset[int], list[str]]:
        """The state after one more word, and the templates that are complete there."""
        key = state, word if word in self.words else None
        if key not in self.known:
            if len(self.known) >= STEPS:
                self.known.clear()
            after = self._reach([b for a in state for w, b in self.arcs[a] if w is None or w == key[1]])
            self.known[key] = after, [self.ends[i] for i in after if i in self.ends]
        return self.known[key]

    def _from(self, words: list[bytes], at: int, base: int) -> Iterator[Match]:
        """The longest match of each template that begins at a word."""
        state, ends, end = self.start, {}, at
        while state and end < len(words):
            state, complete = self.step(state, words[end])
            end += 1
            for name in complete:
                ends[name] = end
        return (Match(name, base + at, base + e) for name, e in ends.items())

    def matches(self, text: bytes) -> tuple[int, list[Match]]:
        """The number of words of a text in UTF-8, and every match by place and template.

        The text is cut into words block by block; words near a block's end
        are looked at again with the next one.
        """
        found: list[Match] = []
        words: list[bytes] = []
        base = at = 0
        while at < len(text) or at == 0:
            end = at + BLOCK
            if end < len(text):  # not within a word
                rest = re.compile(rb"[^0-9A-Za-z\x80-\xff]").search(text, end)
                end = rest.start() if rest else len(text)
            words += words_of(text[at:end])
            at = max(end, 1)
            done = len(words) if at >= len(text) else max(0, len(words) - self.longest)
            for i in [i for i, w in enumerate(words[:done]) if w in self.firsts]:
                found += self._from(words, i, base)
            base += done
            del words[:done]
        return base, sorted(found, key=lambda m: (m.start, m.template))


def scan(docs: DataFrame, templates: Mapping[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_covered, matches)`` of every row.

    ``templates`` maps names to template markup (see
    :mod:`realign.llm.license_templates`).  ``matches`` lists for each place
    and template the longest match as ``(template, start, end)`` in words, and
    ``n_covered`` counts the words that lie in any match.  A null or empty text
    has no words.  Repeated rows give one result each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(templates)
        for b in batches:
            counts, covered, places = [], [], []
            for text in b.column(1):
                n, found = automaton.matches(text.as_py() or b"")
                inside = last = 0
                for m in found:
                    inside += max(0, m.end - max(last, m.start))
                    last = max(last, m.end)
                counts.append(n)
                covered.append(inside)
                places.append([m._asdict() for m in found])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(counts, pa.int64()), pa.array(covered, pa.int64()), pa.array(places, pa.list_(kind))],
                ["doc_id", "n_words", "n_covered", "matches"])

    kind = pa.struct([("template", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_covered long, matches array<struct<template:string,start:long,end:long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each text of ``documents`` names or holds.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about
    the short phrases alone, ``labels`` about all templates, and ``score`` is
    the share of the text's words that are license wording.
    """
    every = PHRASES | LICENSES
    label = F.create_map(*(F.lit(v) for name, (own, _) in every.items() for v in (name, own)))
    found = scan(read_table(spark, folder, "documents"), {name: text for name, (_, text) in every.items()})
    phrases = F.filter("matches", lambda m: m["template"].isin(*PHRASES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: label[m["template"]]))), ",")

    starts = F.transform("base", lambda m: m["start"])
    return found.withColumn("base", phrases).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("base")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"), "matches")
