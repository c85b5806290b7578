"""Licence scans: short notices found with a bounded number of edits.

A text is reduced to its words.  Each notice of ``n`` characters may appear with
up to ``k`` inserted, deleted or replaced characters.  Cut into ``k + 1`` parts,
at least one part must then stand in the text unchanged, so an automaton over all
parts locates every candidate, and fuzzy matching of the whole notice around it
decides and gives the span.  Words that tell licences apart must stand unchanged.  Exact phrases are
counted beside the notices.  Equal stretches of text are matched once, so the time a text takes
grows in proportion to its length.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import Memo, texts_of

# Phrases that name a licence wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Short notices as words, with the label each one stands for.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "apache license version 2 0 january 2004": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license": "gnu-gpl",
    "under the terms of the gnu general public license": "gnu-gpl",
    "under the terms of the gnu lesser general public license": "gnu-lgpl",
    "subject to the terms of the mozilla public license": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under a creative commons attribution": "creative-commons",
    "this work is licensed under a creative commons": "creative-commons",
    "licensed under cc by": "cc-by",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nc sa": "cc-by-nc-sa",
    "licensed under cc by nc nd": "cc-by-nc-nd",
    "licensed under cc by sa": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Short words and numbers that tell licences apart; an edit would make another licence of them.
EXACT = {"mit", "cc", "by", "nc", "nd", "sa", "2"}

# Digits, lower-case letters and every non-ASCII byte belong to words; A-Z is lower-cased.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def notice_pattern(notice: str, edits: int) -> regex.Pattern:
    """The notice with up to ``edits`` edits in each stretch between words of :data:`EXACT`."""
    parts = []
    for exact, words in groupby(notice.split(), EXACT.__contains__):
        part = regex.escape(" ".join(words), special_only=True)
        parts.append(rf"(?<= ){part}(?= )" if exact else f"(?:{part}){{e<={edits}}}")
    return regex.compile("(?b)" + " ".join(parts))


class NoticeScanner:
    """Finds phrases exactly and notices with one edit per ``chars_per_edit`` characters."""

    def __init__(self, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES, chars_per_edit: int = 11):
        self.phrases = phrases
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            edits = len(notice) // chars_per_edit
            self.notices.append((label, len(notice), edits, notice_pattern(notice, edits)))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((k, a))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()
        self.closest = Memo(self._closest, limit=50_000)  # notices are mostly copied word by word

    def _closest(self, key: tuple[int, str]) -> tuple[int, int, int] | None:
        """Edits and span of notice ``k`` in a stretch of text, whose first character is only context."""
        k, stretch = key
        _, _, edits, pattern = self.notices[k]
        m = pattern.search(stretch, 1)
        return (sum(m.fuzzy_counts), *m.span()) if m and sum(m.fuzzy_counts) <= edits else None

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, str, float, bool]]]:
        """Number of words, and spans ``(first word, end word, label, likeness, exact phrase)``."""
        words = text.encode(errors="replace").translate(_WORD_BYTES).split()
        line = " " + b" ".join(words).decode() + " "
        spans, spaces = [], None

        def word_at(place: int) -> int:
            """Number of the word after the space at ``place``."""
            nonlocal spaces
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == 32)
            return int(spaces.searchsorted(place))

        for phrase, label in self.phrases.items():
            at = line.find(f" {phrase} ")
            while at >= 0:
                first = word_at(at)
                spans.append((first, first + phrase.count(" ") + 1, label, 1.0, True))
                at = line.find(f" {phrase} ", at + 1)
        tried, found = set(), []
        for end, (length, uses) in self.seeds.iter(line):
            for k, offset in uses:
                label, size, edits, pattern = self.notices[k]
                start = end + 1 - length - offset
                if (k, start) in tried:
                    continue
                tried.add((k, start))
                begin = max(0, start - edits)
                before = line[begin - 1] if begin else "\n"
                match = self.closest[k, before + line[begin:start + size + edits + 1]]
                if match:
                    changed, a, b = match
                    found.append((1 - changed / size, begin + a - 1, begin + b - 1, label))
        taken: list[tuple[int, int]] = []  # in text order
        for likeness, a, b, label in sorted(set(found), key=lambda x: (-x[0], x[1] - x[2], x)):
            at = bisect(taken, (a, b))
            if (at == 0 or taken[at - 1][1] <= a) and (at == len(taken) or b <= taken[at][0]):  # the closest notice holds the place
                taken.insert(at, (a, b))
                first = word_at(a + 1) - 1  # the line begins with a space
                spans.append((first, first + len(line[a:b].split()), label, likeness, False))
        return len(words), sorted(spans)


SCAN = "struct<n_words: bigint, spans: array<struct<first: bigint, end: bigint, label: string, likeness: double, exact: boolean>>>"


def licence_spans(text: Column, **settings) -> Column:
    """Number of words and licence spans (in words) of each text; none for null and empty texts.

    ``exact`` marks phrases, the others are notices; ``settings`` are those of
    :class:`NoticeScanner`.
    """

    @F.arrow_udf(SCAN)
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = NoticeScanner(**settings).scan
        names = ("first", "end", "label", "likeness", "exact")
        types = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.bool_())
        kind = pa.list_(pa.struct(list(zip(names, types))))
        for column in columns:
            found = [scan(text) for text in chain.from_iterable(texts_of(column))]
            spans = pa.array([[dict(zip(names, s)) for s in spans] for _, spans in found], kind)
            yield pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), spans], ["n_words", "spans"])

    return run(text)


def licence_report(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document: places, labels and the best likeness."""
    base = F.filter("s.spans", lambda s: s["exact"])
    starts = F.transform(base, lambda s: s["first"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    likeness = F.array_max(F.transform("s.spans", lambda s: s["likeness"]))
    return documents.select("doc_id", licence_spans(F.col("text")).alias("s")).select(
        "doc_id", F.col("s.n_words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("s.spans")).alias("labels"),
        F.coalesce(likeness, F.lit(0.0)).alias("score"), F.col("s.spans").alias("spans"),
    )
