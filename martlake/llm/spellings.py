"""Spelling variants: words one letter apart, each led to its most frequent form.

Two words one edit apart have almost the same letters.  Seen as a set of numbered letters
(the first e, the second e, ...), they differ in two members at most.  The possible members
are dealt out to ``PARTS`` parts, so two words agree completely in all but two of them.
Every word is listed under its letters in each choice of ``PARTS - 2`` parts; words that
are near meet under at least one of these signatures, and the words that meet are compared.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import stretches
from martlake.session import materialize

LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
DOMINANCE = 2  # how many times as frequent the form of a word is
PARTS = 6
ALTERED = 97  # one in so many words of a document loses a letter

# Runs of a-z and the letters from U+00C0 to U+00FF, which are C3 80 to C3 BF in UTF-8.
_RUN, _GAP = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+"), re.compile(rb"[^a-zA-Z\xc3\x80-\xbf]")
_HELD = 1_000_000  # words counted in a task before they are passed on
_CHOICES = list(combinations(range(PARTS), PARTS - 2))


def word_counts(documents: DataFrame) -> DataFrame:
    """Number of occurrences (``n``) of each word in ``documents`` (``doc_id``, ``text``).

    To have misspellings to find in any corpus, one in ``ALTERED`` of the different words of
    a document loses a letter, chosen by a checksum of the document's id and the word.
    """
    schema = pa.schema({"word": pa.string(), "n": pa.int64()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted():
            yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in counts], "n": list(counts.values())}, schema)
            counts.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                start = zlib.crc32(b"%s:" % str("" if doc_id.as_py() is None else doc_id).encode())
                for part in stretches(text.as_py() or b"", _GAP):
                    for run, n in Counter(_RUN.findall(part.lower())).items():  # of bytes, lower() changes A-Z only
                        check = zlib.crc32(run, start)
                        if check % ALTERED == 0:
                            letters = run.decode()
                            gone = check % len(letters)
                            run = (letters[:gone] + letters[gone + 1:]).encode()
                        if len(run) >= LEAST_LETTERS:
                            counts[run] += n
            if len(counts) > _HELD:
                yield from counted()
        yield from counted()

    words = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> list[int]:
    """Hashes of the word's letters in each choice of parts."""
    parts, seen = [[] for _ in range(PARTS)], Counter()
    for letter in sorted(word):
        seen[letter] += 1
        parts[(ord(letter) + seen[letter]) % PARTS].append(letter)
    texts = ["".join(part) for part in parts]
    return [xxhash.xxh64_intdigest("|".join(texts[k] for k in choice), seed=number) - (1 << 63)
            for number, choice in enumerate(_CHOICES)]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (``word``, ``n``) one inserted, deleted or replaced letter apart, in both orders.

    Candidates are compared inside the join, so only near pairs leave it.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                signed = [signatures(word) for word in part.column(0).to_pylist()]
                rows = pa.array([row for row in range(len(signed)) for _ in _CHOICES], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array([s for row in signed for s in row], pa.int64())],
                    names=["word", "n", "signature"])

    signed = materialize(words.select("word", "n").mapInArrow(sign, "word string, n long, signature long"), "signatures")
    other = signed.select(F.col("signature").alias("near_signature"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = signed.join(other, (F.col("signature") == F.col("near_signature")) & (F.col("word") < F.col("near"))
                        & (F.abs(F.char_length("word") - F.char_length("near")) <= 1)
                        & (F.levenshtein("word", "near", 1) == 1))
    once = pairs.select("word", "n", "near", "near_n").distinct()
    return once.unionAll(once.select("near", "near_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word (``root``) that ``forms`` (``word``, ``form``) leads to from each word.

    Every round joins the table with itself and so doubles the steps taken.  Forms are at
    least ``DOMINANCE`` times as frequent as their words, so a chain has a few dozen
    steps at most however large the corpus is, and a handful of rounds suffices.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of ``documents`` with the spelling that each probably stands for.

    A word has ``LEAST_LETTERS`` letters and ``LEAST_OCCURRENCES`` occurrences (``n``) or
    more.  ``form`` is its most frequent near word, if ``DOMINANCE`` times as frequent;
    of equally frequent ones, the first in code-point order.  ``root`` is where following the
    forms ends.  A null text has no words, a null ``doc_id`` counts as empty text, and
    texts, and words, may have any length.  Repeated rows count as often as they occur.
    """
    words = materialize(word_counts(documents).where(F.col("n") >= LEAST_OCCURRENCES), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    found = words.join(best, "word", "left").withColumn("_leads", -F.col("best.n") >= DOMINANCE * F.col("n"))
    found = materialize(found.select(
        "word", F.when(F.col("_leads"), F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("_leads"), -F.col("best.n")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
