"""Near-duplicate documents: a Jaccard join of word n-gram sets with signature trees.

Documents that may be alike are brought together in families first (equal sets, then
shared min-hash bands).  Within a family every document's n-grams are marked in a
bitmap.  A tree holds the documents; each node has the OR of the bitmaps below it and
the range of their set sizes.  Two trees are walked together, and a pair of nodes is
left out when even the largest overlap that their bitmaps and sizes allow is too small.
What remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import texts_of
from martlake.operators.identity import connected_components
from martlake.session import materialize

ROWS = 4  # min-hashes in a band
MISSED = 1e-9  # chance that two sets with just the similarity asked for share no band
LEAF = 16  # documents in a leaf and children of a node

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def band_factors(percent: int) -> np.ndarray:
    """Odd factors of the hash functions, one row per band, as many bands as ``MISSED`` asks for."""
    bands = ceil(log(MISSED) / log1p(-((percent / 100) ** ROWS))) if percent < 100 else 1
    return np.random.default_rng(11).integers(0, 1 << 63, (bands, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``n`` words; a shorter text is one run, an empty one has none."""
    words = text.encode(errors="replace").translate(_LOWER).split()
    h = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    if not len(h):
        return h
    size = min(n, len(h))
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - size + 1 + k])
    return np.unique(runs)


def band_keys(ngrams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A key for each band of the set's min-hashes."""
    least = np.full(factors.size, np.uint64(2**64 - 1))
    for at in range(0, len(ngrams), 2048):
        np.minimum(least, np.multiply.outer(factors.ravel(), ngrams[at:at + 2048]).min(axis=1), out=least)
    keys = np.arange(len(factors), dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


class SignatureTree:
    """Linked documents among ``sets``, by their positions.

    ``labels`` are components known before; only documents of different ones are
    compared.  Afterwards documents are linked directly or over others exactly if
    their labels are equal.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, labels: np.ndarray):
        self.percent = percent
        # Similar sets mostly have the same smallest hash; neighbours fill a node.
        self.order = np.lexsort(([len(s) for s in sets], [s[0] for s in sets]))
        self.sets = [sets[k] for k in self.order]
        self.labels = np.unique(labels, return_inverse=True)[1][self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        width = 1 << max(8, int(4 * self.sizes.max() - 1).bit_length())
        bits = np.zeros((len(sets), width // 8), np.uint8)
        for row, s in zip(bits, self.sets):
            place = s % np.uint64(width)
            np.bitwise_or.at(row, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        # Level by level from the documents up: bitmaps, smallest and largest size, most n-grams that share a bit.
        bits = bits.view(np.uint64)
        hidden = self.sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, self.sizes, self.sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            cut = np.arange(0, len(bits), LEAF)
            self.levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(hidden, cut)))

    def link(self) -> np.ndarray:
        """Walk the tree against itself and return each document's label."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                self._compare(a, b)
                continue
            width = LEAF**level
            own = self.labels[a * width:(a + 1) * width], self.labels[b * width:(b + 1) * width]
            if (own[0] == own[0][0]).all() and (own[1] == own[0][0]).all():
                continue
            left, right = (np.arange(k * LEAF, min((k + 1) * LEAF, len(self.levels[level - 1][0]))) for k in (a, b))
            rows, columns = np.nonzero(self._may_link(level - 1, left, right))
            pairs = [(level - 1, i, j) for i, j in zip(left[rows].tolist(), right[columns].tolist()) if i < j or i == j and level > 1]
            stack += reversed(pairs)
        labels = np.empty_like(self.labels)
        labels[self.order] = self.labels
        return labels

    def _may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below two nodes can overlap enough, for all pairs of nodes.

        Linked sets share at least ``percent`` of the larger one.  They share no more
        n-grams than their nodes share bits, plus those hidden behind another's bit.
        """
        bits, low, high, hidden = self.levels[level]
        needed = self.percent * np.maximum.outer(low[a], low[b])
        common = np.stack([np.bitwise_count(bits[k] & bits[b]).sum(axis=1, dtype=np.int64) for k in a])
        largest = np.minimum(common + np.minimum.outer(hidden[a], hidden[b]), np.minimum.outer(high[a], high[b]))
        return 100 * largest >= needed

    def _compare(self, a: int, b: int) -> None:
        if self.labels[a] != self.labels[b]:
            both = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
            if 100 * both >= self.percent * (self.sizes[a] + self.sizes[b] - both):
                self.labels[self.labels == self.labels[b]] = self.labels[a]


def _linked_within(rows: DataFrame, keys: list[str], n: int, percent: int) -> DataFrame:
    """``member`` and ``key``: documents of one group of ``keys`` with the same key are linked."""

    def join(group: tuple, table: pd.DataFrame) -> pd.DataFrame:
        table = table.drop_duplicates("member")
        sets = [ngram_set(text, n) for text in table["text"]]
        labels = SignatureTree(sets, percent, table["known"].to_numpy()).link()
        return pd.DataFrame({"member": table["member"], "key": [f"{group[0]}:{x}" for x in labels]})

    # One column for all keys: rows that a join has dealt out by family are dealt out anew by block.
    return rows.withColumn("group", F.concat_ws(":", *keys)).groupBy("group").applyInPandas(join, "member bigint, key string")


def similar_documents(documents: DataFrame, n: int = 3, percent: int = 90, block: int = 1500) -> DataFrame:
    """Size of each document's n-gram set and the component it belongs to.

    ``documents`` has ``doc_id`` (unique) and ``text``.  Two documents are linked when
    their sets of ``n``-word runs have at least ``percent`` of their union in
    common; ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and
    wordless texts are linked with nothing.

    A family of more than ``block`` documents is shared out: every block is joined with
    itself and with a few documents common to all blocks, which mostly makes one
    component of it.  Only the documents outside of the largest component then meet
    all the others.
    """

    factors = band_factors(percent)

    @F.arrow_udf("struct<n_shingles: bigint, equal: binary, bands: array<bigint>>")
    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes, equal, bands = [], [], []
            for texts in texts_of(column):
                for text in texts:
                    ngrams = ngram_set(text, n)
                    sizes.append(len(ngrams))
                    equal.append(blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None)
                    bands.append(band_keys(ngrams, factors) if len(ngrams) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(equal, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["n_shingles", "equal", "bands"])

    described = materialize(documents.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*"), "ngram_sets")
    # One document stands for all with an equal set.
    firsts = materialize(described.where("equal IS NOT NULL").groupBy("equal").agg(
        F.min("doc_id").alias("member"), F.first("bands").alias("bands")), "distinct_sets")
    banded = firsts.select("member", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("member").alias("one"), F.max("member").alias("other")).where("one < other").select("key")
    families = materialize(connected_components(banded.join(shared, "key")), "families")

    sizes = families.groupBy("label").agg((F.floor((F.count("*") - 1) / block) + 1).cast("int").alias("blocks"))
    members = families.join(sizes, "label").withColumnRenamed("label", "family")
    # The number of members has no bound, so they are never broadcast, whatever a small input would allow.
    texts = materialize(members.hint("merge").join(documents.select(F.col("doc_id").alias("member"), "text"), "member"), "family_texts")
    texts = texts.withColumn("known", F.col("member"))
    part = lambda column, blocks: F.pmod(F.xxhash64("member", F.lit(column)), blocks).cast("int")
    every = lambda blocks: F.sequence(F.lit(0), blocks - 1)
    common = F.pmod(F.xxhash64("member"), F.col("blocks") * block) < 16  # some 16 documents of a shared-out family
    spread = texts.withColumn("b", F.explode(F.when((F.col("blocks") > 1) & common, every(F.col("blocks"))).otherwise(
        F.array(part("b", F.col("blocks"))))))
    found = materialize(_linked_within(spread, ["family", "b"], n, percent), "links")

    whole = found.join(members.where("blocks = 1").select("member"), "member", "left_semi")
    labels = whole.join(whole.groupBy("key").agg(F.min("member").alias("label")), "key").select("member", "label")
    large = texts.where("blocks > 1")
    if not large.isEmpty():
        links = found.join(large.select("member"), "member", "left_semi")
        known = connected_components(links)
        largest = known.join(members, "member").groupBy("family", "label").agg(F.count("*").alias("n")).groupBy("family").agg(
            F.max_by("label", "n").alias("main"))
        placed = materialize(large.drop("known").join(known.withColumnRenamed("label", "known"), "member").join(largest, "family"), "large_families")
        others = placed.where("known != main")
        chunks = others.groupBy("family").agg((F.floor((F.count("*") - 1) / block) + 1).cast("int").alias("chunks"))
        pairs = placed.join(chunks, "family").withColumn("b", part("b", F.col("blocks"))).withColumn("c", F.explode(every(F.col("chunks")))).unionByName(
            others.join(chunks, "family").withColumn("c", part("c", F.col("chunks"))).withColumn("b", F.explode(every(F.col("blocks")))))
        more = _linked_within(pairs, ["family", "b", "c"], n, percent)
        labels = labels.unionByName(connected_components(links.unionByName(
            more.withColumn("key", F.concat(F.lit("other:"), "key")))))

    of_set = firsts.select("equal", "member").join(labels, "member", "left").select("equal", F.coalesce("label", "member").alias("component_id"))
    return described.join(of_set, "equal", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
