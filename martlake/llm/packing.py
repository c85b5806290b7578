"""Packing documents into training sequences next to documents with similar words.

How telling a token is follows from its frequency in all documents.  Documents are
sorted by their most telling tokens and cut into shards, so related ones meet.  Each
shard gets an inverted index over its documents' token ids with BM25 weights.  A
document opens a sequence, asks the
index for the unused documents closest to its most telling tokens, and these fill
the rest of the window; the last one is cut where the window ends and its
remainder stays available.  The end of a shard is cut into powers of two, so no
sequence needs padding.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import texts_of
from martlake.session import materialize

WINDOW = 2048
SPECIAL = {"<|endoftext|>": 50256}
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Byte-level BPE ids of whole texts.

    ``ranks`` is the content of a rank file.  The special token's string becomes
    its id, as a plain ``tokenizers`` encode call has it.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit numbers."""
        return self.library.encode_to_numpy(text, allowed_special="all")


@dataclass
class Frequencies:
    """Number of documents and of their ids, and how many documents hold each token."""

    documents: int
    ids: int
    holders: np.ndarray

    def weights(self, token: np.ndarray, count: np.ndarray, length: np.ndarray | int, k1: float = 1.2, b: float = 0.75) -> np.ndarray:
        """BM25 weights of tokens that stand ``count`` times in documents of ``length`` ids."""
        spread = self.holders[token]
        idf = np.log1p((self.documents - spread + 0.5) / (spread + 0.5))
        norm = k1 * (1 - b + b * length * self.documents / self.ids)
        return (idf * count * (k1 + 1) / (count + norm)).astype(np.float32)


def frequencies_of(ids: list[np.ndarray]) -> Frequencies:
    held = np.concatenate([np.unique(x) for x in ids]) if ids else np.empty(0, int)
    return Frequencies(len(ids), sum(map(len, ids)), np.bincount(held))


def count_frequencies(encoded: DataFrame, stored: str) -> Frequencies:
    """Frequencies over all rows of ``encoded``, whose ids are ``stored`` as that type; one row per token of the vocabulary reaches Spark's driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, holders = 0, 0, np.zeros(0, int)
        for batch in batches:
            part = frequencies_of([np.frombuffer(x, stored) for x in batch.column(0).to_pylist()])
            documents, total = documents + part.documents, total + part.ids
            short, long = sorted((holders, part.holders), key=len)
            holders = long.copy()
            holders[:len(short)] += short
        token = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(token, [-1, -2])), pa.array(np.append(holders[token], [documents, total]))], ["token", "n"])

    counts = encoded.select("ids").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    counts = {r["token"]: r["n"] for r in counts.collect()}
    documents, total = counts.pop(-1, 0), counts.pop(-2, 0)
    holders = np.zeros(max(counts, default=-1) + 1, int)
    holders[list(counts)] = list(counts.values())
    return Frequencies(documents, total, holders)


def topic(ids: np.ndarray, known: Frequencies, terms: int = 4) -> bytes:
    """Sort key that puts documents with the same telling tokens side by side.

    Of the ``terms`` tokens of largest weight, the one that most documents hold comes
    first; the next ones divide the documents that share it.
    """
    token, count = np.unique(ids, return_counts=True)
    telling = token[np.argsort(-known.weights(token, count, len(ids)), kind="stable")[:terms]]
    return telling[np.lexsort((telling, -known.holders[telling]))].astype(">u4").tobytes()


def topics(ids: Column, known: Frequencies, stored: str) -> Column:
    @F.arrow_udf("binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([topic(np.frombuffer(x, stored), known) for x in column.to_pylist()], pa.binary())

    return run(ids)


def bm25_postings(ids: list[np.ndarray], known: Frequencies) -> tuple[np.ndarray, ...]:
    """Inverted index of a shard: tokens, where each one's postings begin, documents, weights."""
    lengths = np.array([len(x) for x in ids])
    pairs = (np.repeat(np.arange(len(ids), dtype=np.int64), lengths) << 32) | np.concatenate(ids)
    pairs, count = np.unique(pairs, return_counts=True)
    document, token = pairs >> 32, pairs & 0xFFFFFFFF
    order = np.argsort(token, kind="stable")
    document, token, count = document[order], token[order], count[order]
    tokens, first = np.unique(token, return_index=True)
    return tokens, np.append(first, len(token)), document, known.weights(token, count, lengths[document])


def pack_shard(ids: list[np.ndarray], window: int = WINDOW, terms: int = 12,
               known: Frequencies | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of a shard as lists of pieces ``(document, start, length)``.

    Every id lies in one piece.  All sequences are ``window`` long but the last
    ones, whose lengths are different powers of two.  Documents are compared as a
    whole, also where only their end is left to place.  ``known`` are the frequencies
    in all documents, by default in these.
    """
    left = np.array([len(x) for x in ids])  # ids not yet placed; they are the end of each document
    for k, x in enumerate(ids):
        for start in range(0, len(x) - window + 1, window):
            yield [(k, start, window)]
        left[k] %= window
    whole = [len(x) for x in ids]
    open_ = np.flatnonzero(left)
    if not len(open_):
        return
    tokens, first, document, weight = bm25_postings([ids[k] for k in open_], known or frequencies_of(ids))
    # Each document's query: its tokens of largest weight.
    by_document = np.lexsort((-weight, document))
    token_of = np.repeat(np.arange(len(tokens)), np.diff(first))
    begins = np.searchsorted(document[by_document], np.arange(len(open_) + 1))
    unused = np.ones(len(open_), bool)
    rest = left[open_]
    sequence: list[tuple[int, int, int]] = []
    for seed in range(len(open_)):
        while unused[seed]:
            sequence, space, at = [], window, seed
            ranked = iter(())
            while space:
                take = min(space, int(rest[at]))
                k = open_[at]
                sequence.append((int(k), int(whole[k] - rest[at]), take))
                rest[at] -= take
                unused[at] = rest[at] > 0
                space -= take
                if space and len(sequence) == 1:
                    query = token_of[by_document[begins[seed]:begins[seed + 1]][:terms]]
                    hits = np.concatenate([np.arange(first[t], first[t + 1]) for t in query])
                    score = np.bincount(document[hits], weight[hits], len(open_))
                    others = np.flatnonzero(unused)
                    ranked = iter(others[np.argsort(-score[others], kind="stable")])
                at = next(ranked, None) if space else None
                if at is None:
                    break
            if space:  # nothing is left to fill the last window
                yield from _powers_of_two(sequence)
                return
            yield sequence


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut the pieces' total length into different powers of two, largest first."""
    total = sum(length for *_, length in pieces)
    pieces = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        space = total & (1 << bit)
        sequence = []
        while space:
            k, start, length = pieces.pop()
            take = min(space, length)
            sequence.append((k, start, take))
            space -= take
            if take < length:
                pieces.append((k, start + take, length - take))
        if sequence:
            yield sequence


def pack_documents(documents: DataFrame, ranks: bytes, end_id: int = 1, shard_tokens: int = 2_000_000,
                   with_ids: bool = False) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into sequences of at most ``WINDOW`` ids.

    Each text's ids are followed by ``end_id``; a null text has only that one.
    One row per piece: where it lies in its document (``start``, ``length``,
    ``doc_tokens``) and in its sequence (``sequence_id``, ``offset``), and a
    checksum of its ids; ``with_ids`` adds the ids.  ``ranks`` is the content of the
    tokenizer's rank file.  The documents are sorted by :func:`topic` over all tasks;
    a shard has about ``shard_tokens`` ids at most, which bounds a task's memory.  A
    topic of more documents than that goes on in the next shard.
    """
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
             "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
    schema = ", ".join(f"`{name}` bigint" for name in kinds) + (", ids array<int>" if with_ids else "")
    kinds |= {"ids": pa.list_(pa.int32())} if with_ids else {}

    def shard_rows(names: list, ids: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        rows: list[tuple] = []
        for pieces in pack_shard(ids, known=known):
            offset = 0
            for k, start, length in pieces:
                own = ids[k][start:start + length]
                rows.append((names[k], start, length, crc32(own.tobytes()), len(ids[k]), sequence, offset) + ((own,) if with_ids else ()))
                offset += length
            sequence += 1
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())]
        return pa.RecordBatch.from_arrays(columns, list(kinds)), sequence

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteEncoder(ranks).encode
        for batch in batches:
            at = 0
            for texts in texts_of(batch.column(1)):
                ids = [np.append(encode(text), end_id).astype(stored).tobytes() for text in texts]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary())], ["doc_id", "ids"])
                at += len(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        names, ids, held = [], [], 0
        for batch in batches:
            for name, own in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                ids.append(np.frombuffer(own.as_py(), stored).astype("<u4"))
                held += len(ids[-1])
                if held >= shard_tokens:
                    out, sequence = shard_rows(names, ids, sequence)
                    yield out
                    names, ids, held = [], [], 0
        if ids:
            yield shard_rows(names, ids, sequence)[0]

    largest = max(end_id, *SPECIAL.values(), *(int(line.split()[1]) for line in ranks.splitlines()))
    stored = "<u2" if largest < 1 << 16 else "<u4"  # half the disk for most vocabularies
    encoded = documents.select("doc_id", "text").mapInArrow(encode_all, "doc_id bigint, ids binary")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), "token_ids")
    known = count_frequencies(encoded, stored)
    # Ranges differ in size; with room to spare, most of them are one shard.
    ranges = max(1, ceil(known.ids / (0.75 * shard_tokens)))
    by_topic = encoded.withColumn("topic", topics(F.col("ids"), known, stored)).repartitionByRange(ranges, "topic", "row")
    return by_topic.sortWithinPartitions("topic", "row").select("doc_id", "ids").mapInArrow(run, schema)
