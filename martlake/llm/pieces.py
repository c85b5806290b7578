"""SentencePiece encoding and decoding with merge-type (BPE) models.

The library merges symbol pairs from a priority queue.  Here a text is encoded
by one pass over its prefixes instead: in a merge-type encoding every prefix
has exactly one last token, and a token may follow another exactly when the
two stay apart when encoded together.  An automaton over all pieces lists the
tokens that end at each position; the one compatible with the last token of
the prefix before it is stored, and the ids are read from the table backwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martlake.llm.common import Memo, texts_of

SPACE = "▁"  # the library's mark for a space
MOST_PAIRS = 1_000_000  # compatibility tests remembered at a time


class PieceEncoder:
    """Encodes and decodes texts with a merge-type model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        lib = self.library
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.by_byte = lib.is_byte(self.bytes[0])
        self.automaton = ahocorasick.Automaton()
        self.follows = {piece: Memo(partial(self._stay_apart, piece)) for piece in self.ids}
        self.pairs = 0  # held in all of ``follows``
        for piece, follows in self.follows.items():
            self.automaton.add_word(piece, (len(piece), piece, follows))
        self.automaton.make_automaton()
        self.edges = Memo(self._edges)
        self.segments = Memo(self._encode_segment)
        self.words = Memo(self._encode_word, limit=400_000)
        surface = [lib.id_to_piece(i).replace(SPACE, " ").encode() for i in range(lib.get_piece_size())]
        for i in range(len(surface)):
            if lib.is_control(i):
                surface[i] = b""
            elif lib.is_unknown(i):
                surface[i] = lib.decode([i]).encode()
        if self.by_byte:
            for b, i in enumerate(self.bytes):
                surface[i] = bytes([b])
        self.surface = surface
        # A text may be cut where no piece can reach across: before a run of
        # spaces (no piece has a space after another character) and around line ends.
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        line = any("\n" in piece for piece in self.ids)
        self.cut = re.compile(r"(?s).+" if inner or line else rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall

    def _merged(self, text: str, log: list | None = None) -> list[str]:
        """Merge the best-scored neighbouring pair, leftmost first, until none forms a piece."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            if log is not None:
                log.append((best, parts[0] if at == 0 else None, parts[-1] if at == len(parts) - 2 else None))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: str) -> tuple[list, list] | None:
        """What stands at the token's first and last place while it is merged, each
        with the score of the merge that takes it in; None if the token never forms."""
        log: list = []
        if self._merged(token, log) != [token]:
            return None
        whole = [(token, -np.inf)]
        return [(x, s) for s, x, _ in log if x] + whole, [(x, s) for s, _, x in log if x] + whole

    def _stay_apart(self, after: str, before: str) -> bool:
        """No merge across the border of the two tokens comes before those inside them."""
        if self.pairs >= MOST_PAIRS:
            for follows in self.follows.values():
                follows.clear()
            self.pairs = 0
        self.pairs += 1
        before, after = self.edges[before], self.edges[after]
        if not before or not after:
            return False
        score = self.scores.get
        for x, taken in before[1]:
            for y, taken_too in after[0]:
                across = score(x + y)
                if across is not None and across > taken and across >= taken_too:
                    return False
        return True

    def _encode_segment(self, text: str) -> tuple[int, ...]:
        if not text.strip(SPACE):  # spaces merge by place alone
            return self._ids(self._merged(text)) if len(text) < 64 else tuple(self.library.encode(text[1:]))
        last: list[str | None] = [None] * (len(text) + 1)  # last token of the prefix of each length
        for end, (length, piece, follows) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                start = end - length
                if start:
                    before = last[start]
                    if before is None:  # a character without a piece of its own
                        before = last[start] = text[start - 1]
                    if follows[before]:
                        last[end] = piece
                elif self.edges[piece]:
                    last[end] = piece
        tokens, end = [], len(text)
        while end:
            tokens.append(last[end] or text[end - 1])
            end -= len(tokens[-1])
        return self._ids(tokens[::-1])

    def _ids(self, tokens: list[str]) -> tuple[int, ...]:
        ids: list[int] = []
        for token in tokens:
            if token in self.ids:
                ids.append(self.ids[token])
            elif self.by_byte:
                ids += [self.bytes[b] for b in token.encode()]
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        return tuple(ids)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        parts = self.cut(SPACE + word)
        return self._encode_segment(parts[0]) if len(parts) == 1 else tuple(chain.from_iterable(map(self.segments.__getitem__, parts)))

    def encode(self, text: str) -> array:
        marked = self.library.normalize(text)
        words = marked.split(SPACE)
        if words[0] or "" in words[1:]:  # runs of spaces belong together
            table, words = self.segments, self.cut(marked)
        else:
            table, words = self.words, words[1:]
        return array("i", chain.from_iterable([table[x] for x in words]))

    def decode(self, ids: array) -> str:
        try:
            text = b"".join([self.surface[i] for i in ids]).decode()
        except UnicodeDecodeError:  # byte pieces that form no character
            return self.library.decode(ids.tolist())
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of this Python process: later tasks of a worker go on with its tables."""
    return PieceEncoder(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Struct of ``ids`` and ``decoded``: a text's piece ids and what they decode to.

    Equal to the library's ``encode`` without begin and end ids and its
    ``decode``.  A null or empty text has no ids and decodes to "".  ``model``
    is the content of the model file, so executors need no access to it.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model)
        for column in columns:
            ids, ends, decoded = array("i"), array("i", [0]), []
            for text in chain.from_iterable(texts_of(column)):
                own = encoder.encode(text)
                ids.extend(own)
                ends.append(len(ids))
                decoded.append(encoder.decode(own))
            lists = pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(ids)))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return run(text)


def token_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Number of pieces of every document and digests of its ids and of the decoded text."""
    with open(model_path, "rb") as file:
        encoded = encode_pieces(F.col("text"), file.read())
    return documents.select("doc_id", encoded.alias("e")).select(
        "doc_id",
        F.size("e.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("e.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("e.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
