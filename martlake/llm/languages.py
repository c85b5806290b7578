"""Language identification word by word with a linear-chain conditional random field.

Each word is scored for each language by the sum of learned weights of its
features: the word itself (lexicon), its beginnings and endings (affixes) and its
n-grams (of UTF-8 bytes).  Learned transition weights tie neighbouring words together, and
the forward-backward algorithm turns both into the probability of each language
at each word, so text that switches language is labelled part by part.  A
document takes the language with the largest share of its words.

A text is one chain, however long it is.  It is worked through in blocks side by side:
each block is first summed up as a matrix that carries a message from its beginning
to its end, and these matrices tell what every block gets from those before and after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import hash_place, texts_of

UNDETERMINED = "und"
BLOCK = 64  # words that are worked through one after another
SLOTS = 1 << 17  # hashed feature weights per language
_LETTERS = re.compile(r"[^\W\d_]+")
# Thai to Khmer, kana and Chinese characters: these scripts have no spaces, so each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
_ANY_UNSPACED, _WORD = re.compile(f"[{_UNSPACED}]"), re.compile(f"[{_UNSPACED}]|[^\\s{_UNSPACED}]+")


def words_of(text: str) -> list[str]:
    if text.isascii() or not _ANY_UNSPACED.search(text):
        return text.split()
    return _WORD.findall(text)


def word_features(word: str) -> list[int]:
    """Hashes of a word's features; a word without letters has none."""
    letters = "".join(_LETTERS.findall(word.lower())).encode(errors="replace")
    if not letters:
        return []
    framed = b"<%b>" % letters
    named = [crc32(letters, 1)]
    named += [crc32(framed[:n], 2) for n in (3, 4, 5)]
    named += [crc32(framed[-n:], 3) for n in (3, 4, 5)]
    named += [crc32(framed[i:i + 3]) for i in range(len(framed) - 2)]
    return named


def feature_slots(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the features of all ``words`` in a row, and how many each word has."""
    named = [word_features(word) for word in words]
    return np.fromiter(chain.from_iterable(named), np.int64) % SLOTS, np.fromiter(map(len, named), np.int64)


@dataclass
class ChainModel:
    """Languages with their hashed feature weights (slots x languages) and transitions.

    ``usual`` is the language that most texts are in.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    usual: str = UNDETERMINED

    def emissions(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages)), np.float32)
        slots, sizes = feature_slots(words)
        if len(slots):
            out[sizes > 0] = np.add.reduceat(self.weights.take(slots, axis=0), (np.cumsum(sizes) - sizes)[sizes > 0])
        return out


class WordScores(dict):
    """Emissions of words as bytes, emptied when it would hold more than ``limit`` words."""

    def __init__(self, model: ChainModel, limit: int = 250_000):
        self.model, self.limit = model, limit

    def of(self, words: list[str]) -> np.ndarray:
        """One row of emissions for each of ``words``; those not held are worked out together."""
        new = set(words) - self.keys()
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set(words)
        new = list(new)
        self.update(zip(new, map(bytes, self.model.emissions(new))))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.float32).reshape(len(words), -1)


def blocks_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block of each word and its place in that block, for texts of the given numbers of words."""
    blocks = -(-lengths // BLOCK)
    first = np.repeat(np.cumsum(blocks) - blocks, lengths)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return first + place // BLOCK, place % BLOCK


def _scaled(messages: np.ndarray) -> np.ndarray:
    return messages / messages.max(axis=tuple(range(1, messages.ndim)), keepdims=True)


def border_messages(likely: np.ndarray, moves: np.ndarray, inside: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each block gets from those before and after it, for texts of the given numbers of ``blocks``."""
    before, after = np.ones(likely.shape[1:], np.float32), np.ones(likely.shape[1:], np.float32)
    if not len(blocks) or blocks.max() < 2:
        return before, after
    through = likely[0][:, :, None] * np.eye(likely.shape[2], dtype=np.float32)
    for t in range(1, len(likely)):
        through = np.where(inside[t][:, None, None], _scaled((through @ moves) * likely[t][:, None, :]), through)
    first = np.cumsum(blocks) - blocks
    for step in range(1, blocks.max()):
        row = first[blocks > step] + step
        before[row] = _scaled(np.einsum("ri,rij->rj", before[row - 1], through[row - 1]) @ moves)
        row = (first + blocks)[blocks > step] - step
        after[row - 1] = _scaled(np.einsum("rij,rj->ri", through[row], after[row]) @ moves.T)
    return before, after


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, inside: np.ndarray,
                     blocks: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Word likelihoods, forward and backward messages, and language probabilities at each word.

    All are grids of places x blocks x languages; ``inside`` tells which places hold a word.
    With ``blocks``, so many consecutive blocks each form one chain; else every block does.
    """
    likely = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    moves = np.exp(transitions)
    before, after = border_messages(likely, moves, inside, np.ones(0, int) if blocks is None else blocks)
    ahead, behind = np.empty_like(likely), np.empty_like(likely)
    ahead[0], behind[-1] = before * likely[0], after
    for t in range(1, len(likely)):
        ahead[t] = _scaled((ahead[t - 1] @ moves) * likely[t])
    for t in range(len(likely) - 2, -1, -1):
        behind[t] = np.where(inside[t + 1][:, None], _scaled((behind[t + 1] * likely[t + 1]) @ moves.T), after)
    both = ahead * behind
    return likely, ahead, behind, both / both.sum(axis=2, keepdims=True)


def fit(texts: list[str], languages: list[str], rounds: int = 25, rate: float = 0.2, decay: float = 1e-3) -> ChainModel:
    """Fit weights by gradient steps on the likelihood of the texts' blocks, every word labelled with its text's language."""
    names = sorted(set(languages))
    usual = max(names, key=languages.count, default=UNDETERMINED)
    split = [words_of(text) for text in texts]
    lengths = np.array([len(words) for words in split], int)
    model = ChainModel(names, np.zeros((SLOTS, len(names)), np.float32), np.zeros((len(names),) * 2, np.float32), usual)
    if not lengths.sum():
        return model
    vocabulary: dict[str, int] = {}
    word = np.array([vocabulary.setdefault(w, len(vocabulary)) for words in split for w in words])
    flat, sizes = feature_slots(vocabulary)
    owner = np.repeat(np.arange(len(vocabulary)), sizes)
    truth = np.repeat([names.index(x) for x in languages], lengths)
    row, column = blocks_of(lengths)
    shape = (BLOCK, row.max() + 1, len(names))
    inside = np.zeros(shape[:2], bool)
    inside[column, row] = True
    linked = inside[1:]  # words that follow another one
    state = np.zeros(shape, np.float32)
    state[column, row, truth] = 1
    observed = np.einsum("tci,tcj->ij", state[:-1], state[1:])
    parameters = [model.weights, model.transitions]
    momentum, spread = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    sum_by = lambda index, values, size: np.stack([np.bincount(index, values[:, k], size) for k in range(len(names))], axis=1)
    for step in range(1, rounds + 1):
        scores = sum_by(owner, model.weights[flat], len(vocabulary))
        grid = np.zeros(shape, np.float32)
        grid[column, row] = scores[word]
        likely, ahead, behind, at_word = forward_backward(grid, model.transitions, inside)
        pairs = ahead[:-1, :, :, None] * np.exp(model.transitions) * (likely[1:] * behind[1:])[:, :, None, :]
        pairs *= linked[..., None, None] / pairs.sum(axis=(2, 3), keepdims=True)
        off = sum_by(word, (state - at_word)[column, row], len(vocabulary))
        gradients = [sum_by(flat, off[owner], SLOTS), observed - pairs.sum(axis=(0, 1))]
        for k, (p, g) in enumerate(zip(parameters, gradients)):
            g = g / len(word) - decay / len(names) * p * (k == 1) - 1e-6 * p
            momentum[k] = 0.9 * momentum[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            p += rate * (momentum[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
    return model


def fit_languages(labelled: DataFrame, rows: int = 200) -> ChainModel:
    """Fit a model on about ``rows`` different texts of each ``lang``, chosen by a hash of the text.

    A language with fewer texts gives all of them, however large the table is.
    ``rows`` times the number of languages bounds what reaches Spark's driver.
    Without labelled rows the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"), F.count("*").alias("texts"))
    sample = labelled.join(F.broadcast(sizes), "lang").where(hash_place("text") < rows / F.col("n"))
    sample = sorted(sample.select("text", "lang", "texts").distinct().collect())
    model = fit([r["text"] for r in sample], [r["lang"] for r in sample])
    model.usual = max(((r["texts"], r["lang"]) for r in sample), default=(0, UNDETERMINED))[1]
    return model


def identify_language(text: Column, model: ChainModel) -> Column:
    """Struct of ``lang`` and ``score``, the share of the text's words in that language.

    Null texts and texts without a letter are ``und`` with score 0.  Other texts of which nothing
    is known take the model's usual language, with the score of a guess.  Texts may have any length.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordScores(model)
        for column in columns:
            names, scores = [], []
            for texts in texts_of(column):
                for name, score in _label(texts, model, known):
                    names.append(name)
                    scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return run.asNondeterministic()(text)  # else a filter on the result would compute it a second time


def _label(texts: list[str], model: ChainModel, known: WordScores) -> list[tuple[str, float]]:
    split = [words_of(text) for text in texts]
    lengths = np.array([len(words) for words in split], int)
    size = len(model.languages)
    if not size or not lengths.sum():
        return [(UNDETERMINED, 0.0)] * len(texts)
    scores = known.of(list(chain.from_iterable(split)))
    row, column = blocks_of(lengths)
    grid, inside = np.zeros((BLOCK, row.max() + 1, size), np.float32), np.zeros((BLOCK, row.max() + 1), bool)
    grid[column, row], inside[column, row] = scores, True
    blocks = -(-lengths // BLOCK)
    at_word = forward_backward(grid, model.transitions, inside, blocks[blocks > 0])[-1]
    counted = np.where(scores.any(axis=1)[:, None], at_word[column, row], 0)  # words with letters
    owner = np.repeat(np.arange(len(texts)), lengths)
    shares = np.stack([np.bincount(owner, counted[:, k], len(texts)) for k in range(size)], axis=1)
    total = shares.sum(axis=1)
    best = shares.argmax(axis=1)
    return [
        (UNDETERMINED, 0.0) if not _LETTERS.search(text) else (model.languages[b], float(s[b] / t)) if t > 0 else (model.usual, 1 / size)
        for text, b, s, t in zip(texts, best, shares, total)
    ]


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents kept apart for measuring accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_report(documents: DataFrame, rows: int = 200) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out quarter."""
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))), rows)
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_language(F.col("text"), model).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
