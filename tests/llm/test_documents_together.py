"""Operators that compare, link or pack documents, against brute force.

All texts and messages in this file are made up for the tests.
"""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from martlake.llm import fingerprints, neighbours, packing, quotations, similar_sets


def near_copies(count=120):
    """Variants of one text on both sides of the threshold, and some odd rows."""
    rng = random.Random(5)
    base = [f"w{rng.randint(0, 99)}" for _ in range(200)]
    rows = []
    for k in range(count):
        words = list(base)
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(200)] = f"v{rng.randint(0, 999)}"
        rows.append((k + 10, " ".join(words), 0))
    return rows + [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "a b", 0), (5, "A  b", 0), (6, "a", 0), (7, "é É", 0), (8, "é é", 0)]


def components_by_pairs(rows, n, percent):
    sets = {}
    for key, text, _ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[key] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    label = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {key: low if x == high else x for key, x in label.items()}
    return {key: (len(sets[key]), label[key]) for key in sets}


@pytest.mark.parametrize("n, percent, block", [(3, 90, 1500), (3, 90, 30), (5, 80, 1500)])
def test_similar_documents_equal_all_pairs(spark, n, percent, block):
    rows = near_copies()
    table = spark.createDataFrame(rows, "doc_id bigint, text string, equal int")
    found = similar_sets.similar_documents(table, n, percent, block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components_by_pairs(rows, n, percent)


def test_similar_documents_of_an_empty_table(spark):
    assert similar_sets.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_fingerprints(spark):
    rng = random.Random(2)
    words = [f"w{rng.randint(0, 300)}" for _ in range(1200)]
    swapped = words[600:] + words[:600]
    texts = [words, words, swapped, words + words, words[:30] + ["x"] + words[30:], [""], ["a"]]
    rows = [(k, " ".join(x)) for k, x in enumerate(texts)] + [(7, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    prints = {r["doc_id"]: r["f"] for r in fingerprints.add_fingerprint(table, "text", "f").collect()}
    alike = lambda a, b: len(set(prints[a]) & set(prints[b])) / max(len(prints[a]), len(prints[b]))
    assert prints[0] == prints[1] and prints[5] == prints[7]
    assert alike(0, 4) > 0.9
    assert 0.2 < alike(0, 2) < 0.8  # the same k-mers in another order
    assert alike(0, 3) < 0.6  # the same k-mers, twice as often
    report = {r["doc_id"]: r for r in fingerprints.fingerprint_report(table).collect()}
    assert len(report) == 8 and report[1]["near_next"] == 1 and report[7]["n_chars"] == 0


@pytest.mark.parametrize("ids", [[], [5], [1, 2], list(range(-40, 60, 3))])
def test_next_row_in_descending_order(spark, ids):
    table = spark.createDataFrame([(k, f"t{k}") for k in ids], "id bigint, t string")
    found = {r["id"]: r["next_t"] for r in fingerprints.with_next(table, "id", ["t"], 5).collect()}
    down = sorted(ids, reverse=True)
    assert found == {k: f"t{n}" for k, n in zip(down, down[1:] + down[:1])}


def test_packing_places_every_id_once(spark):
    rng = random.Random(3)
    texts = [None, "", "word " * 5000] + [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=rng.randint(1, 900))) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        packed = packing.pack_documents(table, file.read(), shard_tokens=9000, with_ids=True).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r["ids"]) == r["length"] > 0
        of_document[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
        of_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert len(of_document) == len(texts)
    for parts in of_document.values():
        at = 0
        for start, length, _ in sorted(parts):
            assert start == at
            at += length
        assert at == parts[0][2]
    for parts in of_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or at < 2048 and at & (at - 1) == 0


def test_packing_prefers_related_documents():
    topics = [np.arange(k * 100, k * 100 + 100) for k in range(4)]
    rng = np.random.default_rng(1)
    shard = [rng.choice(topics[k % 4], 512) for k in range(32)]
    for sequence in packing.pack_shard(shard):
        assert len({document % 4 for document, _, _ in sequence}) == 1


def test_packing_brings_related_documents_of_all_partitions_together(spark):
    rng = random.Random(8)
    topics = [[f"{a}{b}" for b in ("stone", "river", "cloud", "grass", "metal")] for a in ("north", "under", "over", "sun", "black", "wind", "fire", "snow")]
    rows = [(k, " ".join(rng.choices(topics[k % 8], k=250))) for k in range(320)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        packed = packing.pack_documents(table, file.read(), shard_tokens=20_000).collect()
    members = defaultdict(set)
    for r in packed:
        members[r["sequence_id"]].add(r["doc_id"] % 8)
    assert {r["doc_id"] for r in packed} == set(range(320))
    assert sum(len(m) == 1 for m in members.values()) > 0.7 * len(members)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = [x.tolist() for x in rng.standard_normal((300, 12))]
    vectors[5:60] = [vectors[5]] * 55  # ties
    rows = list(enumerate(vectors)) + [(400, None), (420, [0.0] * 12), (440, [float("nan")] * 12), (460, [None] * 12), (480, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, neighbours.F.col("vec_id") % 20 == 0, k=20, probes=1.0, block=50).orderBy("query_id", "rank").collect()
    stored = np.array([np.float32(v) for v in vectors], float)
    for query in range(0, 300, 20):
        scores = (stored * stored[query]).sum(axis=1)
        scores[query] = -np.inf
        expected = np.lexsort((np.arange(300), -scores))[:20]
        own = [r for r in found if r["query_id"] == query]
        assert [r["vec_id"] for r in own] == expected.tolist()
        assert np.allclose([r["score"] for r in own], scores[expected], rtol=1e-12)
    assert len(found) == 15 * 20


def test_neighbours_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id bigint, embedding array<float>")
    found = neighbours.embedding_neighbours(table).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert neighbours.embedding_neighbours(table.limit(0)).count() == 0


def test_quotations_build_conversations(spark):
    messages = [
        ("a", 1, "Shall we meet?\nOn Monday?"),
        ("b", 2, "A wrote:\n> Shall we  meet?\n\nYes."),
        ("c", 3, "> > shall we meet?\n> Yes.\n\nGood.\nAt ten."),
        ("d", 4, "> Shall we meet?\nNo."),
        ("e", 5, "> Nobody wrote this\nHello?"),
        ("f", 6, None),
        ("g", 6, "> > Yes.\n> lost message\nLate"),
    ]
    table = spark.createDataFrame(messages, "message_id string, sent int, text string")
    found = {r["message_id"]: r for r in quotations.link_quotations(table).collect()}
    assert {k: r["parent_id"] for k, r in found.items()} == {"a": None, "b": "a", "c": "b", "d": "a", "e": None, "f": None, "g": "b"}
    assert [(found[k]["conversation_id"], found[k]["place"], found[k]["replies_above"]) for k in "abcdg"] == [
        ("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("a", 4, 1), ("a", 5, 2)]
    assert [found[k]["text"] for k in "bcf"] == ["Yes.", "Good.\nAt ten.", ""]
    assert quotations.link_quotations(table.limit(0)).count() == 0


def test_quotations_broken_at_another_column(spark):
    # Mail made up for the test.
    messages = [
        ("a", 1, "The hall is free on Monday and Tuesday,\nbut the keys are with the caretaker.\n\nWho can fetch them?"),
        ("b", 2, "On Monday, 3 March, Ann Smith\n<ann@post.example> wrote:\n> The hall is free on Monday\n> and Tuesday, but the keys\n"
                 "> are with the caretaker.\n\nI can do that\non my way home."),
        ("c", 3, "wrote:\n> > The hall is free\n> > on Monday and Tuesday, but the keys are\n> > with the caretaker.\n> I can do that on\n> my way home.\nFine"),
        ("d", 4, "On the other hand\nshe wrote:\nnothing"),
    ]
    table = spark.createDataFrame(messages, "message_id string, sent int, text string")
    found = {r["message_id"]: (r["parent_id"], r["text"]) for r in quotations.link_quotations(table).collect()}
    assert found == {"a": (None, messages[0][2]), "b": ("a", "I can do that\non my way home."), "c": ("b", "Fine"), "d": (None, messages[3][2])}


def test_quotations_tell_equal_answers_apart(spark):
    messages = []
    for k, question in enumerate(["Is the report ready?", "Shall I book the room?", "Did the parcel arrive?"]):
        messages += [(f"{k}a", 1, question), (f"{k}b", 2, f"> {question}\n\nYes, thanks"),
                     (f"{k}c", 3, f"B wrote:\n> A wrote:\n> > {question}\n> Yes, thanks\n\nGood {k}")]
    messages.append(("x", 4, "> Yes, thanks\nWhich one?"))  # nothing tells whom it answers
    table = spark.createDataFrame(messages, "message_id string, sent int, text string")
    found = {r["message_id"]: r["parent_id"] for r in quotations.link_quotations(table).collect()}
    assert found == {"0a": None, "0b": "0a", "0c": "0b", "1a": None, "1b": "1a", "1c": "1b", "2a": None, "2b": "2a", "2c": "2b", "x": "0b"}


def test_fingerprints_of_texts_without_spaces(spark):
    rng = random.Random(12)
    letters = [chr(0x4E00 + k) for k in range(900)]
    chinese = "".join(rng.choices(letters, k=900))
    words = [f"w{rng.randint(0, 400)}" for _ in range(900)]
    run = "".join(rng.choices("abcdefghijklmnop", k=900))
    texts = [chinese, chinese[:600] + "".join(rng.choices(letters, k=300)), " ".join(words), "\n".join(words), "\t".join(words), run, run[:700]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = {r["doc_id"]: r["f"] for r in fingerprints.add_fingerprint(table, "text", "f").collect()}
    alike = lambda a, b: len(set(prints[a]) & set(prints[b])) / max(len(prints[a]), len(prints[b]))
    assert 0.2 < alike(0, 1) < 0.8 and alike(5, 6) > 0.3
    assert prints[2] == prints[3] == prints[4]
