"""The stages of the training-data pipeline on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline

ENGLISH = "the house and of to in that it was for on are with as his they at be this from have or one had by word".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, member bigint, ids string, label string"
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, rows):
    """Documents with extra columns whose names the stages use inside."""
    return spark.createDataFrame([(k, text, lang, "s", len(text or ""), 1, "x", "y") for k, text, lang in rows], SCHEMA)


def texts(spark, n=60, seed=1):
    rng = random.Random(seed)
    return [(k, " ".join(rng.choices((ENGLISH, GERMAN)[k % 2], k=60)), ("en", "de")[k % 2]) for k in range(n)]


def test_documents_in_no_language_go_and_clean_ones_stay(spark):
    docs = table(spark, texts(spark) + [(90, "12 345 ! ?", None), (91, None, "en"), (92, " ".join(ENGLISH), None)])
    kept = {r["doc_id"]: r["lang"] for r in STAGES["language_id"](spark, docs, "").collect()}
    assert set(kept) == {*range(60), 92} and kept[92] == "en"


def test_one_document_of_each_group_of_copies_stays(spark):
    rows = texts(spark, 20)
    copy = rows[3][1]
    rows += [(50, copy, "de"), (51, copy + " ende", "de"), (52, None, None), (53, "", None)]
    kept = STAGES["near_duplicates"](spark, table(spark, rows), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(20), 52, 53]


def test_secrets_are_cut_out(spark):
    docs = table(spark, [(1, "my password = correct-horse-9 here", "en"), (2, "nothing to hide", "en"), (3, None, None)])
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in STAGES["secrets"](spark, docs, "").collect()}
    assert found[1] == ("my [secret] here", 16) and found[2] == ("nothing to hide", 15) and found[3][0] is None


def test_every_id_is_packed_once(spark):
    docs = table(spark, texts(spark, 200))
    pieces = STAGES["packing"](spark, docs, "").collect()
    placed = {}
    for piece in pieces:
        placed.setdefault(piece["doc_id"], []).append((piece["start"], piece["length"], piece["doc_tokens"]))
        assert len(piece["ids"]) == piece["length"]
    assert set(placed) == set(range(200))
    for own in placed.values():
        ends = [0]
        for start, length, _ in sorted(own):
            assert start == ends[-1]
            ends.append(start + length)
        assert ends[-1] == own[0][2]


@pytest.mark.parametrize("stage", list(STAGES))
def test_empty_tables(spark, stage):
    docs = table(spark, texts(spark, 2)).limit(0)
    assert STAGES[stage](spark, docs, "").count() == 0
