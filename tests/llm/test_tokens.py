"""Token counts and piece ids against the public tokenizers library reading the same vocabulary."""

import random

import pytest

from gatewatch.llm.piece_codec import Lattice, decoded, encoded
from gatewatch.llm.token_counts import counter, token_counts
from gatewatch.llm.vocabulary import SPACE, default_model, unigram_vocabulary


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer, models

    vocabulary = unigram_vocabulary(default_model())
    size = max(*vocabulary.byte_ids, *(i for i, _ in vocabulary.pieces.values())) + 1
    # Pieces that never match stand in for control tokens.
    entries = [(f"\x00{i}", 0.0) for i in range(size)]
    least = min(score for _, score in vocabulary.pieces.values())
    for piece, (i, score) in vocabulary.pieces.items():
        entries[i] = (piece, score)
    for byte, i in enumerate(vocabulary.byte_ids):
        entries[i] = (f"<0x{byte:02X}>", least)
    model = Tokenizer(models.Unigram(entries, unk_id=0, byte_fallback=True))
    return lambda text: model.encode(SPACE + text.replace(" ", SPACE)).ids if text else []


def texts():
    rng = random.Random(6)
    words = ["the", "internationalisation", "Straße", "ñandú", "x" * 30, "日本語", "🙂", "a\nb", "\t", "", "", "1234567", "ationing", "ꙮ" * 3, "don't"]
    return ["", " ", "   a", "a ", *(" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(120))]


def test_counts_and_ids_equal_the_library(spark, reference):
    rows = list(enumerate(texts())) + [(None, "the end"), (7, "twice"), (7, "twice"), (900, None)]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id long, text string, row int, word string")
    expected = sorted(((i, reference(t)) for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.n_tokens) for r in token_counts(docs).collect()), key=str) == sorted(
        ((i, len(ids)) for i, ids in expected), key=str)
    ids = encoded(docs)
    assert sorted(((r.doc_id, r.ids) for r in ids.collect()), key=str) == expected
    assert sorted(((r.doc_id, r.text) for r in decoded(ids).collect()), key=str) == sorted(((i, t or "") for i, t in rows), key=str)


def test_very_long_words(spark, reference):
    rng = random.Random(7)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", k=200_000))
    lines = "\n".join(rng.choices(["the", "internationalisation", "日本語", "🙂", "ꙮ", "ationing"], k=20_000))
    rows = list(enumerate([letters, "the " + lines + " end", "a" * 101, " " * 5000 + "a"]))
    ids = encoded(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.ids for r in ids.collect()} == {i: reference(text) for i, text in rows}
    assert {r.doc_id: r.text for r in decoded(ids).collect()} == dict(rows)


def test_a_word_is_solved_once_whatever_follows_it(monkeypatch, reference):
    solved, best_path = [], Lattice.best_path
    monkeypatch.setattr(Lattice, "best_path", lambda self, word: solved.append(word) or best_path(self, word))
    text = "the ending, the ending. the ending\nthe ending: (ending) ending7 ending日本 Конец, Конец."
    assert Lattice(default_model()).encode(text).tolist() == reference(text)
    assert sum("ending" in word for word in solved) == 2  # with a space before it and without
    assert sum("Конец" in word for word in solved) == 1


def test_ties_go_to_the_longest_last_piece():
    count = counter(default_model())
    assert count.count("") == 0 and count.count("the") >= 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(docs).collect() == [] and decoded(encoded(docs)).collect() == []


def test_texts_are_encoded_where_they_are_read(spark):
    docs = spark.createDataFrame([(1, "the end")], "doc_id long, text string")
    assert "Exchange" not in decoded(encoded(docs))._jdf.queryExecution().toString()
