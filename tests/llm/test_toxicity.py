"""The span tagger: exact marginals, and accuracy on held-out documents made up for the test."""

import itertools
import random
import zlib

import numpy as np

from gatewatch.llm.queries import toxic_documents
from gatewatch.llm.toxicity import SpanTagger, fitted_tagger, spans, telling_cues, toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    tagger = SpanTagger(change=rng.normal(size=(2, 2)))
    evidence = rng.normal(size=7) * 3
    first = np.array([1, 0, 0, 1, 0, 0, 0], dtype=bool)
    total, marked = 0.0, np.zeros(7)
    for tags in itertools.product((0, 1), repeat=7):
        score = sum(tagger.change[0 if first[i] else tags[i - 1], t] + t * evidence[i] for i, t in enumerate(tags))
        total += np.exp(score)
        marked += np.exp(score) * np.array(tags)
    assert np.allclose(tagger.marginals(evidence, first), marked / total)


def test_cues_explain_toxic_documents_only():
    toxic = [{"mud-", f"w{i}", "the"} for i in range(30)] + [{"slime", f"v{i}", "the"} for i in range(12)]
    clean = [{"the", f"c{i}"} for i in range(50)]
    assert telling_cues(toxic, clean, set) == {"mud-", "slime"}
    # Words that many toxic documents have count even where others explain the same documents; some tell only if repeated.
    toxic = [{"mud-", "slime"} for _ in range(30)] + [{"the", "the 2", "the 3"} for _ in range(12)]
    assert telling_cues(toxic, clean, set) == {"mud-", "slime", "the 2", "the 3"}


def test_held_out_documents(spark, data_root):
    """Nearly all toxic documents that took no part in training are found, and few clean ones."""
    folder = f"{data_root}/sf0.1"
    found = toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) for r in found)
    of = lambda label: [r.predicted for r in found if r.held_out and r.toxic == label]
    assert sum(of(1)) > 0.9 * len(of(1)) and sum(of(0)) < 0.02 * len(of(0))


def test_learns_inflected_insults_from_document_labels(spark):
    rng = random.Random(2)
    syllables = ["ka", "lo", "mi", "ne", "ru", "so", "ti", "va"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 5)))
    docs, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randrange(1, 90))]
        toxic = i % 3 == 0
        if toxic:  # invented insults: one stem with many endings, one fixed word
            words.insert(rng.randrange(len(words) + 1), rng.choice(["gnarf" + word(), "Blorb!"]))
        docs.append((i, " ".join(words), "x", 0.5))
        if i < 600:
            labels.append((i, int(toxic), "t"))
    docs += [(1000, None, "x", 0.5), (1001, "", "x", 0.5), (None, "gnarfka " * 30000, "x", 0.5), (None, " \n ", "x", 0.5)]
    labels += [(None, 1, "t"), (5, None, "t"), (1, 0, "t")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    rows = toxicity(docs, fitted_tagger(docs, labels)).collect()
    assert len(rows) == docs.count()
    held_out = [r for r in rows if r.doc_id is not None and 600 <= r.doc_id < 900]
    right = sum((r.score >= 0.3) == (r.doc_id % 3 == 0) for r in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(r.score < 0.3 and not r.spans for r in rows if r.doc_id in (1000, 1001))
    long = max((r for r in rows if r.doc_id is None), key=lambda r: r.score)
    assert [(s.start, s.end) for s in long.spans] == [(0, 8 * 30000 - 1)]


def test_spans_join_neighbours():
    assert spans("ab  cd ef gh", np.array([0.9, 0.6, 0.1, 0.7, 0.0])) == [(0, 6), (10, 12)]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    tagger = fitted_tagger(docs, labels)
    assert toxicity(docs, tagger).first().score < 0.3
    assert toxicity(docs.limit(0), tagger).collect() == []
