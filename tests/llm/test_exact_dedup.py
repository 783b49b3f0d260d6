"""Exact duplicates against a plain grouping of the lower-cased texts."""

import hashlib
import string
from collections import defaultdict

import pytest

from gatewatch.llm.exact_dedup import exact_duplicates, without_exact_duplicates

SCHEMA = "doc_id long, text string, row long, name string, level int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = ["", None, "A b", "a B", "É", "é", "abcdefgh", "abcdefghi", "ABCDEFGH", "abcdefgh" * 9, "abcdefgh" * 9,
         "abcdefgh" * 8, "aaaaaaaa" * 5, "aaaaaaaa" * 6, "ßßßßßßßßßß", "x" * 5000, "x" * 5000, "x" * 4999 + "y"]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    smallest = -10**9
    out = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: smallest if i is None else i)
        digest = hashlib.sha256(text.encode()).hexdigest()
        stays = True
        for i in sorted(ids, key=lambda i: i != keep):
            out.append((i, keep, len(ids), stays and i == keep, digest))
            stays = False
    return sorted(out, key=str)


@pytest.mark.parametrize("key_bits", [64, 1])
def test_equals_grouping_by_text(spark, key_bits):
    rows = list(enumerate(TEXTS)) + [(3, "a b"), (3, "a b"), (None, "a b"), (None, "only")]
    docs = spark.createDataFrame([(*r, 0, "n", 1) for r in rows], SCHEMA)
    found = exact_duplicates(docs, block_bytes=8, key_bits=key_bits)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_keeps_one_whole_row_of_each_group(spark):
    rows = [(1, "A"), (2, "a"), (2, "a"), (None, "b"), (None, None), (7, "")]
    docs = spark.createDataFrame([(*r, 5, "n", 1) for r in rows], SCHEMA)
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text, r.row) for r in kept.collect()), key=str) == [(2, "a", 5), (7, "", 5), (None, "b", 5)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
