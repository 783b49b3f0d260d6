"""SimHash groups against a comparison of all pairs of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from gatewatch.llm import simhash
from gatewatch.llm.simhash import fingerprint, fingerprints, near_links, simhash_groups


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def groups_of(prints):
    """The smallest fingerprint that each one leads to, by comparing all."""
    owner = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and owner[a] != owner[b]:
                old, new = max(owner[a], owner[b]), min(owner[a], owner[b])
                owner = {p: new if o == old else o for p, o in owner.items()}
    return owner


def test_fingerprints(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 7)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["a", "É", "Bc", "d\te", " ", "f\n"]) for _ in range(n)) for n in range(60)]
    for text in texts:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("block", [10_000, 5])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(block)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        prints.add(base := rng.getrandbits(64))
        for _ in range(25):  # chains that lead away by up to six bits a step
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                base ^= 1 << bit
            prints.add(base)
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    found = near_links(spark.createDataFrame(signed, "fingerprint long").repartition(3)).collect()
    owner = {p: p for p in prints}
    for a, b in found:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 4
        old, new = max(owner[a], owner[b]), min(owner[a], owner[b])
        owner = {p: new if o == old else o for p, o in owner.items()}
    assert owner == groups_of(prints)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(9, text), (4, text.upper()), (4, "b c"), (None, "b c"), (None, "alone"), (7, None), (6, " \n"), (5, "W0 " + text)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    near = {r.doc_id for r in fingerprints(docs).collect()
            if ((r.fingerprint % 2**64) ^ plain_fingerprint(text)).bit_count() <= 4}
    assert near == {4, 5, 9}
    found = sorted(((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()), key=str)
    assert found == sorted([(9, 4), (4, 4), (4, 4), (None, 4), (None, None), (7, 6), (6, 6), (5, 4)], key=str)
    assert simhash_groups(docs.limit(0)).collect() == []
