"""Packed sequences hold every token once, without gaps and with little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from gatewatch.llm.packing import LONG_RUN, packed_sequences, token_ids, whole_patterns


def test_every_id_lies_in_one_gapless_place(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    words = ["alpha", "Beta", "γάμμα", "δ", "12", "  ", "\n", "<|endoftext|>", "it's"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(300)]
    texts += [None, "", "same words", "same words", "long " * 500]
    ids = [*range(len(texts) - 1), None]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, length int, rank int")
    rows = packed_sequences(docs, capacity=64).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for doc_id, text in zip(ids, texts):
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(tokens))
            assert r.ids_crc32 == zlib.crc32(tokens[at:at + r.length].tobytes())
            at += r.length
        assert at == len(tokens)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_long_white_space_is_encoded_like_any_other():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    n = LONG_RUN
    texts = [" " * 2_000_000 + "a", "a" + " " * 2_000_000, "it's" + "\n" * n + "b" + " \t\u3000" * n + "\n!" + " " * (n - 1) + "7",
             "x" + " " * n + "\x1c" + "\x1f" * n + " y", "a" + " \x85" * n + "'s"]
    for text in texts:
        assert token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")) == tokenizer.encode(text, add_special_tokens=False).ids


def test_patterns_hold_the_demand_with_little_padding():
    rng = random.Random(1)
    demand = {size: 100 + 9 * (64 - size) + rng.randrange(50) for size in range(1, 65)}
    patterns = whole_patterns(demand, 64)
    held = defaultdict(int)
    for pattern, copies in patterns:
        assert sum(size * count for size, count in pattern.items()) <= 64
        for size, count in pattern.items():
            held[size] += copies * count
    assert held == demand
    least = sum(size * count for size, count in demand.items()) / 64
    assert sum(copies for _, copies in patterns) <= 1.01 * least + 1


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
