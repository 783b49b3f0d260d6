"""Encoding texts into SentencePiece ids and back, by the best path through each word's lattice.

The edges of a word's lattice are the pieces found in it; an Aho-Corasick
automaton reports them by where they end, longest first.  The best path to
each character keeps only its last piece, so that memory grows with the word's
length.  Texts are cut wherever no piece can reach across, so a word is the
same one whatever punctuation or line break follows it: a task solves it once
while it remembers it, and texts are encoded where they are read, without a
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from heapq import merge
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.vocabulary import SPACE, default_model, unigram_vocabulary

NO_IDS = "array<int>"
REMEMBERED_WORDS = 300_000  # by a task
LONG_WORD = 100  # characters; longer words aren't remembered
Piece = tuple[int, float, bytes]  # length, score and ids


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Matches the words of a text, with the spaces before them.

    Characters that pieces join, directly or through others, are a group, such
    as an alphabet.  A word is a run of one group, or a character without one.
    """
    groups: list[set[str]] = []
    for piece in pieces:
        letters = piece.lstrip(SPACE)
        if len(letters) > 1:
            apart = [group for group in groups if group.isdisjoint(letters)]
            groups = [*apart, set(letters).union(*(group for group in groups if group not in apart))]
    runs = [f"[{''.join(map(re.escape, sorted(group)))}]+" for group in sorted(groups, key=len, reverse=True)]
    return re.compile(f" *(?:{'|'.join([*runs, '[^ ]'])})| +")


class Lattice:
    """The best path through the lattice of a word, for one vocabulary."""

    def __init__(self, path: str):
        import ahocorasick

        pieces, self.byte_ids, self.unknown = unigram_vocabulary(path)
        self.single = {piece.replace(SPACE, " ") for piece in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, (id_, score) in pieces.items():
            self.automaton.add_word(piece.replace(SPACE, " "), (len(piece), score, np.int32(id_).tobytes()))
        self.automaton.make_automaton()
        self.words = word_pattern(pieces)
        self.known = lru_cache(REMEMBERED_WORDS)(self.best_path)

    def spelled(self, word: str) -> Iterator[tuple[int, Piece]]:
        """The characters without a piece of their own, in bytes."""
        for at, char in enumerate(word):
            if char not in self.single:
                ids = [self.byte_ids[byte] for byte in char.encode("utf-8", "replace")]
                yield at, (1, self.unknown, np.array(ids, dtype=np.int32).tobytes())

    def best_path(self, word: str) -> bytes:
        """The ids of the path with the highest score; of equal ones, the one with the longest last piece."""
        found = self.automaton.iter(word)
        if not self.single.issuperset(word):
            found = merge(found, self.spelled(word), key=itemgetter(0))
        best = [float("-inf")] * len(word) + [0.0]  # up to each character; the last item, at -1, is the word's start
        last: list[Piece | None] = [None] * len(word)
        for at, piece in found:
            score = best[at - piece[0]] + piece[1]
            if score > best[at]:
                best[at], last[at] = score, piece
        ids, at = [], len(word) - 1
        while at >= 0:
            length, _, id_ = last[at]
            ids.append(id_)
            at -= length
        return b"".join(reversed(ids))

    def encode(self, text: str) -> np.ndarray:
        words = self.words.findall(" " + text.replace(SPACE, " ")) if text else []
        ids = [self.known(word) if len(word) <= LONG_WORD else self.best_path(word) for word in words]
        return np.frombuffer(b"".join(ids), dtype=np.int32)


@cache
def lattice(path: str) -> Lattice:
    """The lattice solver of a model file, built once per Python process."""
    return Lattice(path)


def encoded(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row; a null or empty text has no ids."""
    path = model_path or default_model()

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):  # ids take several times the memory of texts
                some = batch.iloc[start:start + 500]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": [lattice(path).encode(text) for text in some["text"]]})

    rows = docs.select(F.col(id_column).cast("string").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInPandas(solved, f"doc_id string, ids {NO_IDS}").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))


def decoded(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``text`` to rows with ``ids``: the encoded text, an empty one for no ids.  Ids outside the vocabulary are skipped."""
    path = model_path or default_model()
    vocabulary = unigram_vocabulary(path)
    spelled = {id_: piece.replace(SPACE, " ").encode().hex() for piece, (id_, _) in vocabulary.pieces.items()}
    spelled |= {id_: f"{byte:02x}" for byte, id_ in enumerate(vocabulary.byte_ids)}
    # One constant array with the bytes of each id, in order; its size is the vocabulary's.
    table = F.split(F.lit(",".join(spelled.get(id_, "") for id_ in range(max(spelled) + 1))), ",")
    known = F.filter("ids", lambda id_: id_ >= 0)
    text = F.decode(F.unhex(F.array_join(F.transform(known, lambda id_: F.get(table, id_)), "")), "UTF-8")
    return rows.withColumn("text", F.coalesce(F.substr(text, F.lit(2)), F.lit("")))
