"""How many tokens a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton reports every piece that ends at a character,
longest first.  Dynamic programming keeps the best score up to each character
and the number of pieces it takes; no path is stored.  As in the tokenizer, a
later candidate must score higher to win, so of equal ones the longest last
piece stays, and a character that no piece covers is spelled in bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.vocabulary import SPACE, default_model, unigram_vocabulary

WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class TokenCounter:
    """Counts the pieces of texts; pieces never go across words, so each distinct word is solved once."""

    def __init__(self, path: str):
        import ahocorasick

        vocabulary = unigram_vocabulary(path)
        self.unknown = vocabulary.unknown_score
        self.single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, (_, score) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known: dict[str, int] = {}

    def _word(self, word: str) -> int:
        if word in self.single:
            return 1
        best, counts, done = [0.0] + [None] * len(word), [0] * (len(word) + 1), 0

        def spelled_until(end: int) -> None:
            """Finish the characters before ``end``: those without a piece of their own can be spelled in bytes."""
            nonlocal done
            while done < end:
                char = word[done]
                if char not in self.single:
                    score = best[done] + self.unknown
                    if best[done + 1] is None or score > best[done + 1]:
                        best[done + 1], counts[done + 1] = score, counts[done] + len(char.encode("utf-8", "replace"))
                done += 1

        for last, (length, piece_score) in self.automaton.iter(word):
            spelled_until(last)
            start = last + 1 - length
            score = best[start] + piece_score
            if best[last + 1] is None or score > best[last + 1]:
                best[last + 1], counts[last + 1] = score, counts[start] + 1
        spelled_until(len(word))
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        if len(known) > 500_000:  # bounds a worker's memory
            known.clear()
        for word in WORD.findall(SPACE + text.replace(" ", SPACE)):
            count = known.get(word)
            if count is None:
                count = self._word(word)
                if len(word) < 100:
                    known[word] = count
            total += count
        return total


@cache
def counter(path: str) -> TokenCounter:
    """The counter of a model file, built once per Python process."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` of every row; a null or empty text has none.

    ``model_path`` names a SentencePiece model that every executor can read;
    by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = model_path or default_model()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [counter(path).count(text) for text in batch["text"]]})

    rows = docs.select(F.col(id_column).cast("string").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return (rows.mapInPandas(counted, "doc_id string, n_tokens long")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType)))
