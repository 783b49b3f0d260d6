"""Packing documents into training sequences of a fixed length.

Each document's token ids are cut into full sequences and one remainder.
How to combine the remainders is a cutting-stock problem: given how many
there are of each length, find patterns of lengths that fill a sequence.
The histogram has a few hundred sizes however large the corpus is,
so the driver solves it by column generation: a linear program over the
patterns found so far, for which a knapsack finds the next pattern worth
adding.  The rounded solution is a list of numbered slots, and Spark gives
the documents of each length, ranked, to the slots of that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.session import saved

#: How byte-level BPE splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern knows it, which is less than Python's.
WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: The pattern looks back through a run of white space and fails on about a million characters.
LONG_RUN = 100_000
LONG_WHITE = re.compile(rf"(?<!{WHITE}){WHITE}{{{LONG_RUN},}}")
END_OF_DOCUMENT = 0
RANK_BUCKETS = 256

Pattern = dict[int, int]  # how many pieces of each length


@cache
def byte_bpe(path: str, pattern: str = SPLIT_PATTERN):
    """The encoder of a rank file, loaded once per Python process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, path: str) -> list[int]:
    """The text's ids; long runs of white space are cut off where the split pattern cuts them."""
    encoder, ids, at = byte_bpe(path), [], 0
    for run in LONG_WHITE.finditer(text) if len(text) >= LONG_RUN else ():
        # The last character before a word is split off, or belongs to the word.
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[at:run.start()])
        ids += byte_bpe(path, r"\s+").encode_ordinary(text[run.start():end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Each document's ids, closed by id 0, in pieces of ``capacity`` ids and a last shorter one."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(text, ranks_path), END_OF_DOCUMENT], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield frame.astype({"doc_id": "Int64"})

    # Ids travel as text: pandas would turn a column of integers and nulls into floats.
    known = docs.select(F.col(id_column).cast("string").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return known.mapInPandas(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, Pattern]:
    """Unbounded knapsack: the pattern of largest value; ``values[length]`` is 0 for unused lengths."""
    best, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        totals = values[1:room + 1] + best[room - 1::-1]
        take = int(totals.argmax())
        best[room], chosen[room] = totals[take], take + 1
    pattern: Pattern = {}
    room = capacity
    while room > 0 and best[room] > 0:
        length = int(chosen[room])
        if values[length] > 0:
            pattern[length] = pattern.get(length, 0) + 1
        room -= length
    return best[capacity], pattern


def fractional_patterns(demand: dict[int, int], capacity: int, gap: float = 1e-3,
                        max_steps: int = 40_000) -> list[tuple[Pattern, float]]:
    """Column generation: patterns and how often to use each, within ``gap`` of the fewest sequences.

    Every step's solution holds all pieces, so ``max_steps`` only bounds how long it is improved.
    """
    lengths = sorted(demand)
    row = {length: i for i, length in enumerate(lengths)}
    patterns: list[Pattern] = [{length: capacity // length} for length in lengths]
    inverse = np.diag([1.0 / (capacity // length) for length in lengths])
    uses = inverse @ np.array([demand[length] for length in lengths], dtype=float)
    values = np.zeros(capacity + 1)
    fewest = sum(length * count for length, count in demand.items()) / capacity
    for _ in range(max_steps):
        values[lengths] = np.maximum(inverse.sum(axis=0), 0)  # the program's dual prices
        worth, pattern = _best_pattern(values, capacity)
        fewest = max(fewest, uses.sum() / worth)
        if uses.sum() <= (1 + gap) * fewest:
            break
        column = sum(count * inverse[:, row[length]] for length, count in pattern.items())
        ratios = np.full(len(lengths), np.inf)
        np.divide(uses, column, out=ratios, where=column > 1e-9)
        leaving = int(ratios.argmin())
        step = max(ratios[leaving], 0.0)
        uses = np.maximum(uses - step * column, 0)
        uses[leaving] = step
        patterns[leaving] = pattern
        pivot = inverse[leaving] / column[leaving]
        inverse -= np.outer(column, pivot)
        inverse[leaving] = pivot
    return list(zip(patterns, uses))


def whole_patterns(demand: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns with whole counts that hold exactly the pieces in ``demand``."""
    left, out = dict(demand), []
    if full := left.pop(capacity, 0):
        out.append(({capacity: 1}, full))
    if not left:
        return out
    for pattern, uses in fractional_patterns(left, capacity):
        copies = min(int(uses + 1e-6), *(left[length] // count for length, count in pattern.items()))
        if copies:
            out.append((pattern, copies))
            for length, count in pattern.items():
                left[length] -= copies * count
    # Rounding leaves less than one sequence of each pattern: fill those with the longest that fits.
    rest = sorted((length for length, count in left.items() if count), reverse=True)
    while rest:
        pattern, room = {}, capacity
        for length in rest:
            if count := min(room // length, left[length]):
                pattern[length] = count
                left[length] -= count
                room -= count * length
        rest = [length for length in rest if left[length]]
        out.append((pattern, 1))
    return out


def _slots(patterns: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int]]:
    """``size, first_rank, next_rank, first_sequence, per_sequence`` of each run of slots."""
    slots, ranks, sequence = [], {}, 0
    for pattern, copies in patterns:
        for size, count in pattern.items():
            first = ranks.get(size, 0)
            ranks[size] = first + copies * count
            slots.append((size, first, ranks[size], sequence, count))
        sequence += copies
    return slots


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 within each size; a frequent size is ranked by many tasks."""
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)))
    counts = bucketed.groupBy("size", "bucket").count()
    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("size", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("size", "bucket").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return (bucketed.withColumn("place", F.row_number().over(within) - 1).join(firsts, ["size", "bucket"])
            .withColumn("rank", F.col("first") + F.col("place")).drop("bucket", "first", "place"))


def packed_sequences(docs: DataFrame, capacity: int = 1024, ranks_path: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text", sizes: int = 256) -> DataFrame:
    """Where each piece of each document goes in sequences of at most ``capacity`` ids.

    Documents that fit into a sequence stay whole.  Patterns are planned for
    ``sizes`` sizes of piece, each length rounded up to the next, which
    leaves about ``capacity / sizes`` ids of padding in a sequence.

    ``ranks_path`` names a byte-level BPE rank file that every executor can
    read; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.  A null
    or empty text is the single id 0.  An empty table gives no sequences.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``: the piece's place in its document, a checksum of its ids as
    little-endian 32-bit integers, and its place in a sequence.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    step = max(1, capacity // sizes)
    room = capacity // step
    size = F.least(F.ceil(F.col("length") / step), F.lit(room)).cast("long")
    pieces = saved(token_pieces(docs, path, capacity, id_column, text_column).withColumn("size", size), "token-pieces")
    demand = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(whole_patterns(demand, room)),
        "size long, first_rank long, next_rank long, first_sequence long, per_sequence long")
    # There are a few slots for each size, so their number doesn't follow the corpus.
    placed = _ranked(pieces).join(F.broadcast(slots), "size").where("rank >= first_rank and rank < next_rank")
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
