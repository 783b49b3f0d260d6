"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

A text's fingerprint has 64 bits; each is set if most hashes of its shingles
have it set.  To find fingerprints within ``MOST_BITS`` of each other without
comparing all of them, each is cut into segments of two bits, and the numbers
of set bits per segment become its coordinates in a grid.  One differing bit
changes one coordinate by one, so the Manhattan distance of two points is
never above the number of differing bits.

Of two near points, the first or the second half of the coordinates is at
most half as far apart.  In that half some cell of the grid lies within a
quarter of the distance from both.  Each fingerprint therefore goes to the
cells around its own, once for each half, and is compared, bit by bit, with
those it meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.operators.components import connected_components
from gatewatch.session import saved

SEED = 42
#: How far linked fingerprints may be apart.  The cells that a fingerprint goes to follow from it.
MOST_BITS = 4
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16
#: How many fingerprints of a cell one task compares with as many others.
BLOCK = 10_000
_LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, width: int = 4) -> int:
    """The SimHash of a UTF-8 text; A-Z count as a-z, and a text without words has none of its bits set."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(spans), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans[first:first + CHUNK]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row, the fingerprint as a signed 64-bit number.  A null text is an empty one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, fingerprint long")


def cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid cells that fingerprints go to, and the index of each one's fingerprint.

    A cell is written as its coordinates, two bits each, with one half left
    out and its highest bit telling which.
    """
    points = prints - ((prints >> np.uint64(1)) & _LOW_BITS)
    found, owners = [], []
    for half in range(2):
        side = (points >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        name = np.uint64(half << 63)
        found.append(side | name)
        owners.append(np.arange(len(prints)))
        for segment in range(16):
            one = np.uint64(1 << 2 * segment)
            ones = (side >> np.uint64(2 * segment)) & np.uint64(3)
            for near, there in ((side + one, ones < 2), (side - one, ones > 0)):
                owners.append(np.flatnonzero(there))
                found.append(near[there] | name)
    return np.concatenate(found), np.concatenate(owners)


def _in_cells(prints: DataFrame) -> DataFrame:
    """``cell, fingerprint`` for each fingerprint and cell it goes to."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            found, owners = cells(own)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(own[owners].view(np.int64))],
                                             ["cell", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(place, "cell long, fingerprint long")


def links_within(groups: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Pairs of near fingerprints that connect all that links within a group connect.

    ``groups`` is sorted.  Fingerprints are compared at growing distance in
    the list; those known to be connected aren't linked again, so that a
    large group of near fingerprints yields few pairs.
    """
    owner, found = np.arange(len(prints)), [np.zeros((0, 2), dtype=prints.dtype)]
    at, apart = np.arange(len(prints)), 1
    while len(at):
        at = at[at + apart < len(prints)]
        at = at[groups[at] == groups[at + apart]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= MOST_BITS]
        near = near[owner[near] != owner[near + apart]]
        if len(near):
            found.append(np.column_stack([prints[near], prints[near + apart]]))
            a, b = owner[near], owner[near + apart]
            np.minimum.at(owner, np.maximum(a, b), np.minimum(a, b))
            while (owner[owner] != owner).any():
                owner = owner[owner]
        apart += 1
    return np.concatenate(found)


def near_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of distinct ``fingerprint`` values that connect all near ones."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, dtype=np.int64)] * 4
        for batch in batches:
            rows = [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns)]
            fresh = np.any([np.diff(key) != 0 for key in rows[:3]], axis=0)
            last = int(np.flatnonzero(fresh)[-1]) + 1 if fresh.any() else 0  # may go on in the next batch
            yield linked([column[:last] for column in rows])
            rest = [column[last:] for column in rows]
        yield linked(rest)

    def linked(rows: list[np.ndarray]) -> pa.RecordBatch:
        fresh = np.any([np.diff(key, prepend=key[:1]) != 0 for key in rows[:3]], axis=0)
        found = links_within(np.cumsum(fresh), rows[3].view(np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    placed = _in_cells(prints)
    # Members of a crowded cell are dealt into blocks, and each pair of blocks is compared by itself.
    crowded = saved(placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"), "crowded-cells")
    last = F.coalesce("blocks", F.lit(1)) - 1
    dealt = (placed.join(crowded, "cell", "left").withColumn("block", F.pmod(F.xxhash64("fingerprint"), last + 1))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))))
    keys = ["cell", "low", "high"]
    pairs = dealt.select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "fingerprint")
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, width: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its fingerprint and its group of near duplicates.

    A shingle is ``width`` words joined by single spaces, with A-Z
    lower-cased; a text with fewer words is one shingle, and repeats count.
    A null or empty text has fingerprint zero and is linked like any other.
    Rows that repeat an id are each judged by their own text.  A row without
    an id takes part as well; a group of such rows alone has a null name.

    Returns ``doc_id, fingerprint, component_id``: the smallest id that
    links of ``MOST_BITS`` differing bits or fewer lead to.
    """
    rows = saved(fingerprints(docs, width, id_column, text_column), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(prints), "a", "b")
    owner = F.coalesce("component", "fingerprint").alias("owner")
    owned = saved(prints.join(groups, prints.fingerprint == groups.node, "left").select("fingerprint", "first", owner), "fingerprint-groups")
    names = owned.groupBy("owner").agg(F.min("first").alias("component_id"))
    named = saved(owned.join(names, "owner").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
