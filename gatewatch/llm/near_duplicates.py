"""Exact similarity join of documents on their word shingles.

Documents whose shingle sets have a Jaccard similarity of the threshold or
more are linked, and linked documents form groups.  The join misses no link:

1. Each document gets signatures such that linked documents share one (see
   ``segments``).  Within a batch, documents that share a signature travel as
   one row, so a very frequent one is merged before the shuffle.
2. All documents with a signature are compared with the smallest of them.
   This finds most groups with few comparisons, even one that holds much of
   the corpus.
3. Where a signature still spans several groups, documents of different
   groups are compared with each other, in blocks of bounded size.

A comparison first counts the differing bits of two parity maps, which can't
exceed the number of differing shingles.  Pairs that pass are checked on the
shingles of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.llm.segments import signatures
from gatewatch.llm.shingles import mixed, shingle_set
from gatewatch.operators.components import connected_components
from gatewatch.session import saved

#: How many documents are compared with each other at once.
BLOCK = 1000
#: Bits of the largest parity map.
LARGEST_MAP = 4096


def _parity_map(elements: np.ndarray) -> bytes:
    """Bit ``i`` tells if an odd number of elements hash to ``i``."""
    bits = min(LARGEST_MAP, 1 << max(8, int(16 * len(elements) - 1).bit_length()))
    odd = np.bincount((mixed(elements) % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).tobytes()


def _may_link(sizes: np.ndarray, maps: Sequence[bytes], percent: int) -> np.ndarray:
    """Which pairs sizes and parity maps allow to be linked, as a matrix."""
    width = min(map(len, maps))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint8).reshape(-1, width), axis=0) for m in maps])
    bits = np.unpackbits(folded, axis=1).astype(np.float32)
    ones = bits.sum(axis=1)
    differing = ones[:, None] + ones - 2 * bits @ bits.T
    near = 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
    return near & ((100 + percent) * differing <= (100 - percent) * (sizes[:, None] + sizes))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, parity`` of every row."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                elements = shingle_set(text, width)
                rows.append((doc_id, len(elements), _parity_map(elements)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "parity"])

    # Ids travel as text: pandas would turn a column of integers and nulls into floats.
    rows = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    return (rows.mapInPandas(measure, "doc_id string, n_shingles long, parity binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def _shared_signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``signature, first, members, doc_id`` for all signatures of two documents or more.

    ``first`` is the smallest id of those with the signature, ``members`` their number.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = [signatures(elements, percent) if len(elements) else elements
                      for elements in (shingle_set(text, width) for text in batch["text"])]
            names = np.concatenate([*signed, np.zeros(0, dtype=np.uint64)]).view(np.int64)
            owners = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(s) for s in signed])
            order = np.lexsort((owners, names))
            names, owners = names[order], owners[order]
            starts = np.flatnonzero(np.diff(names, prepend=~names[:1]))
            others = np.full(len(starts), None)
            ends = np.append(starts[1:], len(names))
            for k in np.flatnonzero(ends - starts > 1):
                others[k] = owners[starts[k] + 1:ends[k]]
            for part in range(0, len(starts), 100_000):
                at = starts[part:part + 100_000]
                yield pd.DataFrame({"signature": names[at], "doc_id": owners[at], "others": others[part:part + 100_000]})

    rows = docs.where("doc_id is not null").mapInPandas(sign, "signature long, doc_id long, others array<long>")
    same = Window.partitionBy("signature")
    holders = F.concat(F.array("doc_id"), F.coalesce("others", F.array().cast("array<long>")))
    shared = rows.withColumns({"first": F.min("doc_id").over(same), "members": F.sum(F.size(holders)).over(same)})
    return shared.where("members > 1").select("signature", "first", "members", F.explode(holders).alias("doc_id"))


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that sizes and parity maps allow to be linked."""

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_may_link(np.array([m, n]), [x, y], percent)[0, 1]
                    for m, x, n, y in zip(batch["size_a"], batch["map_a"], batch["size_b"], batch["map_b"])]
            yield batch.loc[keep, ["a", "b"]]

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                                    F.col("parity").alias(f"map_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(filtered, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep, last, first = [], None, None
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if (a, text_a) != last:
                    last, first = (a, text_a), shingle_set(text_a, width)
                second = shingle_set(text_b, width)
                common = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.loc[keep, ["a", "b"]]

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(compare, "a long, b long")


def _pairs_across(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Promising pairs ``a, b`` of different groups that share a signature."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            edges = np.flatnonzero((batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)) + 1
            yield compared(batch, edges)
            rest = batch.iloc[edges[-1] if len(edges) else 0:]  # may go on in the next batch
        if rest is not None:
            yield compared(rest, np.array([len(rest)]))

    def compared(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        """Promising pairs of each stretch of rows that ends at one of ``edges``."""
        ids, owners, blocks, sizes, parity, low, high = (
            rows[c].to_numpy() for c in ("doc_id", "component", "block", "n_shingles", "parity", "low", "high"))
        found, start = [np.zeros((0, 2), dtype=np.int64)], 0
        for end in edges:
            here = slice(start, end)
            wanted = (owners[here, None] != owners[here]) & (ids[here, None] < ids[here])
            if end > start and low[start] != high[start]:
                wanted &= blocks[here, None] != blocks[here]
            if wanted.any():
                a, b = np.nonzero(wanted & _may_link(sizes[here], parity[here], percent))
                found.append(np.column_stack([ids[here][a], ids[here][b]]))
            start = end
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    keys = ["signature", "low", "high"]
    owner = F.coalesce("component", "doc_id").alias("component")
    # Step 2 has compared the first member with all others.
    left = shared.where("members > 2 and doc_id != first").distinct()
    members = left.join(groups, left.doc_id == groups.node, "left").select("signature", "doc_id", owner)
    open_ = (members.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                              F.count("*").alias("members")).where("least != most"))
    place = F.row_number().over(Window.partitionBy("signature").orderBy("doc_id")) - 1
    blocks = (members.join(open_.select("signature", "members"), "signature")
              .withColumn("block", F.floor(place / BLOCK).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.floor((F.col("members") - 1) / BLOCK).cast("int"))))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return (blocks.join(sets, "doc_id").repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "doc_id", "component", "block", "n_shingles", "parity")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the size of its shingle set and its group of linked documents.

    Words are runs of anything but spaces, tabs and line ends, with A-Z
    lower-cased.  A set holds the distinct runs of ``width`` words; a shorter
    text is one run, and a text without words has none and no links.  Two
    documents are linked if ``100 * common >= percent * union``.  Shingles
    are compared as 64-bit hashes.

    Rows that repeat an id count as one document, linked if any of them is.
    A row without an id takes no part, and its group is null.

    Returns ``doc_id, n_shingles, component_id``: the smallest id that links
    lead to, the document's own included.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sets = saved(_sets(texts, width), "shingle-sets")
    shared = saved(_shared_signatures(texts, width, percent), "shared-signatures")
    with_first = shared.where("first != doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    found = saved(_promising(with_first, sets, percent).distinct(), "promising-pairs")
    # The texts that either step may compare, so that the corpus is shuffled once.  The
    # join is the same at every size: with few ids Spark would otherwise broadcast them.
    wanted = (shared.where("members > 2").select("doc_id")
              .unionByName(found.select(F.explode(F.array("a", "b")).alias("doc_id"))).distinct())
    texts = saved(texts.join(wanted.hint("merge"), "doc_id"), "compared-texts")
    links = saved(_verified(found, texts, width, percent), "document-links")
    groups = saved(connected_components(links, "a", "b"), "document-groups")
    found = saved(_pairs_across(shared, groups, sets, percent), "promising-pairs")
    more = _verified(found, texts, width, percent)
    groups = connected_components(links.unionByName(more), "a", "b")
    return sets.join(groups, sets.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
