"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits space by hyperplanes halfway between two random vectors of a
bounded sample, down to leaves of a few sample vectors.  Every vector of the
table is put into its leaf of every tree.  A query searches the leaves of all
trees that lie nearest, judged by its distance from the hyperplanes between.

Spark brings vectors and queries together by parts of the forest, which are
runs of neighbouring leaves that fit in a task's memory.  A query travels once
to each part with the list of its leaves there, however many they are.  A task
holds the vectors of one part and takes the queries batch by batch, ranks by
exact distances, and Spark merges what the parts found.

Equal vectors are searched as one, so that a vector which fills much of the
table costs no more than any other.  Vectors of different lengths have no
distance, so each length has a forest of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.llm.common import hashed_sample
from gatewatch.session import saved

PART_NUMBERS = 1 << 24  # vector components that a task holds at a time
BLOCK_NUMBERS = 1 << 22  # distances that a task computes at a time
PARTS = 64  # of a forest, if its vectors fit in so few


@dataclass
class Tree:
    """Inner nodes as arrays; a child below 0 is leaf ``-child - 1``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), dtype=np.int64)
        if not len(self.offsets):
            return node
        inner = np.arange(len(vectors))
        while len(inner):
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > self.offsets[at]
            node[inner] = self.children[at, side.astype(int)]
            inner = inner[node[inner] >= 0]
        return -node - 1

    def away(self, queries: np.ndarray) -> np.ndarray:
        """How far each query lies from each leaf: its distances from the splits that part them, squared and summed."""
        leaves = np.zeros((len(self.offsets) + 1, len(queries)))
        inner = np.zeros((len(self.offsets), len(queries)))
        lengths = np.sqrt(np.einsum("ij,ij->i", self.normals, self.normals))
        level = np.arange(min(1, len(self.offsets)))
        while len(level):
            margins = (self.normals[level] @ queries.T - self.offsets[level, None]) / lengths[level, None]
            below = []
            for side in (0, 1):
                child = self.children[level, side]
                reached = inner[level] + np.where((margins > 0) == side, 0, margins ** 2)
                leaves[-child[child < 0] - 1] = reached[child < 0]
                inner[child[child >= 0]] = reached[child >= 0]
                below.append(child[child >= 0])
            level = np.concatenate(below)
        return leaves.T


@dataclass
class Forest:
    """Trees whose leaves are numbered through, the first tree's first."""

    trees: list[Tree]
    searched: int = 1  # leaves that a query visits
    part_leaves: int = 1  # neighbouring leaves that make a part

    @cached_property
    def first_leaves(self) -> np.ndarray:
        return np.cumsum([0] + [len(tree.offsets) + 1 for tree in self.trees])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaves of each vector, one of each tree."""
        return np.stack([tree.leaves(vectors) + first for tree, first in zip(self.trees, self.first_leaves)], axis=1)

    def away(self, queries: np.ndarray) -> np.ndarray:
        return np.concatenate([tree.away(queries) for tree in self.trees], axis=1)

    def plans(self, queries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(query, part, leaves)``: what to search for each query, by its place in ``queries``."""
        step = max(1, BLOCK_NUMBERS // int(self.first_leaves[-1]))
        for start in range(0, len(queries), step):
            nearest = np.argpartition(self.away(queries[start:start + step]), self.searched - 1, axis=1)[:, :self.searched]
            for number, leaves in enumerate(np.sort(nearest, axis=1), start=start):
                parts = leaves // self.part_leaves
                cuts = np.flatnonzero(np.diff(parts)) + 1
                for part, there in zip(parts[np.concatenate([[0], cuts])], np.split(leaves, cuts)):
                    yield number, part, there


def grown_tree(sample: np.ndarray, leaf_size: int, rng: np.random.Generator) -> Tree:
    """Split the sample between two random vectors at a time until leaves hold ``leaf_size`` at most."""
    normals, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), None)]
    while todo:
        rows, parent = todo.pop()
        normal = np.zeros(0)
        if len(rows) > leaf_size:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = a - b
            side = sample[rows] @ normal > (middle := normal @ (a + b) / 2)
            if not 0 < side.sum() < len(rows):
                middle = np.median(sample[rows] @ normal)
                side = sample[rows] @ normal > middle
        if len(normal) and 0 < side.sum() < len(rows):
            name = len(offsets)
            normals.append(normal)
            offsets.append(middle)
            children.append([0, 0])
            todo += [(rows[~side], (name, 0)), (rows[side], (name, 1))]
        else:
            leaves += 1
            name = -leaves
        if parent:
            children[parent[0]][parent[1]] = name
    width = sample.shape[1]
    return Tree(np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2))


def leaves_for_recall(forest: Forest, sample: np.ndarray, k: int, recall: float, rng: np.random.Generator) -> int:
    """How many leaves a search must visit to find ``recall`` of the true neighbours within the sample."""
    own = forest.leaves(sample)
    needed = []
    for i in rng.choice(len(sample), min(100, len(sample)), replace=False):
        distances = ((sample - sample[i]) ** 2).sum(axis=1)
        near = np.argsort(distances)[1:k + 1]
        order = np.argsort(forest.away(sample[i:i + 1])[0])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(1, len(order) + 1)
        needed += place[own[near]].min(axis=1).tolist()
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def fitted_forest(sample: np.ndarray, share: float, k: int, trees: int, leaf_rows: int, recall: float,
                  rng: np.random.Generator) -> Forest:
    """A forest for a table of which ``sample`` is that ``share``."""
    forest = Forest([grown_tree(sample, max(4, round(leaf_rows * share)), rng) for _ in range(trees)])
    entries = trees * len(sample) / share
    parts = max(entries * sample.shape[1] / PART_NUMBERS, min(PARTS, entries / 4096))
    forest.part_leaves = max(1, int(forest.first_leaves[-1] / max(parts, 1)))
    forest.searched = leaves_for_recall(forest, sample, k, recall, rng)
    return forest


class Part:
    """The vectors of neighbouring leaves, ready to be searched."""

    def __init__(self, leaves: np.ndarray, vectors: np.ndarray, vec_ids: list[np.ndarray]):
        order = np.argsort(leaves, kind="stable")
        self.vectors, self.vec_ids = vectors[order], [vec_ids[i] for i in order]
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        names, starts = np.unique(leaves[order], return_index=True)
        self.leaves = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
        self.largest = max(end - start for start, end in self.leaves.values())

    def nearest(self, numbers: np.ndarray, queries: np.ndarray, leaves: list[np.ndarray], k: int) -> pd.DataFrame:
        """``query, vec_id, score`` of the ``k`` rows nearest to each query in its leaves.

        A matrix product finds the candidates, with room for its rounding;
        their distances are then computed exactly.
        """
        asking = defaultdict(list)
        for i, wanted in enumerate(leaves):
            for leaf in wanted.tolist():
                asking[leaf].append(i)
        slack = 16 * np.finfo(float).eps * queries.shape[1] * (self.squares.max() + np.einsum("ij,ij->i", queries, queries))
        bound = np.full(len(queries), np.inf)
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        for leaf in asking.keys() & self.leaves.keys():
            start, end = self.leaves[leaf]
            who = np.array(asking[leaf])
            away = self.squares[start:end] - 2 * (queries[who] @ self.vectors[start:end].T)
            if end - start >= k:
                bound[who] = np.minimum(bound[who], np.partition(away, k - 1, axis=1)[:, k - 1])
            query, member = np.nonzero(~(away > (bound[who] + slack[who])[:, None]))
            found.append((who[query], member + start, away[query, member]))
        query, member, away = map(np.concatenate, zip(*found))
        near = ~(away > bound[query] + slack[query])
        query, member = query[near], member[near]
        ids = [self.vec_ids[i] for i in member]
        copies = np.array([len(i) for i in ids], dtype=np.int64)
        scores = np.concatenate([np.zeros(0)] + [np.sqrt(((self.vectors[member[i:i + 4096]] - queries[query[i:i + 4096]]) ** 2).sum(axis=1))
                                                 for i in range(0, len(member), 4096)])
        rows = pd.DataFrame({"query": np.repeat(numbers[query], copies), "score": np.repeat(scores, copies),
                             "vec_id": np.concatenate([np.zeros(0, dtype=np.int64), *ids])})
        return rows.drop_duplicates().sort_values(["score", "vec_id"]).groupby("query").head(k)


def _usable(vector: Column) -> Column:
    """Not null, finite throughout and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def nearest_neighbors(table: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                      vector_column: str = "embedding", trees: int = 4, leaf_rows: int = 256,
                      recall: float = 0.95, sample_rows: int = 50_000, seed: int = 0) -> DataFrame:
    """The ``k`` rows found nearest to each row that ``is_query`` marks, by Euclidean distance.

    Every other row is a candidate; ties go to the smaller id.  Vectors that
    are null or zero, or hold a null or non-finite component, take no part.
    The others are compared with those of their own length.  Rows that
    repeat an id and its vector count once.

    The hyperplanes are fitted on at most ``sample_rows`` vectors, chosen by
    a hash of the vector.  A leaf holds about ``leaf_rows`` vectors; once
    the table is so large that a leaf of the sample would be under four
    vectors, leaves grow, and ``sample_rows`` should grow with the table.
    A search visits as many leaves as would find ``recall`` of the true
    neighbours in the sample.

    Returns ``query_id, rank, vec_id, score``: ``rank`` from 1, ``score`` the
    exact distance in double precision.
    """
    kind = "float" if table.schema[vector_column].dataType.elementType.typeName() == "float" else "double"
    vector = F.transform(F.col(vector_column), lambda x: x.cast(kind) + F.lit(0.0).cast(kind))  # -0.0 becomes 0.0
    rows = (table.withColumn("is_query", F.coalesce(is_query, F.lit(False))).where(_usable(F.col(vector_column)))
            .select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), "is_query"))
    # No search needs more than k + 1 rows with the same vector: two steps spread a very common one.
    least = lambda *keys: F.row_number().over(Window.partitionBy("vector", *keys).orderBy("vec_id")) <= k + 1
    spread = (rows.where("vec_id is not null").select("vec_id", "vector").distinct()
              .withColumn("salt", F.pmod("vec_id", F.lit(64))))
    vectors = saved(spread.withColumn("first", least("salt")).where("first").groupBy("vector")
                    .agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1).alias("vec_ids")), "distinct-vectors")

    sample = hashed_sample(vectors.select("vector"), "vector", sample_rows).toPandas()["vector"]
    share = len(sample) / max(vectors.count(), 1)
    rng = np.random.default_rng(seed)
    by_width = defaultdict(list)
    for v in sample:
        by_width[len(v)].append(v)
    forests = {width: fitted_forest(np.array(points, dtype=np.float64), share, k, trees, leaf_rows, recall, rng)
               for width, points in by_width.items()}
    shared = table.sparkSession.sparkContext.broadcast(forests)  # bounded by sample_rows
    # A length too rare for the sample is searched as one leaf.
    one_leaf = Forest([Tree(np.zeros((0, 0)), np.zeros(0), np.zeros((0, 2), dtype=np.int64))])
    entry = f"width int, part int, asks boolean, query long, leaves array<int>, vector array<{kind}>, vec_ids array<long>"

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["vector"].map(len)):
                forest = shared.value.get(width, one_leaf)
                for leaves in forest.leaves(_matrix(part["vector"])).T:
                    yield part.assign(width=width, part=leaves // forest.part_leaves, asks=False, query=0, leaves=list(leaves[:, None]))

    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, asked in batch.groupby(batch["vector"].map(len)):
                plans = shared.value.get(width, one_leaf).plans(_matrix(asked["vector"]))
                while some := list(islice(plans, 10_000)):
                    rows, parts, leaves = zip(*some)
                    yield asked.iloc[list(rows)].assign(width=width, part=parts, asks=True, leaves=leaves, vec_ids=None)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest rows in each part, whose vectors come before the queries."""
        place, members, part = None, [], None
        for batch in batches:
            for here, rows in batch.groupby(["width", "part"], sort=False):
                if here != place:
                    place, members, part = here, [], None
                asks = rows["asks"].to_numpy(dtype=bool)
                if not asks.all():
                    own = rows[~asks]
                    members.append((np.concatenate(own["leaves"].tolist()), _matrix(own["vector"]), own["vec_ids"].map(np.array).tolist()))
                queries = rows[asks]
                if len(queries) and members:
                    leaves, vectors, ids = zip(*members)
                    part, members = Part(np.concatenate(leaves), np.concatenate(vectors), list(chain(*ids))), []
                step = max(1, BLOCK_NUMBERS // part.largest) if part else 1
                for start in range(0, len(queries) if part else 0, step):
                    some = queries.iloc[start:start + step]
                    yield part.nearest(some["query"].to_numpy(), _matrix(some["vector"]), some["leaves"].tolist(), k + 1)

    asked = rows.where("is_query and vec_id is not null").select("vec_id", "vector").distinct()
    # Queries with equal vectors share one search, named by its smallest id.
    searches = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    entries = vectors.mapInPandas(indexed, entry).unionByName(searches.mapInPandas(planned, entry))
    found = (entries.repartition("width", "part").sortWithinPartitions("width", "part", "asks")
             .mapInPandas(searched, "query long, vec_id long, score double"))
    first = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    best = (found.groupBy("query", "vec_id").agg(F.min("score").alias("score"))  # trees overlap
            .withColumn("first", first).where(F.col("first") <= k + 1).drop("first"))
    queries = asked.join(searches, "vector").select(F.col("vec_id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (queries.join(best, "query").where("vec_id != query_id").withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
