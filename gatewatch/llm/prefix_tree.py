"""The tree of beginnings that conversations share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards.  Each shard's
tree is written as balanced parentheses in one pass: a node opens when its
turn is first met and closes when the next conversation leaves it.  The
excess of open over closed parentheses is kept with its least value in blocks
of growing size, which finds where a node closes.  What lies between both
ends is its subtree: leaves are pairs that close as soon as they open, and
sums over the subtree are differences of running totals.

Only the first and the last path of a shard can go on in other shards.  Each
leaves its shard as one row that carries what hangs from it, and these rows
are merged in the same way, in ever fewer shards, until one is left.  A
beginning that all conversations share is therefore never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.session import saved

#: Turns in a shard, if conversations are short; a task holds one shard.
SHARD_TURNS = 1 << 19
#: How many shards are merged into one.
FAN_IN = 1000
_DIGEST = 16
_NONE = np.iinfo(np.int64).max
#: What a step of a path carries: the size of its turn, how many conversations end there, and what hangs from it.
_STEP = ("size", "ends", "convs", "first", "leaves", "saved", "children")
_STEPS = f"array<struct<{', '.join(f'{name}: long' for name in _STEP)}>>"
_NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "n_ends")
_SHARD = f"node binary, parent binary, {', '.join(f'{name} long' for name in _NODE)}, path binary, steps {_STEPS}"


class LeastValues:
    """The least value in blocks of 1, 2, 4 and more values."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(values) > 1:
            values = np.append(values, _NONE) if len(values) % 2 else values
            values = np.minimum(values[::2], values[1::2])
            self.levels.append(values)

    def first_below(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The first place from each start on whose value is below the bound; there must be one."""
        at, height = starts.copy(), np.full(len(starts), -1)
        for level, least in enumerate(self.levels):
            rows = np.flatnonzero(height < 0)
            below = least[np.minimum(at[rows], len(least) - 1)] < bounds[rows]
            height[rows[below]] = level
            at[rows[~below]] = (at[rows[~below]] + 1) >> 1
        for level in range(len(self.levels) - 1, 0, -1):
            rows = np.flatnonzero(height >= level)
            at[rows] *= 2
            at[rows] += self.levels[level - 1][at[rows]] >= bounds[rows]
        return at

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The least value from each start to before its end."""
        a, b, found = starts.copy(), ends.copy(), np.full(len(starts), _NONE)
        for least in self.levels:
            rows = np.flatnonzero((a < b) & (a % 2 == 1))
            found[rows] = np.minimum(found[rows], least[a[rows]])
            a[rows] += 1
            rows = np.flatnonzero((a < b) & (b % 2 == 1))
            b[rows] -= 1
            found[rows] = np.minimum(found[rows], least[b[rows]])
            a, b = a >> 1, b >> 1
        return found


def _parentheses(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The tree of sorted paths: its parentheses, the node of each step of each path, and each node's parent and name."""
    opened, at, parents, hashes = [True], [], [-1], [hashlib.md5()]
    names, stack, previous = [hashes[0].digest()], [0], b""
    for path in paths:
        shared = 0
        while shared < min(len(path), len(previous)) and path[shared:shared + _DIGEST] == previous[shared:shared + _DIGEST]:
            shared += _DIGEST
        depth = shared // _DIGEST + 1
        opened += [False] * (len(stack) - depth)
        del stack[depth:], hashes[depth:]
        for start in range(shared, len(path), _DIGEST):
            hashes.append(hashes[-1].copy())
            hashes[-1].update(path[start:start + _DIGEST])
            names.append(hashes[-1].digest())
            parents.append(stack[-1])
            stack.append(len(parents) - 1)
            opened.append(True)
        at += stack
        previous = path
    opened += [False] * len(stack)
    return np.array(opened), np.array(at), np.array(parents), names


def _merged(paths: list[bytes], steps: dict[str, np.ndarray], whole: bool) -> Iterator[dict[str, list]]:
    """The nodes of a shard that are complete, then its first and last path unless the shard is the ``whole`` tree."""
    opened, at, parents, names = _parentheses(paths)
    places = np.flatnonzero(opened)
    excess = np.cumsum(np.where(opened, 1, -1))
    closes = LeastValues(excess).first_below(places, excess[places])
    starts, ends = np.arange(len(places)), np.cumsum(opened)[closes]

    def total(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[ends] - running[starts]

    hung = {name: np.zeros(len(places), dtype=np.int64) for name in _STEP} | {"first": np.full(len(places), _NONE)}
    for name in ("ends", "convs", "leaves", "saved", "children"):
        np.add.at(hung[name], at, steps[name])
    np.minimum.at(hung["first"], at, steps["first"])
    hung["size"][at] = steps["size"]
    convs = total(hung["convs"])
    leaves = total(hung["leaves"] + (~opened[places + 1] & (hung["children"] == 0)))
    bytes_ = total(hung["saved"] + (convs - 1) * hung["size"])
    first = LeastValues(hung["first"]).within(starts, ends)
    children = hung["children"] + np.bincount(parents[1:], minlength=len(places))

    last = len(paths[-1]) // _DIGEST + 1
    spines = [] if whole else [at[:len(paths[0]) // _DIGEST + 1], at[-last:]]
    open_ = np.zeros(len(places), dtype=bool)
    for spine in spines:
        open_[spine] = True
    done = np.flatnonzero(~open_)
    above = parents[done]
    waits = (above >= 0) & open_[above]
    depth = (excess[places] - 1)[done]
    yield {"node": [names[i] for i in done], "parent": [names[i] if w else None for i, w in zip(above, waits)],
           "conv_id": first[done], "depth": depth, "parent_conv_id": pa.array(first[above], mask=waits | (above < 0)),
           "n_convs": convs[done], "n_children": children[done], "n_leaves": leaves[done], "saved_bytes": bytes_[done],
           "n_ends": hung["ends"][done]}

    under, below = above[waits], done[waits]
    for name, values in (("convs", convs), ("leaves", leaves), ("saved", bytes_), ("children", np.ones_like(convs))):
        np.add.at(hung[name], under, values[below])
    np.minimum.at(hung["first"], under, first[below])
    rows = []
    for spine in spines[:1 if len(spines) and np.array_equal(*spines) else 2]:
        rows.append([{name: int(hung[name][node]) for name in _STEP} for node in spine])
        for name in _STEP[1:]:  # what both paths share leaves with the first one
            hung[name][spine] = _NONE if name == "first" else 0
    yield {"path": [paths[0], paths[-1]][:len(rows)], "steps": rows}


def _shards(entries: DataFrame, count: int) -> DataFrame:
    """Merge sorted ``path, first, steps`` in ``count`` shards."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, parts = [], []
        for batch in batches:
            paths += batch.column(0).to_pylist()
            parts.append(batch.column(1).flatten())
        if not paths:
            return
        steps = {name: np.concatenate([part.field(name).to_numpy() for part in parts]) for name in _STEP}
        schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in _NODE), ("path", pa.binary()),
                            ("steps", pa.list_(pa.struct([(name, pa.int64()) for name in _STEP])))])
        for columns in _merged(paths, steps, count == 1):
            rows = len(next(iter(columns.values())))
            for start in range(0, rows, 100_000):
                part = {name: column[start:start + 100_000] for name, column in columns.items()}
                size = len(next(iter(part.values())))
                yield pa.RecordBatch.from_arrays([pa.array(part[f.name], f.type) if isinstance(part.get(f.name), (list, np.ndarray))
                                                  else part.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    # Equal paths may fill several shards.
    dealt = entries.repartition(1) if count == 1 else entries.repartitionByRange(count, "path", "first")
    return dealt.sortWithinPartitions("path", "first").select("path", "steps").mapInArrow(merge, _SHARD)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, node, path, sizes``.

    ``path`` joins the digests of its turns, ``sizes`` lists the bytes of
    their texts, and ``node`` names the node where it ends.  ``turns`` holds
    ``conv_id, turn, role, text``; turns go by number, null first, and equal
    numbers by digest.  A null role or text counts as empty.  Ids in
    ``conversations`` are included even if they have no turns.  Rows without
    an id take no part.  A conversation takes about 50 bytes a turn in one
    task; texts stay behind.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    steps = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    path = F.unhex(F.array_join(F.transform("steps", lambda step: F.hex(step["digest"])), ""))
    return saved(listed.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("steps.size").alias("sizes"))
                 .withColumn("node", F.unhex(F.md5("path"))), "conversation-paths")


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths``, the empty one included.

    Returns ``node`` (its name), ``conv_id`` (the smallest conversation that
    starts so), ``depth`` in turns, ``parent_conv_id``, ``n_convs`` (how many
    conversations start so), ``n_ends`` (how many end there), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_bytes``: the text that storing each beginning once saves in its
    subtree.  Without conversations there are no nodes.
    """
    spark = paths.sparkSession
    none = F.lit(0).cast("long")
    step = lambda size, ends, first: F.struct(size.alias("size"), ends.alias("ends"), ends.alias("convs"), first.alias("first"),
                                              *(none.alias(name) for name in _STEP[4:]))
    last = F.size("sizes")
    sizes = F.concat(F.array(none), "sizes")
    entries = paths.select("path", F.col("conv_id").alias("first"), F.transform(sizes, lambda size, i: step(
        size, (i == last).cast("long"), F.when(i == last, F.col("conv_id")).otherwise(F.lit(int(_NONE))))).alias("steps"))
    turns = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS)
    levels = []
    while True:
        merged = saved(_shards(entries, shards), "prefix-shards")
        levels.append(merged.where("path is null").select("node", "parent", *_NODE))
        if shards == 1:
            break
        entries = merged.where("path is not null").select("path", F.col("steps")[0]["first"].alias("first"), "steps")
        shards = max(1, shards // FAN_IN)
    nodes = reduce(DataFrame.unionByName, levels)
    upper = reduce(DataFrame.unionByName, levels[1:], levels[0].limit(0)).select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.where("parent is not null").drop("parent_conv_id").join(upper, "parent")
    return nodes.where("parent is null").unionByName(found).drop("parent")


def ending_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of each node where conversations end: the SHA-256 of their ids, in order and joined by commas.

    Ids are joined in ranges first, so that a conversation with very many
    copies reaches the one task that hashes its ids as few rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed = None, None
        row = lambda: pa.RecordBatch.from_pydict({"node": done, "ends_sha256": sums})
        for batch in batches:
            done, sums = [], []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != current:
                    if current is not None:
                        done.append(current)
                        sums.append(hashed.hexdigest())
                    current, hashed = node, hashlib.sha256(ids.encode())
                else:
                    hashed.update(b"," + ids.encode())
            if done:
                yield row()
        if current is not None:
            done, sums = [current], [hashed.hexdigest()]
            yield row()

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = paths.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(ids.alias("ids"))
    return (ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))
