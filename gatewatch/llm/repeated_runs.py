"""Finds stretches of a text that repeat themselves, such as a looping crawl or a stuck generator.

A run is a stretch of words with period ``q``: words ``q`` apart are equal.
Runs of each text come from the suffix automaton of its words.  The suffix
links form a tree in which the path from the root to a prefix holds all its
suffixes.  Word after word, that path is given the position of the word, by
an access as in link-cut trees: paths are kept as splay trees, so one access
meets a few old paths instead of many states.  Where an old path ends, the
longest suffix that last ended at its position is known.  If that suffix is
longer than the distance between both ends, the text repeats there with the
distance as its period.

Only words that take part in a repeated group of words can lie in a run, so
the automaton is built for stretches of such words alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FACTORS = np.random.default_rng(13).integers(1, 2**62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
#: Texts leave a task in batches of about this many bytes.
BATCH_BYTES = 16 << 20


def _stretches(words: list[bytes], least: int, times: int) -> list[tuple[int, int]]:
    """Stretches of words that may hold runs, as ``(start, end)``.

    All but the first period of a run repeats at a distance of one period.
    So does every group of ``width`` words that starts there, which leaves no
    word of the run outside such groups.
    """
    width = min(64, max(1, (least - least // times) // 2))
    count = len(words) - width + 1
    if len(words) < least or count < 2:
        return []
    numbers = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    groups = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        groups += numbers[i:i + count] * _FACTORS[i]
    order = np.argsort(groups, kind="stable")
    equal = np.flatnonzero(groups[order[1:]] == groups[order[:-1]])
    if not len(equal):
        return []
    near = np.full(count, len(words))  # distance to the nearest equal group
    before, after = order[equal], order[equal + 1]
    near[after] = after - before
    near[before] = np.minimum(near[before], after - before)
    reach = len(words)
    while True:
        starts = np.flatnonzero(near <= reach // times)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + width, -1)
        bounds = np.flatnonzero(np.diff(np.cumsum(edges)[:-1] > 0, prepend=False, append=False)).reshape(-1, 2)
        bounds = bounds[bounds[:, 1] - bounds[:, 0] >= least]
        longest = int((bounds[:, 1] - bounds[:, 0]).max()) if len(bounds) else 0
        if longest == reach or not longest:
            return [tuple(b) for b in bounds.tolist()]
        reach = longest  # no period is longer than the longest stretch allows


def _automaton(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton: length of each state's longest word, its suffix link, and the state of each prefix."""
    following, longest, link, prefixes = [{}], [0], [-1], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        following.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if longest[target] != longest[at] + 1:
                part = len(longest)  # the shorter words of the target get a state of their own
                longest.append(longest[at] + 1)
                following.append(dict(following[target]))
                link.append(link[target])
                link[target] = part
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = part
                    at = link[at]
                target = part
            link[state] = target
        prefixes.append(state)
        last = state
    return longest, link, prefixes


def _runs_within(words: list[bytes], least: int, times: int) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of ``least`` words and ``times`` periods or more."""
    longest, link, prefixes = _automaton(words)
    # A suffix that repeats too few words can't show a run, and neither can those above it.
    enough = least - least // times
    up = [parent if longest[parent] >= enough else 0 for parent in link]
    left, right, seen = [0] * len(up), [0] * len(up), [-1] * len(up)
    found = {}

    def rotate(x: int, parent: int) -> None:
        above = up[parent]
        if left[parent] == x:
            left[parent], right[x] = right[x], parent
            if left[parent]:
                up[left[parent]] = parent
        else:
            right[parent], left[x] = left[x], parent
            if right[parent]:
                up[right[parent]] = parent
        if left[above] == parent:
            left[above] = x
        elif right[above] == parent:
            right[above] = x
        up[parent], up[x] = x, above

    for place, x in enumerate(prefixes):
        if longest[x] < enough:
            continue
        below = 0
        while x:
            parent = up[x]
            while left[parent] == x or right[parent] == x:  # splay x to the top of its path
                above = up[parent]
                if left[above] == parent or right[above] == parent:
                    rotate(*((parent, above) if (left[above] == parent) == (left[parent] == x) else (x, parent)))
                    seen[x] = seen[above]
                else:
                    seen[x] = seen[parent]
                rotate(x, up[x])
                parent = up[x]
            before = seen[x]
            if right[x]:
                seen[right[x]] = before  # what lies deeper stays a path of its own
            right[x] = below
            if before >= 0:
                period, length = place - before, longest[x] + place - before
                if length >= least and length >= times * period:
                    found[place - length + 1, period] = length
            below, x = x, parent
        seen[below] = place
    return [(start, length, period) for (start, period), length in found.items()]


def runs_of(words: list[bytes], least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a text, by start and period.

    A run has at least ``least`` words and ``times`` (3 or more) periods;
    its period is the smallest it has, and no word beside it continues it.
    """
    return sorted(((start + first, length, period) for first, end in _stretches(words, least, times)
                   for start, length, period in _runs_within(words[first:end], least, times)),
                  key=lambda run: (run[0], run[2]))


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 24,
                  times: int = 3) -> DataFrame:
    """One row per row of ``docs``: the runs of its text, and the text with each run cut to its first period.

    Words are separated by spaces, tabs and line ends.  ``runs`` lists the
    start (a word's number from 0), length and period, in words, of every
    run of at least ``least`` words and ``times`` periods, by start and
    period.  ``collapsed`` holds the words that stay, joined by single
    spaces.  A null or empty text has no runs and an empty ``collapsed``.
    Rows that repeat an id, or have none, are each treated by themselves.

    Returns ``doc_id, runs, collapsed``.
    """
    if times < 3 or least < times:
        raise ValueError("runs need three periods and as many words at least")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, runs, texts = 0, 0, [], []
            for row, text in enumerate(batch.column(1), 1):
                words = (text.as_py() or b"").split()
                runs.append(runs_of(words, least, times))
                texts.append(b" ".join(_kept(words, runs[-1]) if runs[-1] else words))
                size += len(texts[-1])
                if size >= BATCH_BYTES or row == batch.num_rows:
                    listed = [[dict(zip(("start", "length", "period"), run)) for run in each] for each in runs]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, row - start), pa.array(listed, _ARROW_RUNS), pa.array(texts, pa.binary())],
                        ["doc_id", "runs", "collapsed"])
                    start, size, runs, texts = row, 0, [], []

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    found = rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUN_TYPE}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
