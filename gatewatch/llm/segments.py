"""Signatures by which similar sets meet: segments of a partitioned universe.

Sets are grouped into bands by size, so that linked sets lie in the same band
or in neighbouring ones.  Each band has a layout: every element is hashed to
one of its segments.  Two linked sets differ in at most ``limit`` elements,
so by the pigeonhole principle some segments of theirs must be equal, or
differ in one element only.  A layout spends its allowance in one of two ways:

* ``limit + 1 + spare`` segments, looked up as they are.  Linked sets then
  have ``spare + 1`` equal segments at least.  Sorted by size, the largest
  first, the first ``limit + 1`` segments of either set must hold one of
  them, so the small ones, which unrelated sets share by chance, are left out.
* half as many segments, looked up as they are and with each element left out
  in turn, which finds segments that differ in one element.

The second takes one signature per element, but its segments are larger.  A
cost estimate picks one for each band.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from gatewatch.llm.shingles import distinct, mixed

#: What a chance meeting costs against one more signature.
CHANCE_COST = 200


@dataclass(frozen=True)
class Layout:
    number: int
    limit: int
    segments: int
    deletions: bool


@cache
def bands(percent: int, largest: int) -> np.ndarray:
    """The smallest size in each band, up to one beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(100 * starts[-1] // percent + 1)
    return np.array(starts)


@cache
def layout(percent: int, number: int) -> Layout:
    """The layout that sets of band ``number`` share with each other and with the next band's."""
    starts = [1]
    while len(starts) <= number + 1:
        starts.append(100 * starts[-1] // percent + 1)
    largest = starts[number + 1] - 1
    limit = (100 - percent) * (largest + 100 * largest // percent) // (100 + percent)
    spare = -(-(limit + 1) // 8)
    whole, halves = limit + 1 + spare, -(-(limit + 1) // 2)
    cost = lambda signatures, size: signatures * (1 + CHANCE_COST * 4.0 ** -size)
    deletions = cost(largest + halves, largest / halves - 1) < cost(limit + 1, largest / whole)
    return Layout(number, limit, halves if deletions else whole, deletions)


def _signatures(elements: np.ndarray, scattered: np.ndarray, plan: Layout) -> np.ndarray:
    segment = (mixed(elements + np.uint64(plan.number)) % np.uint64(plan.segments)).astype(np.int64)
    sizes = np.bincount(segment, minlength=plan.segments)
    sums = np.zeros(plan.segments, dtype=np.uint64)
    np.add.at(sums, segment, scattered)
    place = np.arange(plan.segments, dtype=np.uint64) + np.uint64(plan.number << 32)
    if plan.deletions:
        left_out = mixed(sums[segment] - scattered + mixed(place[segment]))
        return np.concatenate([mixed(sums + mixed(place)), left_out])
    names = mixed(sums + mixed(place))
    return names[np.lexsort((names, -sizes))[:plan.limit + 1]]


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set; sets with a Jaccard similarity of ``percent`` or more share one.

    Equal sets share all.  Where no other set can be similar enough, the set
    as a whole is its only signature.
    """
    band = int(np.searchsorted(bands(percent, 1 << 40), len(elements), "right")) - 1
    plans = [layout(percent, number) for number in (band - 1, band) if number >= 0]
    whole = mixed(np.array([mixed(elements).sum(dtype=np.uint64)]) + np.uint64(len(elements)))
    scattered = mixed(elements ^ np.uint64(0x5BF03635))
    found = [_signatures(elements, scattered, plan) for plan in plans if plan.limit]
    return distinct(np.concatenate([whole, *found]))
