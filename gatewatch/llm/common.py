"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does that on pure ASCII, much faster than ``translate``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def hashed_sample(rows: DataFrame, column: str, size: int) -> DataFrame:
    """Up to ``size`` rows with the smallest hashes of ``column``; the same rows in every run.

    Only the range of hashes that is about to hold twice as many is sorted,
    so that tasks send the driver no more than it keeps.
    """
    share = min(1.0, 2 * size / max(rows.count(), 1))
    digest = F.xxhash64(column)
    few = rows.where(digest <= int(share * 2**64) - 2**63) if share < 1 else rows
    return few.orderBy(digest, column).limit(size)
