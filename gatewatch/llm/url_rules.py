"""Allow and block rules for web addresses, held as a sorted array of digests.

The 64-bit xxhash of every rule goes into one sorted array, beside the rules
themselves.  Spark ships both files to each executor once, where all Python
workers map the same memory.  An address is tested by looking up the digests
of its host's suffixes joined with its path's prefixes, a whole batch in one
binary search; a hit counts only if the stored rule is the same text.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rule = tuple[str, str, str]  # host, path, verdict


class RuleTable:
    """Rules in digest order, read from memory-mapped files whose paths begin with ``prefix``."""

    def __init__(self, prefix: str):
        self.digests, self.ends, self.text, self.verdicts, lengths = (
            np.load(f"{prefix}-{name}.npy", mmap_mode="r")
            for name in ("digests", "ends", "text", "verdicts", "path-lengths"))
        self.path_lengths = lengths.tolist()

    @staticmethod
    def write(rules: Iterable[Rule], prefix: str) -> list[str]:
        """Write the files and return their paths; of rules with the same host and path the last one counts."""
        verdicts = {host.lower() + path: verdict for host, path, verdict in rules}
        rows = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict) for rule, verdict in verdicts.items())
        columns = {
            "digests": np.array([r[0] for r in rows], dtype=np.uint64),
            "ends": np.cumsum([0, *(len(r[1]) for r in rows)]),
            "text": np.frombuffer(b"".join(r[1] for r in rows) or b" ", dtype=np.uint8),
            "verdicts": np.array([r[2] for r in rows], dtype="U16"),
            "path-lengths": np.array(sorted({len(path) for _, path, _ in rules}), dtype=np.int64),
        }
        for name, values in columns.items():
            np.save(f"{prefix}-{name}.npy", values)
        return [f"{prefix}-{name}.npy" for name in columns]

    def _rule(self, place: int) -> bytes:
        return self.text[self.ends[place]:self.ends[place + 1]].tobytes()

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """The longest rule that fits each address, and its verdict."""
        owners, candidates = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            starts = [0, *(at + 1 for at, char in enumerate(host) if char == ".")]
            prefixes = [path[:n] for n in self.path_lengths if n <= len(path)]
            candidates += [host[start:] + prefix for start in starts for prefix in prefixes]
            owners += [i] * (len(candidates) - len(owners))
        best: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        digests = np.array([xxhash.xxh64_intdigest(c) for c in candidates], dtype=np.uint64)
        first = np.searchsorted(self.digests, digests, "left")
        after = np.searchsorted(self.digests, digests, "right")
        for k in np.flatnonzero(after > first):
            rule, owner = candidates[k], owners[k]
            for place in range(first[k], after[k]):  # more than one if digests collide
                if self._rule(place) == rule.encode() and len(rule) > len(best[owner][0] or ""):
                    best[owner] = rule, str(self.verdicts[place])
        return best


def _shipped(spark: SparkSession, rules: list[Rule]) -> str:
    """Have Spark copy the rule files to every executor; returns how their names begin there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    for path in RuleTable.write(rules, os.path.join(tempfile.mkdtemp(), name)):
        spark.sparkContext.addFile(path)
    return name


def judged_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """One row per page: host, path, the rule that decides and its verdict.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path follows it up to ``?``, ``#`` or
    the end.  Both are empty for a null url and one without ``://``.  A rule
    fits its host and all subdomains if the path starts with the rule's; the
    longest one decides.  Where none fits, ``rule`` is null and ``default``
    the verdict.

    Returns ``page_id, host, path, rule, verdict``.
    """
    name = _shipped(pages.sparkSession, rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = RuleTable(SparkFiles.get(name))
        for batch in batches:
            found = table.longest(batch["host"].tolist(), batch["path"].tolist())
            yield batch.assign(rule=[rule for rule, _ in found],
                               verdict=[verdict or default for _, verdict in found])

    url = F.coalesce(F.col(url_column), F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select(F.col(id_column).cast("string").alias("page_id"), host.alias("host"), part(2).alias("path"))
    judged = parts.mapInPandas(judge, "page_id string, host string, path string, rule string, verdict string")
    return judged.withColumn("page_id", F.col("page_id").cast(pages.schema[id_column].dataType))
