"""Order-dependent helpers: previous row and running count per key.

Both are expressed with window functions partitioned by the caller's key,
so rows of one key meet in one task after a single shuffle and the sort
runs inside that task.  For a key that may hold a large share of all rows
(one gateway sending a third of the traffic), :func:`running_count` can
split the key into ordered buckets: counts are taken per bucket in
parallel, bucket offsets come from a small per-key prefix sum over bucket
totals, and the two are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other, as the keys of
    a window or grouping do."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[F.col(c) for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    previous: Sequence[str] = (), following: Sequence[str] = (),
                    bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` for ``c`` in ``previous`` and ``next_<c>`` for ``c``
    in ``following``: values on the key's previous and next row in ``order``
    (which must be unique per key).

    Without ``bucket`` this is ``lag``/``lead`` over the key.  With
    ``bucket`` (non-decreasing along ``order`` within a key) rows are
    windowed per (key, bucket) in parallel; the first and last row of each
    bucket take their neighbour from the adjacent non-empty bucket of the
    key, found by one window over a small per-bucket summary of first and
    last rows, joined back once.
    """
    prev_cols = [(c, f"prev_{c}") for c in previous]
    next_cols = [(c, f"next_{c}") for c in following]
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        for c, name in prev_cols:
            df = df.withColumn(name, F.lag(c).over(w))
        for c, name in next_cols:
            df = df.withColumn(name, F.lead(c).over(w))
        return df
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    for c, name in prev_cols:
        b = b.withColumn(name, F.lag(c).over(w))
    for c, name in next_cols:
        b = b.withColumn(name, F.lead(c).over(w))
    b = (b.withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull())
          .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    ordering = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    head = F.struct(*ordering, *[F.col(c).alias(f"_v_{c}") for c, _ in next_cols])
    tail = F.struct(*ordering, *[F.col(c).alias(f"_v_{c}") for c, _ in prev_cols])
    edges = b.groupBy(*keys, "_bucket").agg(F.min(head).alias("_head"), F.max(tail).alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    edges = edges.select(*keys, "_bucket", F.lag("_tail").over(wb).alias("_before"),
                         F.lead("_head").over(wb).alias("_after"))
    joined = join_null_safe(b, edges, [*keys, "_bucket"], "left")
    for c, name in prev_cols:
        joined = joined.withColumn(name, F.when(F.col("_is_first"), F.col("_before")[f"_v_{c}"])
                                   .otherwise(F.col(name)))
    for c, name in next_cols:
        joined = joined.withColumn(name, F.when(F.col("_is_last"), F.col("_after")[f"_v_{c}"])
                                   .otherwise(F.col(name)))
    return joined.drop("_bucket", "_is_first", "_is_last", "_before", "_after")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the key's previous row."""
    return with_neighbours(df, keys, order, previous=columns, bucket=bucket)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Add ``next_<c>`` for each column: its value on the key's next row."""
    return with_neighbours(df, keys, order, following=columns, bucket=bucket)


def seq_bucket(seq: str = "seq", width: int = 1 << 16) -> Column:
    """Ordered buckets of a sequence number, ``width`` numbers each."""
    return F.floor(F.col(seq) / F.lit(width))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  name: str = "count", bucket: Column | None = None,
                  counted: Column | None = None) -> DataFrame:
    """Add ``name``: rows of the key up to and including this one, in order.

    ``order`` must be unique within a key.  With ``counted`` (a boolean
    column), only rows where it is true are counted, but every row gets the
    count reached at its position.

    With ``bucket`` (a column that never decreases along ``order`` within a
    key, such as the hour of an arrival time) the count is computed in two
    levels, so that one hot key is spread over many tasks: a running count
    inside each (key, bucket), then an offset per bucket from a prefix sum
    over the per-bucket totals of the key.  The bucket totals are read from
    the same shuffled rows (Spark reuses the exchange), so the input is
    scanned once.
    """
    weight = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(name, F.sum(weight).over(w).cast("bigint"))
    b = df.withColumn("_bucket", bucket).withColumn("_w", weight)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_in_bucket", F.sum("_w").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    totals = b.groupBy(*keys, "_bucket").agg(F.max("_in_bucket").alias("_bucket_rows"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket",
                            F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"))
    joined = join_null_safe(b, offsets, [*keys, "_bucket"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_in_bucket")).cast("bigint")).drop(
        "_bucket", "_w", "_in_bucket", "_offset")


def with_latest(rows: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, rank: Sequence[str],
                value: str) -> DataFrame:
    """Add ``value`` of the key's latest fact up to each row's time ``at``,
    however old; of facts at one time the highest ``rank`` counts.  A null
    key matches nothing.

    Rows and facts meet per key and day, so that a busy key is spread over
    many tasks.  What a day inherits comes from a summary with one fact per
    key and day.
    """
    known = facts.dropna(subset=[*keys, at])
    both = known.select(*keys, at, F.struct(at, *rank, value).alias("_fact"), F.lit(False).alias("_is_row")).unionByName(
        rows.withColumn("_is_row", F.lit(True)), allowMissingColumns=True).withColumn("_day", F.to_date(at))
    so_far = Window.partitionBy(*keys, "_day").orderBy(at, "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    inherited = both.groupBy(*keys, "_day").agg(F.max("_fact").alias("_last")).select(
        *keys, "_day", F.max("_last").over(earlier_days).alias("_inherited"))
    found = both.withColumn("_latest", F.max("_fact").over(so_far)).filter("_is_row").join(
        inherited, [*keys, "_day"], "left")
    return found.select(*rows.columns, F.coalesce("_latest", "_inherited")[value].alias(value))
