"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of fixed size.  The distinct blocks are sorted
and numbered, so that a block becomes an integer name.  Neighbouring names
are then paired and the distinct pairs numbered in the same way, until one
name is left for each document.  Two documents have the same name exactly
if their texts are equal: no name ever rests on a hash alone.

A block's bytes travel over the network once, after each task has merged its
own repeats, so a text that a third of the corpus shares costs no more than
any other.  Everything after that moves integers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.llm.common import ascii_lower
from gatewatch.session import saved

BLOCK_BYTES = 16384
#: Names are numbered within this many slices of the sort order, each by its own task.
SLICES = 4096


def _numbered(distinct: DataFrame, order: list[str], slice_: Column) -> DataFrame:
    """Add ``name``: an integer from 1 that follows the order of the columns within each slice."""
    in_slice = Window.partitionBy("slice").orderBy(*order)
    return (distinct.withColumn("slice", slice_)
            .withColumn("name", F.col("slice") * F.lit(1 << 40) + F.row_number().over(in_slice))
            .drop("slice"))


def _block_names(blocks: DataFrame) -> DataFrame:
    """``(key, bytes, name)`` of each distinct block; ``bytes`` only where blocks share a key."""
    variants = blocks.groupBy("key").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    each = variants.select("key", (F.size("blocks") > 1).alias("shared"),
                           F.posexplode("blocks").alias("variant", "block"))
    narrow = each.select("key", "variant", F.when(F.col("shared"), F.col("block")).alias("bytes"))
    return saved(_numbered(narrow, ["key", "variant"], F.shiftrightunsigned("key", 52)).drop("variant"),
                 "block-names")


def _with_pair_names(pairs: DataFrame) -> DataFrame:
    """Add the integer name of each ``(left, right)``."""
    distinct = pairs.select("left", "right").distinct()
    names = _numbered(distinct, ["left", "right"], F.pmod(F.xxhash64("left", "right"), F.lit(SLICES)))
    return pairs.join(names, ["left", "right"]).drop("left", "right")


def document_names(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES, key_bits: int = 64) -> DataFrame:
    """``row, doc_id, sha256, level, name`` of each row; equal ``(level, name)`` mean equal texts.

    ``key_bits`` is the width of the hash that brings equal blocks together;
    results don't depend on it.
    """
    text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    # An empty text still has one, empty, block.
    count = F.greatest(F.ceil(F.octet_length("data") / block_bytes), F.lit(1)).cast("int")
    cut = docs.select(F.col(id_column).alias("doc_id"), text.cast("binary").alias("data")).withColumn("blocks", count)

    def exploded(df: DataFrame, *columns: str) -> DataFrame:
        pieces = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                             lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))
        key = F.shiftrightunsigned(F.xxhash64("block"), 64 - key_bits) if key_bits < 64 else F.xxhash64("block")
        return df.select(*columns, F.posexplode(pieces).alias("place", "block")).withColumn("key", key)

    names = _block_names(exploded(cut))
    rows = exploded(cut.withColumns({"row": F.monotonically_increasing_id(), "sha256": F.sha2("data", 256)}),
                    "row", "doc_id", "sha256", "blocks")
    named = rows.drop("block").join(names.filter("bytes is null").drop("bytes"), "key").drop("key")
    shared = names.filter("bytes is not null")
    if not shared.isEmpty():
        found = rows.join(shared, (rows.key == shared.key) & (rows.block == shared.bytes))
        named = named.unionByName(found.select(*named.columns))
    current = saved(named, "named-blocks")

    final = ["row", "doc_id", "sha256", "level", "name"]
    done = [current.filter("blocks = 1").withColumn("level", F.lit(0)).select(*final)]
    longest = current.agg(F.max("blocks")).first()[0] or 1
    for level in range(1, (longest - 1).bit_length() + 1):
        place = F.shiftright("place", 1).alias("place")
        second = F.col("place") % 2 == 1
        pairs = (current.filter("blocks > 1").groupBy("row", "doc_id", "sha256", "blocks", place)
                 .agg(F.max(F.when(~second, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(0)).alias("right")))
        halved = F.ceil(F.col("blocks") / 2).cast("int")
        current = saved(_with_pair_names(pairs).withColumn("blocks", halved), "named-pairs")
        done.append(current.filter("blocks = 1").withColumn("level", F.lit(level)).select(*final))
    return reduce(DataFrame.unionByName, done)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     block_bytes: int = BLOCK_BYTES, key_bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal if identical after lower-casing A-Z; a null text counts
    as empty.  Of each group the row with the largest id stays (a null id is
    smaller than any other); of repeated rows with that id, exactly one.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    named = document_names(docs, id_column, text_column, block_bytes, key_bits)
    best = F.max(F.struct("doc_id", "row")).alias("best")
    groups = named.groupBy("level", "name").agg(best, F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that repeat both id and text can't be told apart by a key, so these
    alone are merged by it.
    """
    stays = (exact_duplicates(docs, id_column, text_column).groupBy("doc_id", "text_sha256")
             .agg(F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated")).filter("kept"))
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_column), F.lit(""))).cast("binary"), 256)
    # The row travels as one column, so that no name of its own can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), digest.alias("digest"))
    found = rows.join(stays, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256")))
    once = found.filter("not repeated")
    merged = found.filter("repeated").dropDuplicates(["id", "digest"])
    return once.unionByName(merged).select("row.*")
