"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
writes it to the shared checkpoint folder and reads it back for the next
stage, so a lost executor never costs more than the stage it was in.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.exact_dedup import without_exact_duplicates
from gatewatch.llm.near_duplicates import near_duplicate_groups
from gatewatch.llm.packing import packed_sequences
from gatewatch.llm.surrogates import with_surrogates
from gatewatch.llm.toxicity import fitted_tagger, without_toxic
from gatewatch.session import saved
from gatewatch.sources.tables import table_path

#: Setting with the secret key of the surrogates; the default is for sample data only.
KEY_SETTING, SAMPLE_KEY = "spark.gatewatch.surrogateKey", "sample data"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose chance of being toxic is below 0.3, learned from the folder's labels."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return without_toxic(docs, fitted_tagger(docs, labels), least=0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares most runs of five words."""
    # An id may stand for several texts, so each row has a key of its own.  Rows
    # travel as one column, so that none of their names can clash.
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    keyed = docs.select(key.alias("key"), "doc_id", "text", F.struct(*docs.columns).alias("row"))
    groups = near_duplicate_groups(keyed, width=5, percent=80, id_column="key")
    linked = saved(groups.where("doc_id != component_id").select(F.col("doc_id").alias("key"), "component_id").distinct(), "near-copies")
    members = linked.unionByName(linked.select(F.col("component_id").alias("key"), "component_id").distinct())
    first = (members.join(keyed.select("key", "doc_id"), "key").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key"))
    copies = members.select("key").join(first, "key", "left_anti")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by surrogates."""
    written = with_surrogates(docs.select("text", F.struct(*docs.columns).alias("row")), spark.conf.get(KEY_SETTING, SAMPLE_KEY))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return written.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 1024 tokens."""
    return packed_sequences(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
