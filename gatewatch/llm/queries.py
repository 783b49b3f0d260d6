"""The corpus operators applied to the tables of a data folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm import (exact_dedup, main_text, near_duplicates, nearest, packing, piece_codec, simhash, surrogates,
                           token_counts, toxicity, url_rules)
from gatewatch.sources.tables import table_path

#: Which parts of the web may be crawled: host, path, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Only for tables of made-up persons; real data needs a secret key of its own.
SURROGATE_KEY = "sample data"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has."""
    return token_counts.token_counts(_table(spark, folder, "documents"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, personal data replaced by surrogates."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key=SURROGATE_KEY)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic, learned from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = lambda doc_id: F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
    tagger = toxicity.fitted_tagger(docs, labels.where(~held_out("doc_id")))
    return toxicity.toxicity(docs, tagger).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most runs of four words."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=85)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    return nearest.nearest_neighbors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.packed_sequences(_table(spark, folder, "documents"), capacity=1024)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be crawled, and by which rule."""
    return url_rules.judged_urls(_table(spark, folder, "pages"), CRAWL_RULES)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return main_text.main_texts(_table(spark, folder, "pages"))


def documents_as_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and the text they decode to."""
    return piece_codec.decoded(piece_codec.encoded(_table(spark, folder, "documents")))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer."""
    found = simhash.simhash_groups(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
