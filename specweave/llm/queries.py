"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specweave.llm import (
    codebooks, contamination, embeddings, licenses, lines, neighbours, packing, secrets, simhash, suffixes, toxicity, warc,
)
from specweave.llm.stages import written
from specweave.sources.tables import load
from specweave.storage import work_dir


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest,
    and whether its record holds the payload or refers to an equal page."""
    manifest = warc.write_archives(load(spark, tables_dir, "pages"), work_dir(spark, "archives"))
    return warc.read_archives(manifest).drop("payload")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return embeddings.near_duplicate_vectors(load(spark, tables_dir, "embeddings"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth of ids."""
    docs = load(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(toxicity.labelled_sample(docs, load(spark, tables_dir, "labels")))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    return secrets.scan_secrets(load(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(load(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(load(spark, tables_dir, "documents"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.find_licenses(load(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return contamination.contained_items(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines that no earlier line resembles, and how many went."""
    return lines.drop_repeated_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return suffixes.repeated_passages(load(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code of 16 bytes and its error, with the errors of its label."""
    vectors = load(spark, tables_dir, "embeddings")
    books = codebooks.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = written(codebooks.encode(vectors, books, keep=["vec_id", "label"]), "vector_codes")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of each whose id is divisible by 20."""
    vectors = load(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
