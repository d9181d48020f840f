"""The operators applied to a folder of tables; each job takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm.decontamination import benchmark_overlap, with_hit_words
from starsieve.llm.exact_duplicates import exact_duplicates
from starsieve.llm.filter_audit import audit_filters
from starsieve.llm.language_id import fold, identify_languages, language_profiles
from starsieve.llm.license_scan import license_notices
from starsieve.llm.near_duplicates import near_duplicates
from starsieve.llm.nearest_vectors import nearest_vectors
from starsieve.llm.packing import packed_documents
from starsieve.llm.personal_data import find_personal_data
from starsieve.llm.secret_scan import find_secrets
from starsieve.llm.spans import base_spans, count_kind, listed
from starsieve.llm.tables import table_stream
from starsieve.llm.toxicity import learn_lexicon, score_toxicity
from starsieve.llm.warc import archived
from starsieve.session import read_table

AUDIT_BATCHES = 4  # the filter audit reads its state once a batch


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and whether it stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of its group of equal texts, with the group's size."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return with_hit_words(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))


def score_documents_for_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out to judge the scores by."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return score_toxicity(docs, learn_lexicon(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from the profiles."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_profiles(docs.where(fold("doc_id", 3) != 1))
    return identify_languages(docs, profiles).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per known format, and all spans."""
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count_kind("spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(base_spans("spans")), 256).alias("base_sha256"), listed("spans").alias("spans"))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per strict format, and all spans."""
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count_kind("spans", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(base_spans("spans")), 256).alias("base_sha256"), listed("spans").alias("spans"))


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with the labels of the licences they name."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    labels = lambda spans: F.transform(spans, lambda s: s["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    starts = F.transform("phrases", lambda s: s["start"].cast("long"))
    share = F.array_max(F.transform(F.concat("phrases", "notices"), lambda s: s["share"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(labels("phrases")).alias("base_labels"),
        joined(labels(F.concat("phrases", "notices"))).alias("labels"), F.coalesce(share, F.lit(0.0)).alias("score"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record tells after a round trip through normalised archives."""
    return archived(read_table(spark, data_dir, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language at every step of every order of applying them."""
    return audit_filters(table_stream(spark, data_dir, "documents", AUDIT_BATCHES), read_table(spark, data_dir, "labels"))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
