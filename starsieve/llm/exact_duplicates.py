"""Exact duplicates: texts that are equal once runs of white space count as one space.

Two passes over a narrow table of fingerprints.  The first counts fingerprints
in the cells of a Bloom filter; the second tests each fingerprint against the
cells that were hit more than once.  Only fingerprints that may be repeated are
shuffled and grouped, all others pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.tables import bloom_filter, filter_blocks, numbered_rows, with_membership, without_ids, written


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty text."""
    # Single spaces need no change, so the pattern matches only what does.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the smallest id stays.  Null texts count as
    empty, and empty texts are equal to each other.  Rows that repeat an id
    share its decision.  A null id stays only where its whole group has none.
    Other columns are ignored, whatever their names; an empty table gives an
    empty result.
    """
    prints = written(docs.select(F.col(id_col).alias("_id"), F.sha2(normalized(F.col(text_col)), 256).alias("text_sha256")),
                     "fingerprints")
    blocks = filter_blocks(prints.count())
    repeated = bloom_filter(prints.select("text_sha256"), blocks, least=2)
    marked = with_membership(prints, F.col("text_sha256"), repeated, blocks, "_repeated")
    single = marked.where("NOT _repeated").select("_id", "text_sha256", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    several = marked.where("_repeated")
    # Written, so that both sides of the join are plain shuffles and adaptive execution can split a large group.
    groups = written(several.groupBy("text_sha256").agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    grouped = several.join(groups, "text_sha256").select("_id", "text_sha256", "keep_id", "group_size")
    return single.unionByName(grouped).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns: that with the smallest id, and of rows with one id any."""
    rows, row = numbered_rows(docs)
    place = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(row).alias("row"))  # rows without an id come last
    copies = exact_duplicates(rows.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text")
    surplus = written(copies.where("NOT kept").select("place.row"), "exact-copies")
    return without_ids(rows, surplus, row).drop(row)
