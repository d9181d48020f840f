"""How quality filters overlap: what each removes at every place in every order of applying them.

Documents are read as a file stream, all files in micro-batches.  Each batch
turns its documents into bits, one per filter that they fail, and adds them to
counters per part of the corpus.  Whether a text repeats one with a smaller id
is only known from the whole table, so a keyed state remembers for every text
the smallest id so far.  When a smaller one arrives, the earlier holder's bits
are retracted from the counters and counted again as those of a repeated text.

State and counters are Parquet folders with one part per batch.  A batch that
runs again after a failure replaces its own part and reads only earlier ones.
All orders are then worked out from the counters, a few rows per part.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.tables import written
from starsieve.session import work_path

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 3
MARKUP = "[#$%&*|]"

_TEXT = ["text1", "text2"]
_ROW = "text1 long, text2 long, doc_id long, part string, fails int, quality int, toxic int, n long"
_COUNTS = "part string, fails int, documents long, good long, toxic long"


def words_of(text: Column) -> Column:
    """The runs of other characters between white space, as an array; plain replacements are much faster than a pattern."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text with these words fails.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over
    3 % of the characters are capital letters A-Z.  D: holds a character of
    ``#$%&*|``.
    """
    failures = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(MARKUP),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))


class FailureCounts:
    """Counters per part and set of failed filters, kept up to date batch by batch under ``root``."""

    def __init__(self, labels: DataFrame, root: str):
        spark = labels.sparkSession
        self.root = root
        self.labels = written(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
            F.max((F.col("quality") == 1).cast("int")).alias("quality"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")), "labels")
        for name, schema in (("first", _ROW), ("counts", _COUNTS)):  # so that the first batch finds a table
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}/batch=-1")

    def _earlier(self, name: str, schema: str, batch_id: int) -> DataFrame:
        spark = self.labels.sparkSession
        return spark.read.schema(f"{schema}, batch int").parquet(f"{self.root}/{name}").where(F.col("batch") < batch_id).drop("batch")

    def add(self, docs: DataFrame, batch_id: int) -> None:
        text = F.coalesce("text", F.lit(""))
        split = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words_of(text).alias("words"))
        rows = split.select(
            F.xxhash64("text").alias("text1"), F.xxhash64(F.lit(1), "text").alias("text2"), "doc_id", "part",
            text_failures(F.col("text"), F.col("words")).alias("fails"))
        seen = written(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).join(self.labels, "doc_id", "left").select(
            *_TEXT, "doc_id", "part", "fails", F.coalesce("quality", F.lit(0)).alias("quality"), F.coalesce("toxic", F.lit(0)).alias("toxic"), "n"), "seen")

        state = self._earlier("first", _ROW, batch_id)
        none = F.lit(None).cast("long")
        smallest = (state.select(*_TEXT, F.col("doc_id").alias("old"), none.alias("new"))
                    .union(seen.where("doc_id IS NOT NULL").select(*_TEXT, none, "doc_id"))
                    .groupBy(*_TEXT).agg(F.min("old").alias("old"), F.min("new").alias("new")))
        led = written(smallest.where("new <= coalesce(old, new)"), "led")
        arrived = seen.join(led.select(*_TEXT, F.col("new").alias("doc_id")), [*_TEXT, "doc_id"])
        retracted = state.join(led.where("new < old").select(*_TEXT, F.col("old").alias("doc_id")), [*_TEXT, "doc_id"])
        arrived.write.mode("overwrite").parquet(f"{self.root}/first/batch={batch_id}")

        # Every row with an id counts as a repeated text, but for those that hold their text's smallest id.
        is_repeat = F.when(F.col("doc_id").isNotNull(), REPEATED).otherwise(0)
        moved = arrived.withColumn("sign", F.lit(1)).unionByName(retracted.withColumn("sign", F.lit(-1)))
        changes = (seen.select("part", (F.col("fails") + is_repeat).alias("fails"), "quality", "toxic", "n")
                   .union(moved.select("part", "fails", "quality", "toxic", F.col("n") * F.col("sign")))
                   .union(moved.select("part", F.col("fails") + REPEATED, "quality", "toxic", -F.col("n") * F.col("sign"))))
        self._sums(changes.withColumnRenamed("n", "documents").withColumn("good", F.col("quality") * F.col("documents"))
                   .withColumn("toxic", F.col("toxic") * F.col("documents"))).write.mode("overwrite").parquet(f"{self.root}/counts/batch={batch_id}")

    @staticmethod
    def _sums(changes: DataFrame) -> DataFrame:
        return changes.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])

    def table(self) -> DataFrame:
        """The counters after all batches so far: part, fails, documents, good, toxic."""
        return self._sums(self.labels.sparkSession.read.schema(f"{_COUNTS}, batch int").parquet(f"{self.root}/counts"))


def filter_steps(counts: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part; ``counts`` are (part, fails, documents, good, toxic)."""
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [(order, i + 1, bit[name], sum(bit[earlier] for earlier in order[:i]))
             for order in map("".join, itertools.permutations(FILTERS)) for i, name in enumerate(order)]
    literal = "array({})".format(", ".join(f"struct('{order}' AS filter_order, {step} AS step, {own} AS own, {before} AS before)" for order, step, own, before in steps))
    rows = counts.select("*", F.explode(F.expr(literal)).alias("at")).select("*", "at.*")
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    fails_own, fails_before = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0
    total = lambda condition, value="documents": F.sum(F.when(condition, F.col(value)).otherwise(0))
    # Of all orders, those in which a filter comes first among the ones a document fails are an equal share each.
    share = F.col("documents") * (len(steps) // len(FILTERS) / F.greatest(F.bit_count("fails"), F.lit(1))).cast("long")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails_own & ~fails_before).alias("kept"), total(fails_own & ~fails_before).alias("removed"),
        total(fails_own & fails_before).alias("redundant"), total(fails == own).alias("unique_fails"),
        total(fails_own & ~fails_before, "good").alias("good_lost"), total(fails_own & ~fails_before, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails_own, share).otherwise(0)).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, root: str | None = None) -> DataFrame:
    """One row per part, order and step of the filters A to E, for a stream of documents (doc_id, text, lang).

    The stream is read to its present end.  ``root`` keeps its state; give the
    same folder again to go on with files that have arrived since.  A null text
    counts as empty, and a null language as the part with an empty name.  A
    text is repeated (filter E) if a smaller id has the same; rows without an id
    neither are repeats nor make any.  Rows that repeat id and text each count.
    ``labels`` (doc_id, quality, toxic) may cover any of the documents.  An
    empty table has no parts.
    """
    root = root or work_path(docs.sparkSession, "filter-audit")
    counts = FailureCounts(labels, root)
    query = docs.writeStream.foreachBatch(counts.add).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return filter_steps(counts.table())
