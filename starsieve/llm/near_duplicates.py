"""Near duplicates: texts whose word 5-grams overlap by a weighted Jaccard similarity of 0.8 or more.

Each text is a multiset of shingles.  BagMinHash signatures are drawn from
Poisson processes: every shingle has one process per range of weights (0-1,
1-2, 2-4, 4-8, ...), whose points carry a time, a weight and a signature slot.
A point counts for a text if its weight lies below the shingle's count there,
and a slot keeps its earliest point.  Two texts then agree in a slot with
probability equal to their weighted Jaccard similarity.

Texts that agree in a band of slots meet in a bucket.  In each bucket every
text is first compared with the first and the last one, by exact multiset
overlap, and the resulting links are joined into classes.  That settles most
groups of any size at a few comparisons per member.  Where a bucket still holds
several classes, all texts outside its largest class are then compared with
every text of another class, in blocks of bounded size, and classes that turn
out to be linked are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.components import connected_components
from starsieve.llm.tables import numbered_rows, with_ids, without_ids, written
from starsieve.llm.words import Words, mix, ngram_hashes, text_slices, words_of

SHINGLE = 5
THRESHOLD = 0.8
BANDS = 20
ROWS = 4
BLOCK_SHINGLES = 1 << 16  # shingles in a block of texts that are compared with each other at once
_UNIT = 2.0 ** -53


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 44-bit hash of every shingle, sorted; a shorter text is one shingle of all its words."""
    counts = np.bincount(words.text) if len(words.text) else np.zeros(0, np.int64)
    keys = []
    for n, at, hashes in ngram_hashes(words, size):
        text = words.text[at]
        use = (counts[text] == n) | (n == size)
        keys.append((text[use].astype(np.uint64) << np.uint64(44)) | (hashes[use] >> np.uint64(20)))
    key = np.sort(np.concatenate(keys))
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1)


def _uniform(seed: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(seed + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def bag_minhash(text: np.ndarray, item: np.ndarray, weight: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """Signatures (texts x slots) of weighted sets given as parallel arrays; a text without items gets infinities.

    Only points up to a time limit are drawn.  It is set so that nearly always
    every slot has its earliest point by then; texts where one has not are
    drawn again with twice the limit.
    """
    signature = np.full((n_texts, slots), np.inf)
    total = np.bincount(text, weight, n_texts)
    limit = np.full(n_texts, slots * (np.log(slots) + 7.0)) / np.maximum(total, 1)
    pending = total > 0
    while pending.any():
        use = pending[text]
        t, x, w = text[use], item[use], weight[use]
        low, size, level = 0, 1, 0
        while len(t):
            _draw(signature, t, mix(x + np.uint64(level * 0x51ED2701)), w, limit, low, size)
            low, size, level = low + size, max(1, low + size), level + 1
            more = w > low
            t, x, w = t[more], x[more], w[more]
        pending &= ~np.isfinite(signature).all(axis=1)
        limit[pending] *= 2
    return signature


def _draw(signature, text, seed, weight, limit, low, size) -> None:
    """Draw the points of each item's process for weights ``low`` to ``low + size``."""
    # The first gap exceeds the limit for most items of a long text; see it without a logarithm.
    soon = _uniform(seed, 1) >= np.exp(-limit * size)[text]
    text, seed, weight = text[soon], seed[soon], weight[soon]
    time = np.zeros(len(text))
    while len(text):
        time = time - np.log(_uniform(seed, 1)) / size
        keep = time <= limit[text]
        text, seed, weight, time = text[keep], seed[keep], weight[keep], time[keep]
        counts = low + _uniform(seed, 2) * size < weight
        slot = (mix(seed + np.uint64(3)) % np.uint64(signature.shape[1])).astype(np.int64)
        np.minimum.at(signature, (text[counts], slot[counts]), time[counts])
        seed = mix(seed + np.uint64(4))


def _runs(text: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, item) of sorted pairs, and how often each occurs."""
    if not len(text):
        return text, item, text
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])]))
    return text[first], item[first], np.diff(np.append(first, len(text)))


def _sketcher(size: int, bands: int, rows: int):
    def sketch(batches):
        for batch in batches:
            for part in text_slices(batch, "_text"):
                n = part.num_rows
                text, item = shingles(words_of(part.column("_text")), size)
                total = np.bincount(text, minlength=n)
                content = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                for k, sums in enumerate(content):
                    np.add.at(sums, text, mix(item + np.uint64(k << 50)))
                signature = bag_minhash(*_runs(text, item), n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for r in range(rows):
                    key = mix(key + signature[:, :, r])
                some = total > 0
                ends = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("_id"), pa.array(total), pa.array(content[0].view(np.int64)), pa.array(content[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(key[some].reshape(-1).view(np.int64)))],
                    ["id", "n", "content", "content2", "buckets"])

    return sketch


def _shingle_sets(size: int):
    def sets(batches):
        for batch in batches:
            for part in text_slices(batch, "_text"):
                text, item = shingles(words_of(part.column("_text")), size)
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("_id"),
                    pa.array([item[s:e].tobytes() for s, e in zip(bounds, bounds[1:])], pa.binary())], ["id", "items"])

    return sets


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets, each written out with repetitions."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    values = both[np.concatenate([[True], both[1:] != both[:-1]])]
    count = [np.searchsorted(x, values, "right") - np.searchsorted(x, values, "left") for x in (a, b)]
    return np.minimum(*count).sum() / np.maximum(*count).sum()


def _verifier(threshold: float):
    def verify(batches):
        for batch in batches:
            sides = [batch.column(c).to_pylist() for c in ("items_a", "items_b")]
            keep = [overlap(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) >= threshold for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


def _block_comparer(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links between classes, each once, from comparing the texts marked ``probe`` with all of the table."""
        sets = [np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()]
        text = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        names, item = np.unique(np.concatenate(sets), return_inverse=True)
        text, item, count = _runs(text, item)
        first = np.searchsorted(text, np.arange(len(sets) + 1))
        size = np.add.reduceat(count, first[:-1])
        group = table.column("class_id").to_numpy()
        found = set()
        held = np.zeros(len(names), np.int64)
        for i in np.flatnonzero(table.column("probe").to_numpy()):
            own = slice(first[i], first[i + 1])
            held[item[own]] = count[own]
            both = np.add.reduceat(np.minimum(held[item], count), first[:-1])
            held[item[own]] = 0
            near = (both / (size[i] + size - both) >= threshold) & (group != group[i])
            found.update((int(group[i]), other) for other in np.unique(group[near]).tolist())
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def _class_links(members: DataFrame, sets: DataFrame, threshold: float, block_shingles: int) -> DataFrame:
    """Links (a, b) between classes that have similar texts in one bucket; ``members`` are (bucket, id, n, class_id).

    The largest class of a bucket is only compared with the texts of the
    others, so a large group of near copies with a few strangers costs little.
    """
    parts = members.groupBy("bucket", "class_id").agg(F.count("*").alias("texts"), F.sum("n").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
    blocks = lambda shingles: F.ceil(shingles / block_shingles)
    mixed = parts.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum("texts").alias("texts"), F.bit_xor("who").alias("who"),
        F.max_by("class_id", F.struct("n", "class_id")).alias("largest"),
        blocks(F.max("n")).alias("large_blocks"), blocks(F.sum("n") - F.max("n")).alias("other_blocks"))
    # Of up to three texts, all have met as first or last; buckets with the same texts need one comparison.
    mixed = written(mixed.where("classes > 1 AND texts > 3").dropDuplicates(["texts", "who"]), "mixed-buckets")

    in_largest = F.col("class_id") == F.col("largest")
    # Blocks of the other classes come first; each meets itself and every later block.
    own = F.when(in_largest, F.col("other_blocks") + F.pmod(F.xxhash64("id"), "large_blocks")).otherwise(F.pmod(F.xxhash64("id"), "other_blocks"))
    partners = F.col("other_blocks") + F.when(in_largest, 0).otherwise(F.col("large_blocks"))
    placed = members.join(mixed.drop("texts"), "bucket").withColumn("own", own).select(
        "bucket", "id", "class_id", "own", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)).alias("partner"))
    left = F.least("own", "partner")
    return (placed.select("bucket", left.alias("left"), F.greatest("own", "partner").alias("right"), (F.col("own") == left).alias("probe"), "id", "class_id")
            .join(sets, "id").groupBy("bucket", "left", "right").applyInArrow(_block_comparer(threshold), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE,
                    threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: id, class_id (the smallest id of its class of near duplicates), kept.

    Ids are integers.  A document without near duplicates is a class of its
    own, as is one without any word (null, empty or punctuation only) and one
    without an id.  Texts with the same shingles are one text; rows that repeat
    an id share a class.  An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sketches = written(source.mapInArrow(
        _sketcher(size, bands, rows), "id long, n long, content long, content2 long, buckets array<long>"), "sketches")

    worded = sketches.where("n > 0 AND id IS NOT NULL")
    same = ["content", "content2"]
    # Groups are written before they are joined, so that adaptive execution can split the rows of a large one.
    repeated = written(worded.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "repeated")
    copies = written(worded.select("id", *same).join(repeated, same).where("id <> first").select("id", "first").distinct(), "copies")

    texts = worded.join(copies, "id", "left_anti")
    bucketed = texts.select(F.explode("buckets").alias("bucket"), F.struct("id", "n").alias("text"))
    ends = written(bucketed.groupBy("bucket").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low.id < high.id"), "buckets")
    met = written(bucketed.join(ends, "bucket"), "met")
    pairs = written(
        met.select("text", F.explode(F.array("low", "high")).alias("other"))
        .where(F.col("text.id") != F.col("other.id"))
        .where(F.least("text.n", "other.n") >= threshold * F.greatest("text.n", "other.n"))
        .select(F.least("text.id", "other.id").alias("a"), F.greatest("text.id", "other.id").alias("b")).distinct(), "pairs")

    wanted = written(met.select("text.id").distinct(), "paired")
    sets = written(with_ids(source, wanted, "_id").mapInArrow(_shingle_sets(size), "id long, items binary").dropDuplicates(["id"]), "shingles")
    links = (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
             .mapInArrow(_verifier(threshold), "a long, b long"))
    classes = connected_components(written(links, "near-links"))

    members = written(
        met.select("bucket", "text.*").join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("bucket", "id", "n", F.coalesce("component", "id").alias("class_id")), "members")
    merged = connected_components(written(_class_links(members, sets, threshold, block_shingles), "class-links"))
    merged = merged.select(F.col("node").alias("class_id"), F.col("component").alias("merged"))

    return (sketches.select("id").join(copies, "id", "left")
            .withColumn("node", F.coalesce("first", "id")).join(classes, "node", "left")
            .withColumn("class_id", F.coalesce("component", "node")).join(merged, "class_id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("merged", "class_id").alias("class_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("class_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near duplicates, with all its columns: that with the smallest id, and of rows with one id any."""
    rows, row = numbered_rows(docs)
    classes = written(near_duplicates(rows, row, text_col), "near-classes")
    shared = classes.where("NOT kept").select("class_id").distinct()
    members = written(classes.join(shared, "class_id", "left_semi").select(F.col(row).alias("row"), "class_id"), "near-members")
    placed = members.join(rows.select(F.col(row).alias("row"), F.col(id_col).alias("id")), "row")
    first = placed.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")).select("first.row")
    return without_ids(rows, written(members.join(first, "row", "left_anti").select("row"), "near-copies"), row).drop(row)
