"""Benchmark decontamination: find and remove benchmark passages in training documents.

Every run of 13 words of a benchmark item is a window; an item of fewer words
is one window.  The windows' hashes are broadcast, each document's word runs
are looked up in them, and hits are verified word by word.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.tables import numbered_rows, without_ids, written
from starsieve.llm.words import Words, ngram_hashes, text_slices, words_of

WINDOW = 13
BLOCK_BYTES = 2 << 20  # benchmark text per broadcast


class WindowIndex:
    """The distinct windows of some benchmark items, found by hash and compared by words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = words_of(pa.array([text for _, text in items], pa.string()))
        bounds = np.searchsorted(words.text, np.arange(len(items) + 1))
        sizes = np.diff(bounds)
        self.vocabulary: dict[bytes, int] = {}
        self.words = np.array([self.vocabulary.setdefault(words.word(i), len(self.vocabulary)) for i in range(len(words.text))], np.int64)
        self.by_length = {}
        self.longest = window
        for n, at, hashes in ngram_hashes(words, window):
            item = words.text[at]
            whole = (sizes[item] == n) | (n == window)
            owners = defaultdict(set)
            where = {}
            for h, i, owner in zip(hashes[whole].tolist(), at[whole].tolist(), item[whole].tolist()):
                key = (h, self.words[i:i + n].tobytes())
                where.setdefault(key, i)
                owners[key].add(items[owner][0])
            if where:
                keys = sorted(where)
                known = np.array([h for h, _ in keys], np.uint64)
                seen = np.zeros(1 << 20, bool)
                seen[(known & np.uint64(len(seen) - 1)).astype(np.int64)] = True
                self.by_length[n] = known, np.array([where[k] for k in keys]), [sorted(owners[k]) for k in keys], seen

    def hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[list[str]]]]:
        """Per window length: the length, starts of verified occurrences, the window of each, and the windows' items."""
        for n, at, hashes in ngram_hashes(words, self.longest):
            if n not in self.by_length:
                continue
            known, where, owners, seen = self.by_length[n]
            likely = seen[(hashes & np.uint64(len(seen) - 1)).astype(np.int64)]
            at, hashes = at[likely], hashes[likely]
            window = np.searchsorted(known, hashes)
            while len(at):
                same = window < len(known)
                same[same] = known[window[same]] == hashes[same]
                at, hashes, window = at[same], hashes[same], window[same]
                if not len(at):
                    break
                covered, place = np.unique(at[:, None] + np.arange(n), return_inverse=True)
                ids = np.array([self.vocabulary.get(words.word(i), -1) for i in covered])[place.reshape(-1, n)]
                equal = (ids == self.words[where[window][:, None] + np.arange(n)]).all(axis=1)
                yield n, at[equal], window[equal], owners
                # A hash may stand for several windows: try the next one for what differs.
                at, hashes, window = at[~equal], hashes[~equal], window[~equal] + 1


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of bounded size, streamed to the driver one partition at a time."""
    block, size = [], 0
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit("")))
    for name, text in items.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: id, n_words, spans (first word, end) inside benchmark windows, items they stem from.

    Null and empty texts have no words; items without words match nothing.  An
    item without id counts as one with an empty id, and items that repeat an id
    are one.  Every row gets a row, whether its id is null or repeated.  A
    benchmark over ``block_bytes`` is searched in blocks, whose spans are then
    merged by row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    blocks = _item_blocks(benchmark, item_id_col, item_text_col, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is not None:
        docs, row = numbered_rows(docs)
        docs = docs.select(F.struct("_id", row).alias("_id"), "_text")
    kind = docs.schema["_id"].dataType.simpleString()
    search = lambda items: docs.mapInArrow(
        _scanner(spark.sparkContext.broadcast(WindowIndex(items, window))),
        f"_id {kind}, n_words long, spans array<array<long>>, items array<string>")
    found = search(first)
    if second is not None:
        for items in itertools.chain([second], blocks):
            found = found.unionByName(search(items))
        found = found.groupBy("_id", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).withColumn("_id", F.col("_id._id"))
    return found.withColumnRenamed("_id", id_col)


def _scanner(index):
    def scan(batches):
        for batch in batches:
            for part in text_slices(batch, "_text"):
                words = words_of(part.column("_text"))
                bounds = np.searchsorted(words.text, np.arange(part.num_rows + 1))
                edge = np.zeros(len(words.text) + 1, np.int64)
                items = defaultdict(set)
                for n, at, window, owners in index.value.hits(words):
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + n, -1)
                    pairs = np.unique(np.stack([words.text[at], window]), axis=1)
                    for text, w in pairs.T.tolist():
                        items[text].update(owners[w])
                spans = defaultdict(list)
                inside = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
                starts = np.flatnonzero(inside[1:] & ~inside[:-1])
                ends = np.flatnonzero(inside[:-1] & ~inside[1:])
                for s, e in zip(starts.tolist(), ends.tolist()):
                    # A run of hit words may cross from one text to the next.
                    while s < e:
                        text = int(words.text[s])
                        stop = min(e, int(bounds[text + 1]))
                        spans[text].append([s - int(bounds[text]), stop - int(bounds[text])])
                        s = stop
                rows = range(part.num_rows)
                yield pa.RecordBatch.from_arrays([
                    part.column("_id"), pa.array(np.diff(bounds)),
                    pa.array([spans.get(r, []) for r in rows], pa.list_(pa.list_(pa.int64()))),
                    pa.array([sorted(items.get(r, ())) for r in rows], pa.list_(pa.string()))],
                    ["_id", "n_words", "spans", "items"])

    return scan


def with_hit_words(overlap: DataFrame) -> DataFrame:
    """Add n_hit, the words inside any span, and contaminated: whether they make up at least a twentieth of the text."""
    total = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto")),
        lambda sum_, span: F.struct(
            (sum_["hit"] + F.greatest(F.lit(0).cast("long"), span[1] - F.greatest(span[0], sum_["upto"]))).alias("hit"),
            F.greatest(sum_["upto"], span[1]).alias("upto")),
        lambda sum_: sum_["hit"])
    return overlap.withColumn("n_hit", total).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of which less than a twentieth lies in benchmark windows, with all their columns."""
    rows, row = numbered_rows(docs)
    judged = with_hit_words(benchmark_overlap(rows, benchmark, row, text_col))
    return without_ids(rows, written(judged.where("contaminated").select(row), "contaminated"), row).drop(row)
