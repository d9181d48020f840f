"""Packing tokenised documents into sequences of bounded length by minimum bin slack.

Documents longer than a sequence are cut into full sequences and a shorter
first piece.  Only the pieces' lengths matter for packing, and there are at
most as many lengths as a sequence has tokens, so the plan is made from their
histogram: per bin, subset-sum over a bitset of reachable fills finds the
fullest combination of the lengths at hand, which is then used as often as
their counts allow.  Every such step uses up a length, so the plan stays small
for any number of documents.  Pieces take their places by number, in parallel.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.tables import written
from starsieve.llm.words import text_slices

SEQUENCE = 2048
GROUP_ROWS = 2_000  # about as many pieces of one length are numbered together
# How byte-level vocabularies cut text before merging bytes.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class TokenBytes:
    """Token ids of texts as little-endian 32-bit integers, as the ``tokenizers`` library gives them.

    For a byte-level vocabulary whose ids follow its merges, ``tiktoken`` gives
    the same ids several times faster.  It gives up on very long runs of white
    space; such texts, and all texts with another kind of vocabulary, go to
    ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.fast = self._byte_pairs(json.loads(tokenizer_json))

    @staticmethod
    def _byte_pairs(file: dict):
        import tiktoken

        model, cut, special = file["model"], file.get("pre_tokenizer") or {}, {}
        for token in file["added_tokens"]:
            special[token["content"]] = token["id"]
            if token["lstrip"] or token["rstrip"] or token["single_word"]:
                return None
        plain = (model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
                 and not file["normalizer"] and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        merged = [model["vocab"].get("".join(pair) if isinstance(pair, list) else pair.replace(" ", "")) for pair in model["merges"]] if plain else [None]
        if None in merged or merged != sorted(merged):
            return None
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)

    def of(self, text: str) -> bytes:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:  # too much white space for its pattern search
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.cache
def _token_bytes(tokenizer_json: str) -> TokenBytes:
    """One per worker process: building its tables takes a while."""
    return TokenBytes(tokenizer_json)


def _piece_maker(tokenizer, sequence: int, end_id: int, keep_ids: bool):
    def pieces(batches):
        tokens = _token_bytes(tokenizer.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch, "_text"):
                rows = []
                for row, text in enumerate(part.column("_text").to_pylist()):
                    ids = tokens.of(text or "") + end
                    total = len(ids) // 4
                    start, upto = 0, total % sequence or min(total, sequence)
                    while start < total:
                        piece = ids[4 * start:4 * upto]
                        rows.append((row, start, upto - start, zlib.crc32(piece), piece if keep_ids else None))
                        start, upto = upto, upto + sequence
                row, start, length, crc, ids = zip(*rows)
                start, row = np.array(start), np.array(row)
                number = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays([
                    part.column("_id").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()), pa.array(ids, pa.binary())], ["_id", "piece", "start", "length", "ids_crc32", "ids"])

    return pieces


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE,
                 end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenise each text, end it with ``end_id``, and cut it into pieces of at most ``sequence`` tokens.

    Gives id, piece, start, length, ids_crc32 and ids (little-endian 32-bit
    integers; null without ``keep_ids``).  Only the first piece may be shorter.
    A null or empty text is one piece that holds ``end_id`` alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(
        _piece_maker(tokenizer, sequence, end_id, keep_ids),
        f"_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary").withColumnRenamed("_id", id_col)


def fullest(lengths: list[tuple[int, int]], room: int) -> list[int]:
    """The multiset of lengths, each at most as often as its count, that fills most of ``room``.

    ``lengths`` are (length, count), longest first.  Bit f of a bitset says
    whether fill f can be reached; counts are split into powers of two.
    """
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length, count in lengths:
        left, times = min(count, room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left, times = left - times, times * 2
        if reached >> room:
            break
    fill, chosen = reached.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> fill & 1:
            fill -= length * times
            chosen += [length] * times
    return chosen


def packing_plan(histogram: dict[int, int], sequence: int) -> list[tuple[list[int], int]]:
    """Bins as (lengths, number of such bins) that use up a histogram of lengths.

    Each bin starts with the longest piece left, which has the fewest partners.
    """
    left, plan = dict(sorted(histogram.items(), reverse=True)), []
    while left:
        seed = next(iter(left))
        others = [(n, c - (n == seed)) for n, c in left.items() if n <= sequence - seed and c > (n == seed)]
        bin_ = [seed, *fullest(others, sequence - seed)]
        used = Counter(bin_)
        times = min(left[n] // k for n, k in used.items())
        plan.append((bin_, times))
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, sequence: int = SEQUENCE, id_col: str = "doc_id") -> DataFrame:
    """Give each piece a sequence_id and its offset there; all other columns stay.

    ``pieces`` must give the same rows each time it is read, such as a written
    table.  Repeated rows are pieces of their own.  An empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, first = [], 0
    taken: Counter = Counter()
    for bin_, times in packing_plan(counts, sequence):
        offset = 0
        for length, k in sorted(Counter(bin_).items(), reverse=True):
            places.append((length, taken[length], taken[length] + k * times, k, first, offset))
            taken[length] += k * times
            offset += k * length
        first += times
    plan = spark.createDataFrame(places, "length long, low long, high long, per_bin long, _first long, _offset long")

    # Number the pieces of each length from 0: in groups of bounded size, whose first numbers are sums over the groups before.
    groups = spark.createDataFrame([(n, -(-c // GROUP_ROWS)) for n, c in counts.items()], "length long, _groups long")
    grouped = pieces.join(F.broadcast(groups), "length").withColumn("_group", F.pmod(F.xxhash64(id_col, "piece"), "_groups")).drop("_groups")
    sizes = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(id_col, "piece")
    numbered = grouped.withColumn("_number", F.row_number().over(within) - 1).join(sizes, ["length", "_group"]).withColumn(
        "_number", F.col("_number") + F.col("_before"))
    rank = F.col("_number") - F.col("low")
    return numbered.join(F.broadcast(plan), "length").where("_number >= low AND _number < high").select(
        *pieces.columns,
        (F.col("_first") + F.floor(rank / F.col("per_bin"))).alias("sequence_id"),
        (F.col("_offset") + F.pmod(rank, F.col("per_bin")) * F.col("length")).alias("offset"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, sequence: int = SEQUENCE, id_col: str = "doc_id") -> DataFrame:
    """Every piece of every document with its place, without the token ids.

    The tokenizer defaults to the byte-level vocabulary in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, path, id_col, sequence=sequence, keep_ids=False).drop("ids")
    return pack(written(pieces, "pieces"), sequence, id_col)
