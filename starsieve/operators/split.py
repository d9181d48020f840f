"""Reproducible, partition-independent holdout split by hashed key order.

Keys are ordered by ``(md5('<seed>:' || key), key)`` and the first
``ceil(fraction * n)`` distinct keys form the test set.  Instead of sorting all
keys, the job finds the cut-off key -- the k-th smallest in that order -- by
counting keys per hash prefix (a bounded table of at most 4096 counts per
level), narrowing to the one prefix bucket that holds the k-th key, and
ranking only inside that bucket.  Membership is then a plain comparison with
the cut-off, so tagging any table is a projection, never a join or shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_COL = "__key_hash"
PREFIX_DIGITS = 3
# A bucket with at most this many keys is ranked directly (one bounded window task).
MAX_RANKED_BUCKET = 1_000_000


def key_hash(key: Column, seed: int) -> Column:
    """Lowercase hex MD5 of the UTF-8 text ``'<seed>:'`` followed by the key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def test_size(n: int, fraction: float) -> int:
    """``ceil(fraction * n)`` in exact decimal arithmetic."""
    return math.ceil(Fraction(str(fraction)) * n)


@dataclass(frozen=True)
class HashCutoff:
    """The last test key in hashed order; ``None`` hash means no key is a test key."""

    seed: int
    hash: str | None
    key: str | None
    n_keys: int
    n_test: int

    def is_test(self, key: Column) -> Column:
        """True when ``key`` falls on the test side (a pure projection)."""
        if self.hash is None:
            return F.lit(False)
        h = key_hash(key, self.seed)
        cut_h, cut_k = F.lit(self.hash), F.lit(self.key)
        k = key.cast("string")
        return F.coalesce((h < cut_h) | ((h == cut_h) & (k <= cut_k)), F.lit(False))


def _prefix_counts(keys: DataFrame, digits: int, within: str | None) -> list[tuple[str, int]]:
    scoped = keys if within is None else keys.filter(F.startswith(F.col(HASH_COL), F.lit(within)))
    rows = (
        scoped.groupBy(F.substring(F.col(HASH_COL), 1, digits).alias("p"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return sorted((r["p"], r["n"]) for r in rows)


def find_cutoff(keys: DataFrame, key_col: str, seed: int, k: int, n_keys: int | None = None,
                first_counts: list[tuple[str, int]] | None = None) -> HashCutoff:
    """Find the k-th smallest distinct key (1-based) in hashed order.

    ``keys`` must hold each key once.  Each level collects at most ``16**3``
    prefix counts; the final ranking runs over one prefix bucket of bounded
    size, through a distributed top-k.
    """
    return _find_cutoff(_hashed(keys, key_col, seed), seed, k, n_keys, first_counts)


def _hashed(keys: DataFrame, key_col: str, seed: int) -> DataFrame:
    return keys.select(F.col(key_col).cast("string").alias("k"), key_hash(F.col(key_col), seed).alias(HASH_COL))


def _find_cutoff(hashed: DataFrame, seed: int, k: int, n_keys: int | None, first_counts: list[tuple[str, int]] | None) -> HashCutoff:
    prefix = None
    digits = 0
    remaining = k
    total = n_keys
    while True:
        digits += PREFIX_DIGITS
        if digits == PREFIX_DIGITS and first_counts is not None:
            counts = first_counts
        else:
            counts = _prefix_counts(hashed, digits, prefix)
        if total is None:
            total = sum(n for _, n in counts)
            if k <= 0 or total == 0:
                return HashCutoff(seed, None, None, total, 0)
        before = 0
        chosen = None
        for p, n in counts:
            if before + n >= remaining:
                chosen = (p, n)
                break
            before += n
        if chosen is None:
            raise ValueError(f"cannot find key {k} among {total} keys")
        prefix, size = chosen
        remaining -= before
        if size <= MAX_RANKED_BUCKET or digits >= 32:
            break
    bucket = hashed.filter(F.startswith(F.col(HASH_COL), F.lit(prefix)))
    last = (
        bucket.orderBy(HASH_COL, "k").limit(remaining)
        .agg(F.max(F.struct(F.col(HASH_COL).alias("h"), F.col("k").alias("k"))).alias("m"))
        .collect()[0]["m"]
    )
    return HashCutoff(seed, last["h"], last["k"], total, k)


def holdout_cutoff(df: DataFrame, key_col: str, fraction: float = 0.2, seed: int = 42) -> HashCutoff:
    """Cut-off for a ``fraction`` test split of the distinct non-null keys of ``df``."""
    # Kept while in use: finding and hashing the distinct keys takes most of the time.
    hashed = _hashed(df.select(key_col).where(F.col(key_col).isNotNull()).distinct(), key_col, seed).persist()
    try:
        counts = _prefix_counts(hashed, PREFIX_DIGITS, None)
        n = sum(c for _, c in counts)
        k = test_size(n, fraction)
        if k <= 0:
            return HashCutoff(seed, None, None, n, 0)
        return _find_cutoff(hashed, seed, k, n, counts)
    finally:
        hashed.unpersist()


def holdout_split(df: DataFrame, key_col: str, fraction: float = 0.2, seed: int = 42,
                  cutoff: HashCutoff | None = None) -> DataFrame:
    """One row per distinct key with ``is_test``."""
    cutoff = cutoff or holdout_cutoff(df, key_col, fraction, seed)
    return (
        df.select(key_col).where(F.col(key_col).isNotNull()).distinct()
        .select(key_col, cutoff.is_test(F.col(key_col)).alias("is_test"))
    )


def label_balance(tagged: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per (is_test, label) and their share of that side of the split.

    One partial aggregation over the rows; the shares are a window over its
    result, which has one row per (side, label) pair.
    """
    counts = tagged.groupBy("is_test", F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    side = Window.partitionBy("is_test")
    return counts.select("is_test", "label", "rows", (F.col("rows") / F.sum("rows").over(side)).alias("share"))
