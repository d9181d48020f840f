"""Exact order statistics and exact quantile thresholds, without a global sort.

To find the value at a given rank of a column, the job narrows the value range
holding that rank with a mergeable quantile sketch (``percentile_approx``) and
exact counts per sub-range, level by level, until the range holds at most
``max_ranked`` rows; only those rows are ranked with a window.  Each pivot
value gets its own exact-value range, so a value repeated on a third of all
rows is resolved by its count alone and never lands in one task.  Only
per-range counts and the requested values come back to the driver.

:func:`exact_thresholds` first divides all columns of a table at once: tasks
count the values of every batch per range between approximate quantiles.  These
counts also tell how many values a column has and whether they are few distinct
ones, and only values in a range that holds a wanted rank leave the table's rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.operators.features import approximate_thresholds, distinct_small, midpoints

GRID = 256
MAX_RANKED = 1_000_000
# Ranges that a column is divided into before values are ranked.
RANGES = 1024


@dataclass
class _Segment:
    column: str
    lo: float  # exclusive
    hi: float  # exclusive
    offset: int  # rows of the column below the segment
    count: int
    ranks: list = field(default_factory=list)


def _segment_id(segments: list[_Segment]):
    """Expression giving each (column_name, value) row its segment index, or -1."""
    by_col: dict[str, list[tuple[int, _Segment]]] = {}
    for i, s in enumerate(segments):
        by_col.setdefault(s.column, []).append((i, s))
    expr = None
    v = F.col("value")
    for col, segs in by_col.items():
        segs.sort(key=lambda t: t[1].lo)
        los = F.array(*[F.lit(float(s.lo)) for _, s in segs])
        his = F.array(*[F.lit(float(s.hi)) for _, s in segs])
        ids = F.array(*[F.lit(i) for i, _ in segs])
        pos = F.size(F.filter(los, lambda x: x < v))  # segments starting below v (1-based position)
        seg = F.when((pos > 0) & (v < F.element_at(his, F.greatest(pos, F.lit(1)))),
                     F.element_at(ids, F.greatest(pos, F.lit(1)))).otherwise(F.lit(-1))
        cond = F.col("column_name") == F.lit(col)
        expr = F.when(cond, seg) if expr is None else expr.when(cond, seg)
    return expr.otherwise(F.lit(-1)) if expr is not None else F.lit(-1)


def _ranked(tagged: DataFrame, wanted: list[tuple[int, int]]) -> dict[tuple[int, int], float]:
    """The values at the ``wanted`` (seg, rank) pairs of the rows (seg, value), ranks from 0 within a segment."""
    ranks = tagged.sparkSession.createDataFrame(wanted, "seg int, local_rank int")
    rows = (
        tagged.withColumn("local_rank", F.row_number().over(Window.partitionBy("seg").orderBy("value")) - 1)
        .join(F.broadcast(ranks), ["seg", "local_rank"])
        .select("seg", "local_rank", "value")
        .collect()
    )
    return {(r["seg"], r["local_rank"]): r["value"] for r in rows}


def order_statistics(values: DataFrame, requests: dict[str, list[int]], counts: dict[str, int],
                     grid: int = GRID, max_ranked: int = MAX_RANKED) -> dict[tuple[str, int], float]:
    """Values at the requested 0-based ranks of each column.

    ``values`` is long format ``(column_name, value)`` with no null or NaN
    value; ``counts`` gives each column's row count.
    """
    spark = values.sparkSession
    results: dict[tuple[str, int], float] = {}
    segments = [
        _Segment(c, -math.inf, math.inf, 0, counts[c], sorted(set(r)))
        for c, r in requests.items() if r and counts.get(c, 0) > 0
    ]
    cols = sorted({s.column for s in segments})
    scoped = values.where(F.col("column_name").isin(*cols)) if cols else values
    while segments:
        tagged = scoped.select("column_name", "value", _segment_id(segments).alias("seg")).where(F.col("seg") >= 0)
        small = [i for i, s in enumerate(segments) if s.count <= max_ranked]
        big = [i for i, s in enumerate(segments) if s.count > max_ranked]
        if small:
            wanted = [(i, r - segments[i].offset) for i in small for r in segments[i].ranks]
            for (i, rank), value in _ranked(tagged.where(F.col("seg").isin(*small)), wanted).items():
                results[(segments[i].column, rank + segments[i].offset)] = value
        if not big:
            break
        probs = [k / grid for k in range(1, grid)]
        pivots = {
            r["seg"]: sorted(set(p for p in r["p"] if p is not None))
            for r in tagged.where(F.col("seg").isin(*big)).groupBy("seg")
            .agg(F.percentile_approx("value", probs, 10 * grid).alias("p")).collect()
        }
        piv_df = spark.createDataFrame([(i, pivots.get(i, [])) for i in big], "seg int, pivots array<double>")
        j = F.size(F.filter(F.col("pivots"), lambda p: p < F.col("value")))
        eq = F.coalesce(F.try_element_at(F.col("pivots"), j + 1) == F.col("value"), F.lit(False))
        buckets = (
            tagged.where(F.col("seg").isin(*big))
            .join(F.broadcast(piv_df), "seg")
            .select("seg", (j * 2 + F.when(eq, 1).otherwise(0)).alias("b"), "value")
            .groupBy("seg", "b").agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        per_seg: dict[int, list[tuple[int, int]]] = {}
        for r in buckets:
            per_seg.setdefault(r["seg"], []).append((r["b"], r["n"]))
        next_segments: list[_Segment] = []
        for i in big:
            s = segments[i]
            piv = pivots.get(i, [])
            bounds = [s.lo] + piv + [s.hi]
            below = s.offset
            pending = list(s.ranks)
            for b, n in sorted(per_seg.get(i, [])):
                inside = [r for r in pending if below <= r < below + n]
                if inside:
                    if b % 2 == 1:
                        for r in inside:
                            results[(s.column, r)] = piv[b // 2]
                    else:
                        k = b // 2
                        next_segments.append(_Segment(s.column, bounds[k], bounds[k + 1], below, n, inside))
                    pending = [r for r in pending if r not in inside]
                below += n
        segments = next_segments
    return results


def range_of(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """``2 j`` for a value between the cuts ``j - 1`` and ``j``, ``2 j + 1`` for one equal to cut ``j``."""
    below = np.searchsorted(cuts, values)
    return 2 * below + (np.append(cuts, np.nan)[below] == values)


def _finite(df: DataFrame, names) -> DataFrame:
    return df.select(*[F.when(F.abs(F.col(c).cast("double")) < math.inf, F.col(c).cast("double")).alias(c) for c in names])


def _places(batch: pa.RecordBatch, cuts: list[np.ndarray]):
    """Each column's number, values and their ranges."""
    for i, column in enumerate(batch.columns):
        values = column.drop_null().to_numpy(zero_copy_only=False)
        yield i, values, range_of(values, cuts[i])


def range_counts(df: DataFrame, names) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each column cuts from -inf to inf, and how many of its values lie in each range (see :func:`range_of`); NaN is left out."""
    cuts = [np.array([-math.inf, *found, math.inf]) for found in approximate_thresholds(_finite(df, names), names, RANGES).values()]

    def count(batches):
        found = [np.zeros(2 * len(c) + 1, np.int64) for c in cuts]
        for batch in batches:
            for i, _, places in _places(batch, cuts):
                found[i] += np.bincount(places, minlength=len(found[i]))
        for i, counts in enumerate(found):
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"i": np.full(len(held), i, np.int32), "range": held.astype(np.int32), "n": counts[held]})

    present = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in names])
    totals = [np.zeros(2 * len(c) + 1, np.int64) for c in cuts]
    for r in present.mapInArrow(count, "i int, range int, n bigint").groupBy("i", "range").agg(F.sum("n").alias("n")).collect():
        totals[r["i"]][r["range"]] = r["n"]
    return dict(zip(names, zip(cuts, totals)))


def values_at_ranks(df: DataFrame, requests: dict[str, list[int]], max_ranked: int = MAX_RANKED, ranges=None) -> dict[tuple[str, int], float]:
    """Values at the requested 0-based ranks of each column of ``df``, among its finite values.

    ``ranges`` are the columns' :func:`range_counts`, where they are known.
    """
    names = list(requests)
    ranges = ranges or range_counts(df, names)
    cuts = [ranges[c][0] for c in names]
    results, segments = {}, []
    chosen = [np.full(2 * len(c) + 1, -1, np.int32) for c in cuts]
    for i, name in enumerate(names):
        counts = ranges[name][1].copy()
        counts[[1, -2]] = 0  # infinite values
        ends = counts.cumsum()
        ranks = np.array(sorted(set(requests[name])), np.int64)
        for k in np.unique(np.searchsorted(ends, ranks, side="right")):
            before = int(ends[k] - counts[k])
            inside = [int(r) for r in ranks if before <= r < ends[k]]
            if k % 2:
                results.update({(name, r): float(cuts[i][k // 2]) for r in inside})
            else:
                chosen[i][k] = len(segments)
                segments.append(_Segment(name, -math.inf, math.inf, before, int(counts[k]), inside))
    if not segments:
        return results

    def pick(batches):
        for batch in batches:
            for i, values, places in _places(batch, cuts):
                segment = chosen[i][places]
                yield pa.RecordBatch.from_pydict({"seg": segment[segment >= 0], "value": values[segment >= 0]})

    picked = _finite(df, names).mapInArrow(pick, "seg int, value double")
    small = [k for k, s in enumerate(segments) if s.count <= max_ranked]
    if small:
        wanted = [(k, r - segments[k].offset) for k in small for r in segments[k].ranks]
        for (k, rank), value in _ranked(picked.where(F.col("seg").isin(*small)), wanted).items():
            results[(segments[k].column, rank + segments[k].offset)] = value
    large = {str(k): s for k, s in enumerate(segments) if s.count > max_ranked}
    if large:
        found = order_statistics(picked.select(F.col("seg").cast("string").alias("column_name"), "value"),
                                 {k: [r - s.offset for r in s.ranks] for k, s in large.items()}, {k: s.count for k, s in large.items()},
                                 max_ranked=max_ranked)
        results.update({(large[k].column, rank + large[k].offset): value for (k, rank), value in found.items()})
    return results


def exact_thresholds(df: DataFrame, cols, max_bins: int = 16) -> dict[str, list[float]]:
    """Exact quantile thresholds per column, at most ``max_bins - 1`` of them.

    A column with at most ``max_bins`` distinct values gets the midpoints of
    consecutive distinct values.  Otherwise the thresholds are the quantiles at
    ``k / max_bins``, each linearly interpolated between the sorted values at
    0-based position ``k / max_bins * (n - 1)``, with repeats removed.
    Infinite values count; between one and a finite value lies the infinite one.
    """
    if not cols:
        return {}
    ranges = range_counts(df, cols)
    counts = {c: int(n.sum()) for c, (_, n) in ranges.items()}
    few = [c for c, (_, n) in ranges.items() if np.count_nonzero(n) <= max_bins]  # others have more distinct values
    exact = distinct_small(df, few, max_bins)
    out = {c: midpoints(v) for c, v in exact.items()}
    rest = [c for c in cols if c not in out and counts[c] > 0]
    positions = {
        c: [(k * (counts[c] - 1)) / max_bins for k in range(1, max_bins)] for c in rest
    }
    low = {c: int(n[1]) for c, (_, n) in ranges.items()}
    finite = {c: counts[c] - low[c] - int(n[-2]) for c, (_, n) in ranges.items()}
    ranks = {c: {math.floor(p) - low[c] for p in ps} | {math.ceil(p) - low[c] for p in ps} for c, ps in positions.items()}
    requests = {c: sorted(r for r in rs if 0 <= r < finite[c]) for c, rs in ranks.items()}
    if requests:
        stats = values_at_ranks(df, requests, ranges=ranges)
        for c, ps in positions.items():
            th = []
            for p in ps:
                lo, hi = math.floor(p), math.ceil(p)
                a, b = (stats.get((c, r - low[c]), -math.inf if r < low[c] else math.inf) for r in (lo, hi))
                th.append(a if a == b or a == -math.inf else a + (p - lo) * (b - a))
            out[c] = sorted(set(th))
    for c in cols:
        out.setdefault(c, [])
    return out
