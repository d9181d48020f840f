"""Fitted feature transforms as Spark ML stages.

Each estimator learns from training rows with one aggregation (partial,
map-side combined, so a hot value collapses before the shuffle) and brings back
only a column-sized summary: means, modes, vocabularies or bin thresholds.
The fitted values live in ``Param``s, so an ordinary ``PipelineModel`` saves
and loads them with the trees.  Applying a fitted stage is a projection that
stays inside whole-stage codegen.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import Bucketizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.functions.numbers import nan_to_null
from starsieve.operators.order import numbered

ONEHOT_SUFFIX = "_onehot"
SPARSE_SUFFIX = "__sparse"
# Vocabularies up to this size are encoded by direct comparisons, larger ones by a map lookup.
INLINE_CATEGORIES = 16
BIN_SUFFIX = "_bin"
# Rows that a task sorts at a time to find approximate quantiles.
SORTED_ROWS = 1 << 20


def _present(df: DataFrame, cols) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def long_values(df: DataFrame, cols, value_type: str = "string") -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows (one pass, no shuffle)."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols
    ])
    return df.select(F.inline(entries))


# ---------------------------------------------------------------------------
# Mean imputation
# ---------------------------------------------------------------------------
class _MeanImputerParams(HasInputCols):
    fillValues = Param(Params._dummy(), "fillValues", "JSON map column -> mean (null when no value)",
                       typeConverter=TypeConverters.toString)
    presentRows = Param(Params._dummy(), "presentRows", "JSON map column -> rows with a value",
                        typeConverter=TypeConverters.toString)


class MeanImputer(Estimator, _MeanImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing (null or NaN) numbers with the training mean.

    The mean is taken in double precision, also for integer columns.  A column
    with no value in training is dropped from the output instead of failing.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MeanImputerModel":
        cols = _present(df, self.getInputCols())
        aggs = []
        for i, c in enumerate(cols):
            v = nan_to_null(F.col(c).cast("double"))
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}")]
        row = df.agg(*aggs).collect()[0] if aggs else None
        fills = {c: (row[f"m{i}"] if row[f"n{i}"] else None) for i, c in enumerate(cols)}
        present = {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}
        model = MeanImputerModel(inputCols=cols, fillValues=json.dumps(fills), presentRows=json.dumps(present))
        return self._copyValues(model)._set(fillValues=json.dumps(fills), presentRows=json.dumps(present))


class MeanImputerModel(Model, _MeanImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, fillValues=None, presentRows=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def fill_values(self) -> dict:
        return json.loads(self.getOrDefault(self.fillValues))

    @property
    def present_rows(self) -> dict:
        return json.loads(self.getOrDefault(self.presentRows))

    @property
    def kept(self) -> list[str]:
        return [c for c in self.getInputCols() if self.fill_values.get(c) is not None]

    @property
    def dropped(self) -> list[str]:
        return [c for c in self.getInputCols() if self.fill_values.get(c) is None]

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fill_values
        dropped = set(self.dropped)
        out = []
        for c in df.columns:
            if c in dropped:
                continue
            if c in fills:
                out.append(F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(float(fills[c]))).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)


# ---------------------------------------------------------------------------
# Mode imputation
# ---------------------------------------------------------------------------
class _ModeImputerParams(HasInputCols):
    modes = Param(Params._dummy(), "modes", "JSON map column -> most frequent value",
                  typeConverter=TypeConverters.toString)
    modeRows = Param(Params._dummy(), "modeRows", "JSON map column -> rows holding the mode",
                     typeConverter=TypeConverters.toString)


def fit_modes(df: DataFrame, cols) -> DataFrame:
    """Most frequent non-null value per column; ties go to the smallest value.

    Counts are a two-level aggregate over ``(column, value)``: map-side partial
    counts first, so a value held by a third of the rows is one row per task.
    """
    counts = (
        long_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("column_name").agg(
        F.min_by(F.col("value"), F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("fill_value"),
        F.max("n").alias("value_rows"),
    )


class ModeImputer(Estimator, _ModeImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill null categories with the training mode; other text passes unchanged."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = _present(df, self.getInputCols())
        rows = {r["column_name"]: r for r in fit_modes(df, cols).collect()} if cols else {}
        modes = {c: (rows[c]["fill_value"] if c in rows else None) for c in cols}
        counts = {c: (int(rows[c]["value_rows"]) if c in rows else 0) for c in cols}
        model = ModeImputerModel(inputCols=cols, modes=json.dumps(modes), modeRows=json.dumps(counts))
        return self._copyValues(model)._set(modes=json.dumps(modes), modeRows=json.dumps(counts))


class ModeImputerModel(Model, _ModeImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, modes=None, modeRows=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def modes_map(self) -> dict:
        return json.loads(self.getOrDefault(self.modes))

    @property
    def mode_rows(self) -> dict:
        return json.loads(self.getOrDefault(self.modeRows))

    def _transform(self, df: DataFrame) -> DataFrame:
        modes = self.modes_map
        return df.select(*[
            F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if c in modes and modes[c] is not None else F.col(c)
            for c in df.columns
        ])


# ---------------------------------------------------------------------------
# One-hot encoding over a training vocabulary
# ---------------------------------------------------------------------------
class _OneHotParams(HasInputCols):
    vocabulary = Param(Params._dummy(), "vocabulary", "JSON map column -> categories in slot order",
                       typeConverter=TypeConverters.toString)


def category_slots(df: DataFrame, cols) -> DataFrame:
    """Every category of ``cols`` with its slot: (column_name, category, slot).

    Slots number a column's categories from 0 in UTF-8 byte order.
    """
    values = long_values(df, cols).where(F.col("value").isNotNull()).distinct()
    places = numbered(values, ["column_name", "value"], "place")
    first = places.groupBy("column_name").agg(F.min("place").alias("first"))
    return places.join(first, "column_name").select(
        "column_name", F.col("value").alias("category"), (F.col("place") - F.col("first")).cast("int").alias("slot"))


class OneHotVocabulary(Estimator, _OneHotParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn each column's categories and encode values as indicator arrays.

    Slots number the training categories in ascending UTF-8 byte order; no
    category is dropped.  A value outside the vocabulary (or null) encodes as
    all zeros.  The vocabulary is part of the model and as long as its feature
    vectors, so it has to fit in the driver, within the session's
    ``spark.driver.maxResultSize``; :func:`category_slots` gives it as a table.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OneHotVocabularyModel":
        cols = _present(df, self.getInputCols())
        vocab: dict[str, list[str]] = {c: [] for c in cols}
        if cols:
            for r in long_values(df, cols).where(F.col("value").isNotNull()).distinct().collect():
                vocab[r["column_name"]].append(r["value"])
        vocab = {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in vocab.items()}
        model = OneHotVocabularyModel(inputCols=cols, vocabulary=json.dumps(vocab))
        return self._copyValues(model)._set(vocabulary=json.dumps(vocab))


class OneHotVocabularyModel(Model, _OneHotParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, vocabulary=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def vocab(self) -> dict:
        return json.loads(self.getOrDefault(self.vocabulary))

    def encode(self, column: str):
        """Indicator array for one column's values.

        A short vocabulary compares the value with each category (code the
        compiler inlines); a long one looks the slot up in a constant map and
        fills the array from it, so expression size does not grow with the
        vocabulary.
        """
        cats = self.vocab[column]
        value = F.col(column)
        if not cats:
            return F.array().cast("array<double>")
        if len(cats) <= INLINE_CATEGORIES:
            return F.array(*[F.when(value == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)) for cat in cats])
        slots = F.from_json(F.lit(json.dumps({cat: i for i, cat in enumerate(cats)})), "map<string,int>")
        slot = F.coalesce(F.try_element_at(slots, value), F.lit(-1))
        return F.transform(F.sequence(F.lit(0), F.lit(len(cats) - 1)),
                           lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)))

    def _transform(self, df: DataFrame) -> DataFrame:
        """Add each column's indicators twice: as an array, and as a vector that stores only its one."""
        vocab = self.vocab
        out = df.select("*", *[self.encode(c).alias(c + ONEHOT_SUFFIX) for c in vocab])
        for c, categories in vocab.items():
            if categories:
                given = c + "__given"
                value = F.when(F.col(c).isNotNull(), F.array(F.col(c).cast("string"))).otherwise(F.array().cast("array<string>"))
                counter = CountVectorizerModel.from_vocabulary(categories, inputCol=given, outputCol=c + SPARSE_SUFFIX)
                out = counter.transform(out.withColumn(given, value)).drop(given)
        return out


# ---------------------------------------------------------------------------
# Quantile binning
# ---------------------------------------------------------------------------
class _BinnerParams(HasInputCols):
    maxBins = Param(Params._dummy(), "maxBins", "most bins per feature", typeConverter=TypeConverters.toInt)
    relativeError = Param(Params._dummy(), "relativeError", "rank error allowed for a threshold",
                          typeConverter=TypeConverters.toFloat)
    thresholds = Param(Params._dummy(), "thresholds", "JSON map column -> ascending thresholds",
                       typeConverter=TypeConverters.toString)


def approximate_thresholds(df: DataFrame, cols, max_bins: int, relative_error: float = 1e-4) -> dict:
    """At most ``max_bins - 1`` ascending thresholds per column.

    Columns with at most ``max_bins`` distinct values get the exact midpoints of
    consecutive distinct values; others get approximate quantiles at
    ``k / max_bins``, with rank error bounded by ``relative_error``.  One pass:
    tasks sort their values a stretch at a time and pass on evenly spaced ones,
    each standing for the values up to it, and these are merged per column.
    """
    if not cols:
        return {}
    spaced = max(1, int(math.ceil(1.0 / relative_error)))

    def summaries(held):
        table = pa.Table.from_batches(held)
        for name in table.column_names:
            values = table[name].drop_null().to_numpy()
            values = np.sort(values[~np.isnan(values)]) + 0.0
            if len(values):
                ends = np.unique(np.linspace(0, len(values), min(spaced, len(values)) + 1).round().astype(np.int64))
                distinct = values[np.append(True, values[1:] != values[:-1])]
                yield {"column_name": name, "values": values[ends[1:] - 1], "counts": np.diff(ends),
                       "distinct": distinct if len(distinct) <= max_bins else None}

    def summarise(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= SORTED_ROWS:
                yield from map(one_row, summaries(held))
                held, n = [], 0
        if n:
            yield from map(one_row, summaries(held))

    def one_row(summary):
        return pa.RecordBatch.from_pydict({name: [value] for name, value in summary.items()}, schema=pa.schema([
            ("column_name", pa.string()), ("values", pa.list_(pa.float64())), ("counts", pa.list_(pa.int64())), ("distinct", pa.list_(pa.float64()))]))

    def merged(parts):
        if parts["distinct"].notna().all():
            distinct = np.unique(np.concatenate(parts["distinct"].to_list()))
            if len(distinct) <= max_bins:
                return pd.DataFrame({"column_name": parts["column_name"][:1], "thresholds": [(distinct[1:] + distinct[:-1]) / 2.0]})
        values, counts = (np.concatenate(parts[c].to_list()) for c in ("values", "counts"))
        order = np.argsort(values)
        upto = np.cumsum(counts[order])
        ranks = [math.ceil(k / max_bins * upto[-1]) for k in range(1, max_bins)]
        return pd.DataFrame({"column_name": parts["column_name"][:1], "thresholds": [np.unique(values[order][np.searchsorted(upto, ranks)])]})

    found = (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .mapInArrow(summarise, "column_name string, values array<double>, counts array<bigint>, distinct array<double>")
        .groupBy("column_name").applyInPandas(merged, "column_name string, thresholds array<double>").collect()
    )
    thresholds = {r["column_name"]: list(r["thresholds"]) for r in found}
    return {c: thresholds.get(c, []) for c in cols}


def distinct_small(df: DataFrame, cols, limit: int) -> dict:
    """Exact sorted distinct values of each column having at most ``limit`` of them."""
    if not cols:
        return {}
    pairs = (
        long_values(df, cols, "double")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    per_col = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
    small = per_col.where(F.col("k") <= limit).select("column_name")
    rows = pairs.join(F.broadcast(small), "column_name").select("column_name", "value").collect()
    found: dict[str, list[float]] = {}
    for r in rows:
        found.setdefault(r["column_name"], []).append(r["value"])
    return {c: sorted(v) for c, v in found.items()}


def midpoints(values) -> list[float]:
    vals = sorted(values)
    return [(a + b) / 2.0 for a, b in zip(vals, vals[1:])]


def bin_index(value, thresholds):
    """Column expression: the number of thresholds strictly below ``value``."""
    arr = F.array(*[F.lit(float(t)) for t in thresholds]) if thresholds else F.array().cast("array<double>")
    return F.size(F.filter(arr, lambda t: t < value))


def _splits(thresholds) -> list[float]:
    # A value equal to a threshold belongs in the lower bin, so each split sits
    # just above its threshold.
    return [-math.inf] + [math.nextafter(float(t), math.inf) for t in thresholds] + [math.inf]


class QuantileBinner(Estimator, _BinnerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replace each numeric feature by its bin: the count of thresholds below it."""

    @keyword_only
    def __init__(self, *, inputCols=None, maxBins=255, relativeError=1e-4):
        super().__init__()
        self._setDefault(maxBins=255, relativeError=1e-4)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "QuantileBinnerModel":
        cols = _present(df, self.getInputCols())
        th = approximate_thresholds(df, cols, self.getOrDefault(self.maxBins), self.getOrDefault(self.relativeError))
        model = QuantileBinnerModel(inputCols=cols, thresholds=json.dumps(th))
        return self._copyValues(model)._set(thresholds=json.dumps(th))


class QuantileBinnerModel(Model, _BinnerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, thresholds=None, maxBins=255, relativeError=1e-4):
        super().__init__()
        self._setDefault(maxBins=255, relativeError=1e-4)
        self._set(**self._input_kwargs)

    @property
    def thresholds_map(self) -> dict:
        return json.loads(self.getOrDefault(self.thresholds))

    def _transform(self, df: DataFrame) -> DataFrame:
        th = self.thresholds_map
        cols = [c for c in self.getInputCols() if c in df.columns]
        if not cols:
            return df
        # Binary search per value (Bucketizer) instead of comparing with every threshold.
        bucketizer = Bucketizer(
            inputCols=cols, outputCols=[c + BIN_SUFFIX for c in cols],
            splitsArray=[_splits(th.get(c, [])) for c in cols], handleInvalid="keep",
        )
        return bucketizer.transform(df)


# ---------------------------------------------------------------------------
# Assembly
# ---------------------------------------------------------------------------
class FeatureAssembler(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate numeric values, one-hot arrays and passthrough columns.

    ``inputCols`` lists numeric feature names; for each, the binned column is
    used when present (``binned=True``), else the value itself.  Features
    absent from the input (dropped at fit time) are skipped.  Writes
    ``features`` (array<double>) and ``features_vec``, a vector that is sparse
    where that is smaller, so its size does not grow with the vocabularies.
    """

    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns",
                            typeConverter=TypeConverters.toListString)
    passthroughCols = Param(Params._dummy(), "passthroughCols", "columns copied unimputed",
                            typeConverter=TypeConverters.toListString)
    binned = Param(Params._dummy(), "binned", "use binned numeric columns", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, categoricalCols=None, passthroughCols=None, binned=False):
        super().__init__()
        self._setDefault(categoricalCols=[], passthroughCols=[], binned=False)
        self._set(**self._input_kwargs)

    def layout(self, df: DataFrame) -> list[str]:
        return [c for c in self.getInputCols() if c in df.columns]

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric = self.layout(df)
        binned = self.getOrDefault(self.binned)
        parts = [F.array(*[F.col(c + BIN_SUFFIX if binned else c).cast("double") for c in numeric])] \
            if numeric else []
        for c in self.getOrDefault(self.categoricalCols):
            if c + ONEHOT_SUFFIX in df.columns:
                parts.append(F.col(c + ONEHOT_SUFFIX))
        for c in self.getOrDefault(self.passthroughCols):
            kind = df.schema[c].dataType
            if not isinstance(kind, (T.NumericType, T.BooleanType)):
                raise TypeError(f"passthrough column {c} must be numeric or boolean, not {kind.simpleString()}")
            checked = F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null in passthrough column {c}"))) \
                .otherwise(F.col(c).cast("double"))
            parts.append(F.array(checked))
        features = F.concat(*parts) if parts else F.array().cast("array<double>")
        out = df.withColumn("features", features)
        columns = [c + BIN_SUFFIX if binned else c for c in numeric]
        columns += [c + SPARSE_SUFFIX for c in self.getOrDefault(self.categoricalCols) if c + SPARSE_SUFFIX in df.columns]
        columns += self.getOrDefault(self.passthroughCols)
        if not columns:
            return out.withColumn("features_vec", array_to_vector(F.col("features")))
        assembled = VectorAssembler(inputCols=columns, outputCol="__assembled", handleInvalid="keep").transform(out)
        # Without the column notes of the steps before: trees would take bins for categories.
        return assembled.withColumn("features_vec", F.col("__assembled").alias("features_vec", metadata={})).drop("__assembled")
