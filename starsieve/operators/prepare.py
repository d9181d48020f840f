"""Preparing labelled sources for training.

Sources are stacked by column name, the label is collapsed to two classes,
excluded columns are dropped and missing numbers are normalised.  Everything
here is a lazy projection or a union, so Catalyst prunes unused columns down
to each Parquet scan; the only actions are the small label checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.functions.numbers import nan_to_null
from starsieve.functions.rules import collapse_label as collapse_label_expr
from starsieve.spec import DEFAULT_SPEC, CatalogSpec, require_columns, type_name

SOURCE_COL = "source"
LABEL_COL = "label"


def _check_union_types(frames: dict[str, DataFrame]) -> None:
    seen: dict[str, tuple[str, T.DataType]] = {}
    for name, df in frames.items():
        for f in df.schema.fields:
            if f.name in seen:
                other_name, other_type = seen[f.name]
                both_numeric = isinstance(other_type, T.NumericType) and isinstance(f.dataType, T.NumericType)
                if other_type != f.dataType and not both_numeric:
                    raise TypeError(
                        f"column {f.name} is {type_name(other_type)} in {other_name} "
                        f"but {type_name(f.dataType)} in {name}"
                    )
            else:
                seen[f.name] = (name, f.dataType)


def union_sources(frames: dict[str, DataFrame], source_col: str | None = SOURCE_COL,
                  column_order: list[str] | None = None) -> DataFrame:
    """Stack sources by column name, keeping every row.

    A column missing from a source is null for its rows; numeric columns widen
    as Spark's union does; a text/number clash is an error raised before any
    data is read.  ``source_col`` (when given) names the source of each row.
    """
    if not frames:
        raise ValueError("no sources to union")
    _check_union_types(frames)
    result = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(source_col), *[F.col(c) for c in df.columns]) if source_col else df
        result = tagged if result is None else result.unionByName(tagged, allowMissingColumns=True)
    if column_order:
        lead = [source_col] if source_col else []
        rest = [c for c in result.columns if c not in set(column_order) and c not in lead]
        result = result.select(*lead, *[c for c in column_order if c in result.columns], *rest)
    return result


def collapse_label(df: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Replace the label by its collapsed class (2 becomes 1, every other value stays)."""
    return df.withColumn(spec.label_col, collapse_label_expr(F.col(spec.label_col), spec.label_map))


def training_projection(df: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop excluded columns and move the label last, keeping the row name first.

    Values are unchanged.  Naming a column to drop that the table lacks is an
    error, so a typo cannot leave an excluded column among the features.
    """
    require_columns(df, spec.dropped_columns + [spec.name_col, spec.label_col], "column to drop or keep")
    dropped = set(spec.dropped_columns) | {spec.name_col, spec.label_col}
    features = [c for c in spec.column_names if c in df.columns and c not in dropped]
    return df.select(spec.name_col, *features, F.col(spec.label_col).alias(LABEL_COL))


def training_table(df: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """The classifier's input: name, numeric features (NaN as null), categories, label.

    Numeric features come first in catalogue order, then the categorical
    features, then passthrough columns, then ``label``.
    """
    require_columns(df, spec.dropped_columns + [spec.name_col, spec.label_col], "column to drop or keep")
    numeric = [c for c in spec.numeric_features if c in df.columns]
    numeric_cols = [
        nan_to_null(F.col(c).cast("double")).alias(c) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        else F.col(c).cast("double").alias(c)
        for c in numeric
    ]
    return df.select(
        spec.name_col,
        *numeric_cols,
        *[F.col(c) for c in spec.categorical if c in df.columns],
        *[F.col(c) for c in spec.passthrough],
        F.col(spec.label_col).cast("bigint").alias(LABEL_COL),
    )


def label_counts(df: DataFrame, label_col: str = LABEL_COL, valid=(0, 1)) -> DataFrame:
    """One row per label value (null its own row) with its row count and validity."""
    return (
        df.groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("label").cast("bigint").alias("label"),
            "rows",
            F.coalesce(F.col("label").isin(*valid), F.lit(False)).alias("valid"),
        )
    )


def assert_trainable_labels(df: DataFrame, label_col: str = LABEL_COL, valid=(0, 1)) -> dict:
    """Refuse to train unless every label is valid and at least two classes occur.

    Runs one small aggregation (one row per distinct label value) and returns
    the counts by label.  At most a few rows reach the driver: any value
    beyond the valid ones already fails the check.
    """
    counts = {r["label"]: r["rows"] for r in label_counts(df, label_col, valid).limit(len(valid) + 8).collect()}
    invalid = {k: v for k, v in counts.items() if k not in valid}
    if invalid:
        raise ValueError(f"labels outside {set(valid)} (null included): {invalid}")
    if len(counts) < 2:
        raise ValueError(f"need at least two label values to train, found {sorted(counts)}")
    return counts


def prepare_training_table(frames: dict[str, DataFrame], spec: CatalogSpec = DEFAULT_SPEC,
                           check_labels: bool = True) -> DataFrame:
    """Union the sources, collapse the label, drop excluded columns, NaN as null.

    With ``check_labels`` the label check runs before anything is returned, so
    a job writing this table fails before writing.
    """
    stacked = union_sources(frames, source_col=None, column_order=spec.column_names)
    table = training_table(collapse_label(stacked, spec), spec)
    if check_labels:
        assert_trainable_labels(table)
    return table


def missing_value_profile(frames: dict[str, DataFrame], spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Nulls and NaNs per source and column, from one aggregation per source.

    Each source is scanned once; the per-column counts are computed by a
    single partial (map-side) aggregate and unpivoted afterwards.
    """
    stacked = union_sources(frames, source_col=SOURCE_COL, column_order=spec.column_names)
    columns = [c for c in spec.column_names if c in stacked.columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
        if isinstance(stacked.schema[c].dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"__x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__x{i}"))
    # One aggregate per source without grouping, so that an empty source has its rows too.
    per_source = reduce(DataFrame.unionByName, [
        stacked.where(F.col(SOURCE_COL) == name).agg(*aggs).withColumn(SOURCE_COL, F.lit(name)) for name in frames])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"), F.col(f"__x{i}").alias("nan_rows"))
        for i, c in enumerate(columns)
    ])
    return (
        per_source.select(SOURCE_COL, F.col("__rows").alias("rows"), F.inline(entries))
        .select(
            SOURCE_COL, "column_name", "rows", "null_rows", "nan_rows",
            (F.col("null_rows") + F.col("nan_rows")).alias("missing_rows"),
        )
    )


def column_roles(field_roles: DataFrame, catalog_schema: T.StructType) -> DataFrame:
    """Each catalogue column's role: the declared one, else numeric or other by type.

    ``field_roles`` holds declared roles; a column without one is ``numeric``
    when its catalogue type is numeric and ``other`` otherwise.  The schema
    side is a catalogue-sized lookup table built from metadata.
    """
    spark = field_roles.sparkSession
    types = spark.createDataFrame(
        [(f.name, i + 1, isinstance(f.dataType, T.NumericType)) for i, f in enumerate(catalog_schema.fields)],
        "column_name string, position bigint, is_numeric boolean",
    )
    declared = field_roles.select("column_name", F.col("role").alias("declared_role"))
    return (
        types.join(F.broadcast(declared), "column_name", "left")
        .select(
            "column_name",
            F.col("position").alias("ordinal"),
            F.coalesce(
                F.col("declared_role"),
                F.when(F.col("is_numeric"), F.lit("numeric")).otherwise(F.lit("other")),
            ).alias("role"),
        )
    )
