"""Jobs over the labelled catalogues: preparation, split, fitted features, checks.

Each job takes a session and the folder holding the catalogue tables and
returns a DataFrame.  Jobs that depend on the holdout split tag rows through
the split's cut-off key -- a projection -- rather than joining a split table.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.numbers import nan_to_null
from starsieve.functions.rules import stand_in_prediction, verdict
from starsieve.operators import features as feat
from starsieve.operators import metrics, prepare, quantiles, split
from starsieve.operators.model import BoostingParams, fit_preprocessing, mean_model, vocabulary_model
from starsieve.session import read_table, work_path
from starsieve.sources.sinks import read_table as read_output
from starsieve.sources.sinks import write_table
from starsieve.spec import DEFAULT_SPEC, CatalogSpec

POSITIVE_TABLE = "habitable_planets"
NEGATIVE_TABLE = "unhabitable_planets"
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42


def catalogue_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The positive and negative catalogues, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in (POSITIVE_TABLE, NEGATIVE_TABLE)}


def stacked_catalogue(spark: SparkSession, data_dir: str, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    return prepare.union_sources(catalogue_sources(spark, data_dir), prepare.SOURCE_COL, spec.column_names)


def prepared(spark: SparkSession, data_dir: str, spec: CatalogSpec = DEFAULT_SPEC, check_labels=True) -> DataFrame:
    return prepare.prepare_training_table(catalogue_sources(spark, data_dir), spec, check_labels=check_labels)


@dataclass
class HoldoutData:
    """The training table tagged with ``is_test`` and the split that tagged it."""

    rows: DataFrame
    cutoff: split.HashCutoff

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test")).drop("is_test")


def holdout_data(spark: SparkSession, data_dir: str, spec: CatalogSpec = DEFAULT_SPEC,
                 fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED, check_labels=True) -> HoldoutData:
    return held_out(prepared(spark, data_dir, spec, check_labels), spec, fraction, seed)


def held_out(rows: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, fraction: float = HOLDOUT_FRACTION,
             seed: int = HOLDOUT_SEED) -> HoldoutData:
    """Split a training table by name."""
    cutoff = split.holdout_cutoff(rows, spec.name_col, fraction, seed)
    tagged = rows.select(spec.name_col, cutoff.is_test(F.col(spec.name_col)).alias("is_test"),
                         *[c for c in rows.columns if c != spec.name_col])
    return HoldoutData(tagged, cutoff)


# ----- preparation -----------------------------------------------------------
def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both catalogues stacked by column name, every row kept, tagged with its source table."""
    return stacked_catalogue(spark, data_dir)


def collapse_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stacked row's name and its two-class label (2 read as 1)."""
    spec = DEFAULT_SPEC
    stacked = prepare.collapse_label(stacked_catalogue(spark, data_dir, spec), spec)
    return stacked.select(spec.name_col, spec.label_col)


def training_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked rows without excluded columns: name, the 24 features in catalogue order, label."""
    spec = DEFAULT_SPEC
    stacked = prepare.collapse_label(stacked_catalogue(spark, data_dir, spec), spec)
    return prepare.training_projection(stacked, spec)


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue column's classifier role: declared, else numeric or other by type."""
    stacked = prepare.union_sources(catalogue_sources(spark, data_dir), None, DEFAULT_SPEC.column_names)
    return prepare.column_roles(read_table(spark, data_dir, "field_roles"), stacked.schema)


def prepare_training_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the training table (after the label check) and return it read back."""
    table = prepared(spark, data_dir)
    path = output_path or work_path(spark, "training-table")
    write_table(table, path)
    return read_output(spark, path)


def validate_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per collapsed label value and whether the binary classifier accepts it."""
    spec = DEFAULT_SPEC
    stacked = prepare.collapse_label(stacked_catalogue(spark, data_dir, spec), spec)
    return prepare.label_counts(stacked, spec.label_col)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts per catalogue and column."""
    return prepare.missing_value_profile(catalogue_sources(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planet names listed more than once across both catalogues.

    Repeated listings weigh twice in training and, when their copies disagree,
    feed the classifier conflicting values.  One row per repeated name: how
    many rows carry it, in how many catalogues, how many distinct versions of
    the row exist and how many distinct labels they give.  Names are counted
    first, so only the rows of repeated ones are compared.
    """
    spec = DEFAULT_SPEC
    stacked = stacked_catalogue(spark, data_dir, spec)
    version = F.struct(*[F.col(c) for c in spec.column_names if c != spec.name_col])
    repeated = stacked.groupBy(F.col(spec.name_col).alias("_name")).agg(F.count("*").alias("_n")).where("_n > 1")
    return (
        stacked.join(repeated, F.col(spec.name_col).eqNullSafe(F.col("_name")), "left_semi").groupBy(spec.name_col)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source").alias("sources"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct(spec.label_col).alias("labels"),
        )
    )


def catalog_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planet names on more than one row of both catalogues, and the fields in which their rows disagree.

    Null and NaN are the same missing value, which disagrees with a present
    one.  Only the rows of repeated names are read in full.
    """
    spec = DEFAULT_SPEC
    name = spec.name_col
    stacked = stacked_catalogue(spark, data_dir, spec).where(F.col(name).isNotNull())
    repeated = stacked.groupBy(name).agg(F.count("*").alias("copies")).where("copies > 1")
    numeric = {c for c, kind in spec.columns if kind == "double"}
    fields = [c for c in spec.column_names if c != name]
    checks = []
    for c in fields:
        value = nan_to_null(F.col(c)) if c in numeric else F.col(c)
        differs = (F.min(value) != F.max(value)) | ((F.count(value) > 0) & (F.count(value) < F.count("*")))
        checks.append(F.when(differs, F.lit(c)))
    return (stacked.join(repeated.select(name), name, "left_semi").groupBy(name)
            .agg(F.count("*").alias("copies"), F.array_compact(F.array(*checks)).alias("disagreeing_fields")))


# ----- split ------------------------------------------------------------------
def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct planet name and whether it is in the seeded 20% test set."""
    spec = DEFAULT_SPEC
    names = stacked_catalogue(spark, data_dir, spec).select(spec.name_col)
    return split.holdout_split(names, spec.name_col, HOLDOUT_FRACTION, HOLDOUT_SEED)


def holdout_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance on each side of the (unstratified) holdout split."""
    return split.label_balance(holdout_data(spark, data_dir, check_labels=False).rows)


# ----- fitted features -----------------------------------------------------------
def _preprocessing(spark, data_dir, spec=DEFAULT_SPEC):
    data = holdout_data(spark, data_dir, spec)
    return data, fit_preprocessing(data.train, spec, BoostingParams())


def _mean_imputer(train, spec=DEFAULT_SPEC):
    """Only the numeric fill values, for jobs that need nothing else."""
    return feat.MeanImputer(inputCols=spec.numeric_features).fit(train)


def _mode_imputer(spark, data_dir, spec=DEFAULT_SPEC):
    data = holdout_data(spark, data_dir, spec)
    return data, feat.ModeImputer(inputCols=list(spec.categorical)).fit(data.train)


def impute_mean_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and present-value count per numeric feature."""
    m = _mean_imputer(holdout_data(spark, data_dir).train)
    fills, present = m.fill_values, m.present_rows
    return spark.createDataFrame(
        [(c, fills[c], present[c]) for c in m.getInputCols()], "column_name string, fill_value double, present_rows bigint")


def feature_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with and without a training value; empty ones are dropped, not fatal."""
    m = _mean_imputer(holdout_data(spark, data_dir).train)
    present = m.present_rows
    return spark.createDataFrame(
        [(c, present[c], present[c] > 0) for c in m.getInputCols()],
        "column_name string, present_rows bigint, kept boolean")


def impute_mean_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with missing numbers filled by the training means."""
    spec = DEFAULT_SPEC
    data = holdout_data(spark, data_dir, spec)
    m = _mean_imputer(data.train, spec)
    return m.transform(data.rows).select(spec.name_col, "is_test", *m.kept)


def impute_mode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mode and its row count per categorical feature."""
    _, m = _mode_imputer(spark, data_dir)
    modes, counts = m.modes_map, m.mode_rows
    return spark.createDataFrame(
        [(c, modes[c], counts[c]) for c in m.getInputCols()], "column_name string, fill_value string, value_rows bigint")


def impute_mode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with null categories filled by the training modes."""
    spec = DEFAULT_SPEC
    data, m = _mode_imputer(spark, data_dir, spec)
    return m.transform(data.rows).select(spec.name_col, "is_test", *spec.categorical)


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training categories of each categorical feature with their indicator slots."""
    data, modes = _mode_imputer(spark, data_dir)
    return feat.category_slots(modes.transform(data.train), modes.getInputCols())


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays over the training vocabulary for every row; unseen values are all zeros."""
    spec = DEFAULT_SPEC
    data, modes = _mode_imputer(spark, data_dir, spec)
    vocabulary = feat.OneHotVocabulary(inputCols=list(spec.categorical)).fit(modes.transform(data.train))
    encoded = vocabulary.transform(modes.transform(data.rows))
    return encoded.select(spec.name_col, "is_test", *[c + feat.ONEHOT_SUFFIX for c in spec.categorical])


def feature_layout_rows(model, spec: CatalogSpec = DEFAULT_SPEC) -> list[tuple[int, str, str | None]]:
    layout = [(c, None) for c in mean_model(model).kept]
    vocab = vocabulary_model(model).vocab
    for c in spec.categorical:
        layout += [(c, cat) for cat in vocab.get(c, [])]
    return [(i, c, cat) for i, (c, cat) in enumerate(layout)]


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the assembled feature array: kept numbers, then one slot per category."""
    _, model = _preprocessing(spark, data_dir)
    return spark.createDataFrame(feature_layout_rows(model), "position int, source_column string, category string")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature array per row: imputed numbers then category indicators."""
    spec = DEFAULT_SPEC
    data, model = _preprocessing(spark, data_dir, spec)
    return model.transform(data.rows).select(spec.name_col, "is_test", "label", "features")


@contextmanager
def _imputed_training(spark, data_dir, spec=DEFAULT_SPEC):
    """The training rows' imputed numbers with the label, and the numbers' names.

    The rows are read once, for the means too, and kept in memory or on local disk while in use.
    """
    train = holdout_data(spark, data_dir, spec).train.drop(spec.name_col, *spec.categorical, *spec.passthrough).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = _mean_imputer(train, spec)
        yield m.transform(train).select(*m.kept, "label"), m.kept
    finally:
        train.unpersist()


def quantile_bin_16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 16-bin quantile thresholds per kept numeric feature of the training rows."""
    with _imputed_training(spark, data_dir) as (rows, kept):
        th = quantiles.exact_thresholds(rows, kept, 16)
    return spark.createDataFrame([(c, th[c], len(th[c]) + 1) for c in kept],
                                 "column_name string, thresholds array<double>, bins_used int")


def quantile_bin_255(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (approximate) 255-bin thresholds the boosted trees split on."""
    with _imputed_training(spark, data_dir) as (rows, kept):
        th = feat.approximate_thresholds(rows, kept, 255)
    return spark.createDataFrame([(c, th[c], len(th[c]) + 1) for c in kept],
                                 "column_name string, thresholds array<double>, bins_used int")


def first_split_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best first split of a depth-one boosted tree over 16-bin numeric features."""
    from starsieve.operators.stump import best_stump

    with _imputed_training(spark, data_dir) as (rows, kept):
        th = quantiles.exact_thresholds(rows, kept, 16)
        best = best_stump(rows, kept, th)
        found = best.collect()  # at most one row
    return spark.createDataFrame(found, best.schema)


# ----- reports on a stand-in prediction -------------------------------------------
def _stand_in_scored(spark, data_dir, test_only=True, spec=DEFAULT_SPEC):
    data = holdout_data(spark, data_dir, spec)
    rows = data.test if test_only else data.rows
    return rows.select(
        spec.name_col, "label",
        stand_in_prediction(F.col("Planet_Temperature_Type"), F.col("Planet_Flux")).alias("prediction"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stand-in rule on the holdout rows."""
    return metrics.confusion_counts(_stand_in_scored(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in rule on the holdout rows."""
    return metrics.class_metrics(_stand_in_scored(spark, data_dir))


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and averaged metrics of the stand-in rule on the holdout rows."""
    return metrics.summary_metrics(_stand_in_scored(spark, data_dir))


def label_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict words for the stand-in rule's prediction on every training row."""
    spec = DEFAULT_SPEC
    rows = prepared(spark, data_dir, spec)
    pred = stand_in_prediction(F.col("Planet_Temperature_Type"), F.col("Planet_Flux"))
    return rows.select(spec.name_col, pred.alias("prediction"),
                       verdict(pred, spec.positive_verdict, spec.negative_verdict).alias("verdict"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file and header column, the type a header-driven CSV loader would infer."""
    from starsieve.sources.csv_export import infer_csv_types

    return infer_csv_types(read_table(spark, data_dir, "catalog_csv_lines"))


def check_csv_exports(spark: SparkSession, data_dir: str, problems_path: str | None = None) -> DataFrame:
    """Per export file, what would keep it from being loaded; every single problem goes to ``problems_path``."""
    from starsieve.sources.csv_export import check_csv_exports as check

    return check(read_table(spark, data_dir, "catalog_csv_lines"), problems_path or work_path(spark, "csv-problems"))
