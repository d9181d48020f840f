"""The classifier: fitted preprocessing plus log-loss gradient-boosted trees.

One ``PipelineModel`` holds every fitted step -- mean and mode imputation, the
one-hot vocabulary, quantile bins and the trees of a ``GBTClassificationModel``
-- so a model is fitted once, saved as a folder and applied to any number of
rows without refitting.  Tree levels are grown from per-partition bin sums (see
:mod:`starsieve.operators.boosting`), so training scales out with the data; the
training table is persisted until its binned form is.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from starsieve.functions.rules import verdict
from starsieve.operators.boosting import Layout, binned_blocks, boost
from starsieve.operators.features import (
    BIN_SUFFIX,
    FeatureAssembler,
    MeanImputer,
    MeanImputerModel,
    ModeImputer,
    ModeImputerModel,
    OneHotVocabulary,
    OneHotVocabularyModel,
    QuantileBinner,
    QuantileBinnerModel,
    approximate_thresholds,
)
from starsieve.operators.prepare import LABEL_COL, assert_trainable_labels
from starsieve.operators.split import find_cutoff, test_size
from starsieve.session import ensure_checkpoint_dir
from starsieve.spec import DEFAULT_SPEC, CatalogSpec

# Size above which early stopping holds back a validation share (when "auto").
EARLY_STOPPING_MIN_ROWS = 10_000
# Most models fitted at the same time; each holds its binned training rows meanwhile.
PARALLEL_FITS = 5


@dataclass(frozen=True)
class BoostingParams:
    """Settings of the boosted trees; the defaults follow the classic recipe.

    100 rounds of log-loss boosting with learning rate 0.1, at least 20 rows
    per leaf, at most 255 bins per feature, trees of depth 5 (up to 32 leaves).
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    seed: int = 42
    validation_fraction: float = 0.1
    patience: int = 10
    tolerance: float = 1e-7


def build_pipeline(spec: CatalogSpec = DEFAULT_SPEC, params: BoostingParams = BoostingParams(), binned: bool = True) -> Pipeline:
    """Preprocessing stages."""
    numeric = spec.numeric_features
    stages = [
        MeanImputer(inputCols=numeric),
        ModeImputer(inputCols=list(spec.categorical)),
        OneHotVocabulary(inputCols=list(spec.categorical)),
    ]
    if binned:
        stages.append(QuantileBinner(inputCols=numeric, maxBins=params.max_bins))
    stages.append(FeatureAssembler(inputCols=numeric, categoricalCols=list(spec.categorical),
                                   passthroughCols=list(spec.passthrough), binned=binned))
    return Pipeline(stages=stages)


def tree_settings(params: BoostingParams = BoostingParams(), rounds: int | None = None) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features_vec", labelCol=LABEL_COL, lossType="logistic",
        maxIter=rounds or params.rounds, stepSize=params.learning_rate, maxDepth=params.max_depth,
        minInstancesPerNode=params.min_rows_per_leaf, maxBins=params.max_bins + 1,
        seed=params.seed, subsamplingRate=1.0, featureSubsetStrategy="all",
    )


def stage(model: PipelineModel, kind):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    raise KeyError(kind.__name__)


def mean_model(model: PipelineModel) -> MeanImputerModel:
    return stage(model, MeanImputerModel)


def mode_model(model: PipelineModel) -> ModeImputerModel:
    return stage(model, ModeImputerModel)


def vocabulary_model(model: PipelineModel) -> OneHotVocabularyModel:
    return stage(model, OneHotVocabularyModel)


def binner_model(model: PipelineModel) -> QuantileBinnerModel:
    return stage(model, QuantileBinnerModel)


def trees(model: PipelineModel) -> GBTClassificationModel:
    return stage(model, GBTClassificationModel)


def _training_input(df: DataFrame, spec: CatalogSpec) -> DataFrame:
    cols = [c for c in spec.numeric_features + list(spec.categorical) + list(spec.passthrough) if c in df.columns]
    return df.select(*cols, F.col(LABEL_COL).cast("double").alias(LABEL_COL))


def fit_classifier(train: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, params: BoostingParams = BoostingParams(),
                   rounds: int | None = None) -> PipelineModel:
    """Fit preprocessing and boosted trees on ``train`` (a training table).

    Refuses to start unless labels are exactly two valid classes.  The
    training rows are persisted while the preprocessing is fitted, and then
    only in the compact form that the trees are grown from.
    """
    data = _training_input(train, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = sum(assert_trainable_labels(data).values())
        preprocessing = build_pipeline(spec, params).fit(data)
        ready = preprocessing.transform(data)
        layout = _layout(preprocessing, ready, spec, params)
        blocks = binned_blocks(ready, LABEL_COL, layout, rows)
        blocks.count()
    finally:
        data.unpersist()
    try:
        return PipelineModel([*preprocessing.stages, boost(blocks, layout, tree_settings(params, rounds))])
    finally:
        blocks.unpersist()


def _layout(preprocessing: PipelineModel, ready: DataFrame, spec: CatalogSpec, params: BoostingParams) -> Layout:
    """The columns behind the assembled features; those passed through unbinned are cut at up to ``max_bins`` quantiles."""
    passed = list(spec.passthrough)
    cuts = approximate_thresholds(ready.select(*[F.col(c).cast("double").alias(c) for c in passed]), passed, params.max_bins)
    return Layout(binned=tuple(c + BIN_SUFFIX for c in mean_model(preprocessing).kept),
                  categories=tuple((c, tuple(values)) for c, values in vocabulary_model(preprocessing).vocab.items()),
                  numbers=tuple((c, tuple(cuts[c])) for c in passed), width=max(256, params.max_bins + 1))


def fit_classifiers(trains: list[DataFrame], spec: CatalogSpec = DEFAULT_SPEC, params: BoostingParams = BoostingParams()) -> list[PipelineModel]:
    """One model per training table, fitted side by side: while one waits for its next job, others use the cluster."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(inheritable_thread_target(trains[0].sparkSession)(lambda train: fit_classifier(train, spec, params)), trains))


def fit_preprocessing(train: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, params: BoostingParams = BoostingParams(),
                      binned: bool = False) -> PipelineModel:
    """Fit only the imputation and encoding stages (no trees)."""
    return build_pipeline(spec, params, binned=binned).fit(train)


def predict(model: PipelineModel, df: DataFrame, keep=()) -> DataFrame:
    """Class-1 probability and the predicted class for every row of ``df``.

    ``prediction`` is 1 exactly when the probability exceeds 0.5.
    """
    scored = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p1.alias("probability"),
                         F.when(p1 > F.lit(0.5), 1).otherwise(0).cast("int").alias("prediction"))


def with_verdict(scored: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    return scored.withColumn("verdict", verdict(F.col("prediction"), spec.positive_verdict, spec.negative_verdict))


def _prepared_for_trees(model: PipelineModel, df: DataFrame) -> DataFrame:
    prepared = df
    for s in model.stages[:-1]:
        prepared = s.transform(prepared)
    return prepared


def mllib_loss_by_round(model: PipelineModel, df: DataFrame) -> list[float]:
    """Mean log-loss after each round from MLlib's own per-round evaluation (unclipped).

    MLlib reports its logistic loss as ``2 * log(1 + exp(-2 y F))``, twice the
    usual log-loss of the probability ``sigmoid(2F)``; it is halved here.
    """
    prepared = _prepared_for_trees(model, df).withColumn(LABEL_COL, F.col(LABEL_COL).cast("double"))
    return [float(x) / 2.0 for x in trees(model).evaluateEachIteration(prepared)]


def log_loss_by_round(model: PipelineModel, df: DataFrame, eps: float = 1e-15) -> list[float]:
    """Mean log-loss on ``df`` after each boosting round, probabilities clipped to ``[eps, 1 - eps]``.

    Each tree's prediction is added as a column.  Their running sum is the
    margin ``F`` after each round, which gives the class-1 probability
    ``sigmoid(2F)``.  Losses are summed per batch of rows and round first.
    """
    gbt = trees(model)
    scored = _prepared_for_trees(model, df)
    names = []
    for i, tree in enumerate(gbt.trees):
        name = f"__tree{i}"
        scored = tree.copy().setFeaturesCol(gbt.getFeaturesCol()).setPredictionCol(name).transform(scored)
        names.append(name)
    steps = F.array(*[F.col(n) * F.lit(float(w)) for n, w in zip(names, gbt.treeWeights)])

    def batch_losses(batches):
        for batch in batches:
            if len(batch):
                label = batch[LABEL_COL].to_numpy()[:, None]
                margin = np.stack(batch["steps"].to_numpy()).cumsum(axis=1)
                p = np.clip(1 / (1 + np.exp(-2 * margin)), eps, 1 - eps)
                loss = -(label * np.log(p) + (1 - label) * np.log(1 - p)).sum(axis=0)
                yield pd.DataFrame({"round": np.arange(len(loss)), "loss": loss, "rows": len(batch)})

    per_round = (
        scored.select(F.col(LABEL_COL).cast("double").alias(LABEL_COL), steps.alias("steps"))
        .mapInPandas(batch_losses, "round int, loss double, rows long")
        .groupBy("round").agg((F.sum("loss") / F.sum("rows")).alias("loss"))
        .collect()
    )
    return [r["loss"] for r in sorted(per_round, key=lambda r: r["round"])]


@dataclass(frozen=True)
class EarlyStoppedFit:
    model: PipelineModel
    training_rows: int
    validation_rows: int
    rounds_fitted: int

    @property
    def early_stop(self) -> bool:
        return self.rounds_fitted < BoostingParams().rounds


def stopping_round(losses: list[float], baseline: float, patience: int, tolerance: float) -> int:
    """Rounds kept when stopping after ``patience`` rounds without an improvement above ``tolerance``.

    ``losses[r - 1]`` is the validation loss after round ``r``; ``baseline`` is
    the loss before any round.  Fitting stops at the first round whose last
    ``patience`` losses all fail to beat the loss ``patience`` rounds earlier by
    more than ``tolerance``.
    """
    scores = [baseline] + list(losses)
    for r in range(1, len(scores)):
        if r >= patience:
            reference = scores[r - patience]
            recent = scores[r - patience + 1: r + 1]
            if not any(x < reference - tolerance for x in recent):
                return r
    return len(losses)


def _numbered_copies(df: DataFrame, name: str, run: int = 10_000) -> DataFrame:
    """The rows of ``df`` with a column that numbers equal rows from 0.

    Equal rows are counted, then written out again in runs of bounded length,
    so that a row repeated any number of times is spread over many tasks.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    runs = counted.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(run).cast("long"))))
    last = F.least(F.col("_first") + run, F.col("_n")) - 1
    return runs.repartition(*df.columns, "_first").select(*df.columns, F.explode(F.sequence("_first", last)).alias(name))


def hold_back(data: DataFrame, fraction: float, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Split off ``ceil(fraction * n)`` rows: the rest, those rows, and their number.

    They are chosen by seeded hash order of the rows' contents, equal rows told
    apart by a number, so the choice is the same however the rows are partitioned.
    """
    ensure_checkpoint_dir(data.sparkSession)
    numbered = _numbered_copies(data, "_copy")
    rows = numbered.withColumn("_row", F.sha2(F.to_json(F.struct(*numbered.columns)), 256)).drop("_copy").checkpoint(eager=True)
    n = rows.count()
    held = test_size(n, fraction)
    chosen = find_cutoff(rows.select("_row"), "_row", seed, held, n_keys=n).is_test(F.col("_row"))
    return rows.where(~chosen).drop("_row"), rows.where(chosen).drop("_row"), held


def fit_with_early_stopping(train: DataFrame, spec: CatalogSpec = DEFAULT_SPEC,
                            params: BoostingParams = BoostingParams(),
                            enabled: bool | str = "auto") -> EarlyStoppedFit:
    """Fit with size-triggered early stopping on a held-back validation share.

    With ``enabled="auto"`` early stopping applies above 10,000 training rows:
    a share of the rows is held back (see :func:`hold_back`) and never used to
    fit.  Trees are fitted for all rounds, the validation loss of every round is
    computed in one pass, and the patience rule says how many of the trees stay.
    """
    data = _training_input(train, spec)
    n = data.count()
    active = (n > EARLY_STOPPING_MIN_ROWS) if enabled == "auto" else bool(enabled)
    if not active:
        return EarlyStoppedFit(fit_classifier(train, spec, params), n, 0, params.rounds)
    fit_rows, val_rows, m = hold_back(data, params.validation_fraction, params.seed)
    model = fit_classifier(fit_rows, spec, params)
    losses = log_loss_by_round(model, val_rows)
    baseline = math.log(2.0)  # the trees start from a zero margin: probability 0.5
    rounds = stopping_round(losses, baseline, params.patience, params.tolerance)
    return EarlyStoppedFit(first_rounds(model, rounds), n, m, rounds)


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The model as it was after the first ``rounds`` boosting rounds: later trees only correct earlier ones."""
    full = trees(model)
    grown = full.trees
    if rounds >= len(grown):
        return model
    gateway = SparkSession.active().sparkContext._gateway
    spark_ml = gateway.jvm.org.apache.spark.ml
    kept = gateway.new_array(spark_ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i in range(rounds):
        kept[i], weights[i] = grown[i]._java_obj, float(full.treeWeights[i])
    cut = GBTClassificationModel(spark_ml.classification.GBTClassificationModel(full.uid, kept, weights, full.numFeatures, full.numClasses))
    full._copyValues(cut)
    return PipelineModel([cut if s is full else s for s in model.stages])


def save_model(model: PipelineModel, path: str) -> None:
    """Save every fitted value (means, modes, vocabularies, bins, trees) to a new folder ``path``.

    The model is written beside ``path`` and renamed when it is whole, so a
    save that was interrupted leaves nothing there.
    """
    unfinished = f"{path.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}"
    model.write().save(unfinished)
    context = SparkSession.active().sparkContext
    source, target = (context._jvm.org.apache.hadoop.fs.Path(p) for p in (unfinished, path))
    files = source.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"{path} exists already; the model stays in {unfinished}")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
