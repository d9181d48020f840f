"""Log-loss boosted trees, grown over binned rows that stay where they are.

The training rows become blocks of small integers, one byte per measurement and
one per eight category indicators, spread evenly over the cluster.  Each tree
level is one job: tasks sum the residuals per node, feature and bin, and only
these sums come back to choose the splits.  Of two sibling nodes only the
smaller is summed; the other is what remains of their parent.

The trees are those of Spark's ``GBTClassifier`` (logistic loss, variance gain)
and are returned as its model, so scoring, saving and loading are Spark's.
Residuals are rounded to a fixed grid on which their sums are exact: a fit does
not depend on how the rows are partitioned.
"""

from __future__ import annotations

import gc
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 15
# A task has at least this many rows where there are enough, as starting it takes as long as summing them, and at most the second number.
TASK_ROWS = 250_000
PARTITION_ROWS = 4_000_000
GRID = 2.0 ** 24
# Margins are stored anew after so many rounds.  Between, tasks add the trees grown since: that takes less time than storing all blocks again.
RENEW_ROUNDS = 8
# More partial sums than this are first added up on the cluster.
MOST_PARTS = 64
FLAG_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(bool)  # byte -> its eight flags


@dataclass(frozen=True)
class Layout:
    """The columns behind the features, in order: bins, one 0/1 flag per category, and plain numbers with their cuts."""

    binned: tuple[str, ...]
    categories: tuple[tuple[str, tuple[str, ...]], ...]
    numbers: tuple[tuple[str, tuple[float, ...]], ...]
    width: int  # above every stored number, and at least 256

    @property
    def columns(self) -> list[str]:
        return [*self.binned, *(c for c, _ in self.categories), *(c for c, _ in self.numbers)]

    @property
    def bins(self) -> int:
        return len(self.binned)

    @property
    def flags(self) -> int:
        return sum(len(values) for _, values in self.categories)

    @property
    def features(self) -> int:
        return self.bins + self.flags + len(self.numbers)

    @property
    def flag_columns(self) -> int:
        return -(-self.flags // 8)

    @property
    def flag_bits(self) -> np.ndarray:
        """Which of its eight flags a stored number has."""
        return np.concatenate([FLAG_BITS, np.zeros((self.width - 256, 8), bool)])

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """One line per stored column: the bins, eight flags to a number, then the cut numbers."""
        kind, values = np.min_scalar_type(self.width - 1), dict(zip(self.columns, batch.columns))
        flags, first = np.zeros((self.flags, batch.num_rows), bool), 0
        for name, known in self.categories:
            slots = pc.fill_null(pc.index_in(values[name], pa.array(known, values[name].type)), -1).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(slots >= 0)
            flags[first + slots[rows], rows] = True
            first += len(known)
        lines = [values[name].to_numpy(zero_copy_only=False).astype(kind) for name in self.binned]
        lines += list(np.packbits(flags, axis=0).astype(kind))
        lines += [np.searchsorted(cuts, values[name].to_numpy(zero_copy_only=False)).astype(kind) for name, cuts in self.numbers]
        return np.array(lines, dtype=kind).reshape(len(lines), batch.num_rows)


@dataclass
class Node:
    rows: int
    total: float
    gain: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    column: int = -1
    right: np.ndarray | None = None  # per stored number: whether it goes to the right child
    cut: int = -1  # the same as a comparison: the numbers above ``cut`` or, for a category, those with the bit ``flag``
    flag: int = 0

    def goes_right(self, codes: np.ndarray) -> np.ndarray:
        column = codes[self.column]
        return (column & column.dtype.type(self.flag)) != 0 if self.flag else column > self.cut


def binned_blocks(df: DataFrame, label: str, layout: Layout, rows: int) -> RDD:
    """The ``rows`` rows of ``df`` as persisted blocks ``(stored columns, labels of -1 and 1, margins of 0)``."""
    def to_blocks(batches):
        held, n = [], 0

        def block():
            codes, labels = (np.concatenate(part, axis=-1) for part in zip(*held))
            return pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "labels": [labels.tobytes()]})

        for batch in batches:
            if batch.num_rows:
                held.append((layout.encode(batch), np.where(batch.column(batch.num_columns - 1).to_numpy() > 0.5, 1, -1).astype(np.int8)))
                n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield block()
                held, n = [], 0
        if held:
            yield block()

    kind = np.min_scalar_type(layout.width - 1)

    def arrays(row):
        labels = np.frombuffer(row[1], np.int8)
        return np.frombuffer(row[0], kind).reshape(-1, len(labels)), labels, np.zeros(len(labels))

    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(min(cores, -(-rows // TASK_ROWS)), -(-rows // PARTITION_ROWS), 1)
    numbers = {name for name, _ in layout.numbers}
    given = df.select(*[F.col(c).cast("double") if c in numbers else F.col(c) for c in layout.columns], F.col(label).cast("double"))
    return given.mapInArrow(to_blocks, "codes binary, labels binary").repartition(parts).rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK)


def _places(codes: np.ndarray, tree: dict[int, Node], wanted: list[int]) -> np.ndarray:
    """Per row the place in ``wanted``, from 1, of the node that it is in, or 0; node ``k`` has the children ``2k`` and ``2k + 1``.

    Whole columns are compared at a time, which costs far less than following each row.
    """
    above = {k >> up for k in wanted for up in range(1, k.bit_length())}
    inside = {1: np.ones(codes.shape[1], bool)}
    for k in sorted(above):
        here, right = inside.pop(k), tree[k].goes_right(codes)
        right &= here
        inside[2 * k], inside[2 * k + 1] = here ^ right, right
    kind = np.min_scalar_type(len(wanted))
    places = np.zeros(codes.shape[1], kind)
    for place, k in enumerate(wanted, 1):
        places |= inside[k].view(np.uint8) * kind.type(place)
    return places


def _residuals(labels: np.ndarray, margins: np.ndarray, first: bool) -> np.ndarray:
    """What the next tree learns, in units of the grid: the labels at first, then the loss's negative gradient."""
    return labels * GRID if first else np.rint(4 * GRID * labels / (1 + np.exp(2 * labels * margins)))


@dataclass(frozen=True)
class Steps:
    """What a finished tree adds to the margins: ``sizes`` by the place of a row's leaf in ``leaves``, from 1."""

    splits: dict[int, Node]
    leaves: list[int]
    sizes: np.ndarray

    @classmethod
    def of(cls, tree: dict[int, Node], weight: float) -> Steps:
        leaves = [k for k, node in tree.items() if node.right is None]
        sizes = np.array([0.0] + [weight * (tree[k].total / tree[k].rows / GRID) for k in leaves])
        return cls({k: replace(node, right=None) for k, node in tree.items() if node.right is not None}, leaves, sizes)


def _moved(codes: np.ndarray, margins: np.ndarray, steps: list[Steps]) -> np.ndarray:
    """The margins after further trees."""
    for step in steps:
        margins = margins + step.sizes.take(_places(codes, step.splits, step.leaves), mode="clip")
    return margins


def _bin_sums(blocks: RDD, recent: list[Steps], tree: dict[int, Node], wanted: list[int], width: int, first: bool,
              rows: np.ndarray | None = None) -> np.ndarray:
    """Rows and residuals per stored column, wanted node and bin; ``rows`` are the former where they are known.

    ``recent`` are the trees that the stored margins lack.
    """
    counted = rows is None

    def sums(part):
        if not gc.get_freeze_count():
            gc.freeze()  # a worker looks through all its objects after each task, which takes as long as many a task here
        found = None
        for codes, labels, margins in part:
            if found is None:
                found = np.zeros((1 + counted, len(codes), len(wanted) * width))
            start = 0
            if tree:
                places = _places(codes, tree, wanted)
                here = np.flatnonzero(places)
                start = (places[here].astype(np.intp) - 1) * width
                codes, labels, margins = codes.take(here, axis=1, mode="clip"), labels[here], margins[here]
            residuals = _residuals(labels, _moved(codes, margins, recent), first)
            for c, column in enumerate(codes):
                place = column.astype(np.intp)
                place += start
                found[-1, c] += np.bincount(place, residuals, minlength=len(wanted) * width)
                if counted:
                    found[0, c] += np.bincount(place, minlength=len(wanted) * width)
        if found is not None:
            yield found

    parts = blocks.mapPartitions(sums)
    total = parts.treeReduce(np.add) if blocks.getNumPartitions() > MOST_PARTS else parts.reduce(np.add)
    total = total.reshape(1 + counted, -1, len(wanted), width)
    return total if counted else np.concatenate([rows[None], total])


def _best_split(node: Node, sums: np.ndarray, layout: Layout, present: np.ndarray, min_rows: int) -> None:
    """Give ``node`` the split with the largest gain, if one has any; ties go to the earlier feature and lower value."""
    def gains(rows, total):
        others, rest = node.rows - rows, node.total - total
        allowed = (rows >= min_rows) & (others >= min_rows)
        gain = total ** 2 / np.maximum(rows, 1) + rest ** 2 / np.maximum(others, 1) - node.total ** 2 / node.rows
        return np.where(allowed, gain, 0.0)

    first_number = layout.bins + layout.flag_columns
    upto = np.cumsum(sums, axis=2)
    on = (sums[:, layout.bins:first_number] @ layout.flag_bits).reshape(2, -1)[:, :layout.flags]
    by_value = gains(*upto)
    groups = [by_value[:layout.bins], gains(*on)[:, None], by_value[first_number:]]
    best, least = None, 1e-12 * node.total ** 2 / node.rows
    for g, group in enumerate(groups):
        if group.size and group.max() > (best[0] if best else least):
            best = (group.max(), g, *np.unravel_index(group.argmax(), group.shape))
    if not best:
        return
    gain, g, i, cut = best
    node.gain = float(gain / node.rows / GRID ** 2)
    if g == 1:
        node.feature, node.column, node.threshold = layout.bins + int(i), layout.bins + int(i) // 8, 0.5
        node.right, node.flag = layout.flag_bits[:, i % 8], 128 >> int(i) % 8
        return
    node.feature = int(i) + (layout.bins + layout.flags if g else 0)
    node.column = int(i) + (first_number if g else 0)
    following = cut + 1 + int(np.argmax(present[node.column, cut + 1:]))
    node.threshold = float(layout.numbers[i][1][cut]) if g else (cut + following) / 2.0
    node.right, node.cut = np.arange(layout.width) > cut, int(cut)


def _grow_tree(blocks: RDD, recent: list[Steps], layout: Layout, max_depth: int, min_rows: int,
               rows: np.ndarray | None) -> tuple[dict[int, Node], np.ndarray]:
    """The next tree, and the rows per stored column and bin, which are the same for every tree: ``rows``, but for the first."""
    first = rows is None
    tree: dict[int, Node] = {}
    level, wanted, above, present = [1], [1], {}, None
    for _ in range(max_depth):
        found = _bin_sums(blocks, recent, tree, wanted, layout.width, first, None if tree else rows)
        sums = {k: found[:, :, i] for i, k in enumerate(wanted)}
        if not tree:
            rows = found[0]
            present = sums[1][0] > 0
            tree[1] = Node(int(sums[1][0, 0].sum()), float(sums[1][1, 0].sum()))
        for k in wanted:
            if k > 1:
                sums[k ^ 1] = above[k // 2] - sums[k]
        children, wanted = [], []
        for k in level:
            node = tree[k]
            _best_split(node, sums[k], layout, present, min_rows)
            if node.right is not None:
                n, total = sums[k][:, node.column, node.right].sum(axis=1)
                tree[2 * k], tree[2 * k + 1] = Node(node.rows - int(n), node.total - float(total)), Node(int(n), float(total))
                children += [2 * k, 2 * k + 1]
                wanted.append(min(2 * k, 2 * k + 1, key=lambda c: tree[c].rows))
        level, above = children, sums
        if not level:
            break
    return tree, rows


def _with_trees(blocks: RDD, steps: list[Steps]) -> RDD:
    """The blocks with the predictions of the trees behind ``steps`` added to the margins."""
    return blocks.map(lambda block: (*block[:2], _moved(block[0], block[2], steps))).persist(StorageLevel.MEMORY_AND_DISK)


def boost(blocks: RDD, layout: Layout, settings: GBTClassifier) -> GBTClassificationModel:
    """Grow the trees that ``settings`` asks for over ``blocks`` and return them as its fitted model."""
    steps, weights, current, stored, rows = [], [], blocks, 0, None
    gateway = SparkSession.active().sparkContext._gateway
    with ThreadPoolExecutor(1) as pool:  # a tree is handed to Spark while the next one grows
        grown = []
        for number in range(settings.getMaxIter()):
            if number - stored == RENEW_ROUNDS:
                before, current, stored = current, _with_trees(blocks, steps), number
                if before is not blocks:
                    before.unpersist()
            tree, rows = _grow_tree(current, steps[stored:], layout, settings.getMaxDepth(), settings.getMinInstancesPerNode(), rows)
            weights.append(settings.getStepSize() if number else 1.0)
            steps.append(Steps.of(tree, weights[-1]))
            grown.append(pool.submit(_spark_tree, gateway, tree, layout.features))
        if current is not blocks:
            current.unpersist()
        return _spark_model(gateway, [tree.result() for tree in grown], weights, layout.features, settings)


def _spark_tree(gateway, tree: dict[int, Node], features: int):
    """The tree as Spark's own.  Nodes keep their rows, sum and gain; the spread within a node is not recorded."""
    spark = gateway.jvm.org.apache.spark
    leaf, inner, cut = spark.ml.tree.LeafNode, spark.ml.tree.InternalNode, spark.ml.tree.ContinuousSplit
    variance, vectors = spark.mllib.tree.impurity.VarianceCalculator, spark.mllib.linalg.Vectors

    def build(k):
        node = tree[k]
        total = node.total / GRID
        summary, mean = variance(vectors.parse(f"[{float(node.rows)},{total},NaN]").toArray(), node.rows), total / node.rows
        if node.right is None:
            return leaf(mean, float("nan"), summary)
        return inner(mean, float("nan"), node.gain, build(2 * k), build(2 * k + 1), cut(node.feature, node.threshold), summary)

    return spark.ml.regression.DecisionTreeRegressionModel(f"dtr_{uuid.uuid4().hex[:12]}", build(1), features)


def _spark_model(gateway, trees: list, weights: list[float], features: int, settings: GBTClassifier) -> GBTClassificationModel:
    """Spark's own model of the trees."""
    spark = gateway.jvm.org.apache.spark
    grown = gateway.new_array(spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    shares = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        grown[i], shares[i] = tree, float(weights[i])
    model = GBTClassificationModel(spark.ml.classification.GBTClassificationModel(settings.uid, grown, shares, features, 2))
    settings._copyValues(model)
    model._transfer_params_to_java()
    return model
