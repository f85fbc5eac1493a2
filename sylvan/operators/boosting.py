"""Gradient boosting of decision trees as a loop of Spark jobs.

Training follows the second-order boosting algorithm: each round computes the
gradient and hessian of every row from its current margin, grows one tree per
margin (one per class for softmax) level by level, and adds the tree's leaf
value to every row's margin.

Scale design:

* The input is read once and kept in a checkpoint.  Features are binned against at
  most ``max_bin - 1`` cut points each (exact quantiles by default), so the training table
  has two bytes per feature, the label, the weight and the margins.
* A tree level is one Spark job.  Every task adds up its rows in dense arrays (see
  ``tree_growing``), so what leaves it is bounded by trees x nodes x features x bins and not
  by the row count.  Small sums are merged on the driver; beyond ``MERGE_BYTES`` they are
  merged and searched in tasks, one per tree and node, and only the splits come back.
* Several models that share their rows can be trained in the same jobs, for example the folds
  and settings of a cross-validation (see ``model_selection``).
* Gradient sums are exact integers: the model does not depend on partitioning.
* With ``checkpoint_path`` the finished rounds are written every ``checkpoint_interval``
  rounds, with the cut points and parameters; a restarted run resumes from the latest one and
  rebuilds the margins of the finished rounds by scoring.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import tree_growing
from sylvan.operators.histogram import WEIGHT_SCALE, WEIGHT_TYPE, SplitParams
from sylvan.operators.quantiles import approx_cuts, collect_cuts, float_cuts
from sylvan.operators.scoring import margin_array
from sylvan.operators.tree_growing import Bundles, Growing, Shape
from sylvan.operators.trees import Node, TreeEnsemble
from sylvan.session import list_dir, path_exists, work_dir

OBJECTIVES = ("binary:logistic", "multi:softprob", "multi:softmax", "reg:squarederror")
# Partial histograms up to this size are merged on the driver.
MERGE_BYTES = 128 << 20
# Combinations of bins and labels up to which equal rows of any table are counted as one.
MAX_KINDS = 1 << 22
# Rows from which it pays to look for equal ones, however many combinations there may be.
MANY_ROWS = 1 << 18
# Training rows that a task holds at most.
TASK_ROWS = 1 << 23
# Parameters that may differ when a run is resumed.
RUN_PARAMS = ("num_round", "num_workers", "checkpoint_path", "checkpoint_interval", "lineage_interval", "extra")


@dataclass
class BoostParams:
    """Training parameters.  Feature values equal to ``missing``, NULL and NaN count as missing."""

    objective: str = "binary:logistic"
    num_class: int = 2
    num_round: int = 100
    max_depth: int = 6
    eta: float = 0.3
    reg_lambda: float = 1.0
    alpha: float = 0.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    max_delta_step: float = 0.0
    max_bin: int = 16
    tree_method: str = "hist"
    sketch_eps: float = 0.03
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    colsample_bylevel: float = 1.0
    scale_pos_weight: float = 1.0
    seed: int = 0
    missing: float = float("nan")
    base_score: float | None = None
    num_workers: int | None = None
    checkpoint_path: str | None = None
    checkpoint_interval: int = 0
    lineage_interval: int = 8
    extra: dict = field(default_factory=dict)

    def validate(self) -> None:
        if self.objective not in OBJECTIVES:
            raise ValueError(f"objective must be one of {OBJECTIVES}")
        for name in ("subsample", "colsample_bytree", "colsample_bylevel"):
            v = getattr(self, name)
            if not 0.0 < v <= 1.0:
                raise ValueError(f"{name} must be in (0, 1]")
        if self.max_depth < 1:
            raise ValueError("max_depth must be at least 1")
        if not 2 <= self.max_bin < tree_growing.MISSING:
            raise ValueError(f"max_bin must be from 2 to {tree_growing.MISSING - 1}")
        if self.objective.startswith("multi:") and self.num_class < 2:
            raise ValueError("softmax objectives need num_class >= 2")

    @property
    def margins(self) -> int:
        return self.num_class if self.objective.startswith("multi:") else 1

    @property
    def classes(self) -> int:
        """The class count a trained model reports: 1 for regression."""
        return 1 if self.objective == "reg:squarederror" else max(self.margins, 2)

    def of_the_model(self) -> dict:
        """The parameters that a trained model depends on, as text."""
        return {k: repr(v) for k, v in asdict(self).items() if k not in RUN_PARAMS}


def without_marker(value: Column, missing: float) -> Column:
    """A double feature in which NULL and the missing marker become NaN."""
    value = F.coalesce(value.cast("double"), F.lit(float("nan")))
    return value if np.isnan(missing) else F.when(value == F.lit(float(missing)), F.lit(float("nan"))).otherwise(value)


def _leaf_weight(g: float, h: float, p: BoostParams) -> float:
    if p.alpha:
        g = np.sign(g) * max(abs(g) - p.alpha, 0.0)
    denom = h + p.reg_lambda
    w = 0.0 if denom <= 0 else -g / denom
    if p.max_delta_step > 0:
        w = max(-p.max_delta_step, min(p.max_delta_step, w))
    return float(p.eta * w)


def _sample_features(frac: float, rng: np.random.Generator, pool: list[int]) -> list[int]:
    if frac >= 1.0:
        return list(pool)
    keep = max(1, int(np.floor(frac * len(pool))))
    return sorted(int(i) for i in rng.choice(pool, size=keep, replace=False))


class Trainer:
    """Grows several models on the same rows, round by round.

    ``runs`` are the models' parameters, which share ``SHARED``.  With ``fold``, an integer column, model i
    does not learn from the rows whose fold is ``held_out[i]``, but keeps their margins too.
    ``start`` is an earlier model that every run continues.  With ``remember``, the held-out rows of the first model
    keep their margins of up to so many rounds.
    """

    SHARED = ("objective", "num_class", "max_bin", "tree_method", "sketch_eps", "scale_pos_weight", "seed", "base_score")

    def __init__(
        self,
        df: DataFrame,
        features: list[Column],
        label: Column,
        runs: list[BoostParams],
        weight: Column | None = None,
        row_key: Column | None = None,
        fold: Column | None = None,
        held_out: list[int | None] | None = None,
        start: TreeEnsemble | None = None,
        cuts: list[list[float]] | None = None,
        remember: int = 0,
    ):
        for p in runs:
            p.validate()
            if any(getattr(p, name) != getattr(runs[0], name) for name in self.SHARED):
                raise ValueError(f"models trained together must share {self.SHARED}")
        self.runs, self.p, self.n_features = runs, runs[0], len(features)
        self.held_out = held_out or [None] * len(runs)
        self.remember = remember
        self.spark = df.sparkSession
        work_dir(self.spark)
        markers = list(dict.fromkeys(repr(p.missing) for p in runs))
        self.view = [markers.index(repr(p.missing)) for p in runs]
        rows = self._read(df, features, label, weight, row_key, fold, start, [float(m) for m in markers])
        self.base_score = self._scales(rows, weight is not None)
        if start is not None:
            self.base_score = start.base_score
        self.cuts = cuts or self._find_cuts(rows)
        self.bins = max(map(len, self.cuts), default=0) + 2
        self.bundles = Bundles.of(self.cuts, self.n_features)
        self.round = start.rounds if start is not None else 0
        # Row keys with a number below these are drawn; one for each sampling rate.
        self.below = sorted({self._below(p) for p in runs if p.subsample < 1.0})
        self.table = self._binned(rows).persist(StorageLevel.MEMORY_AND_DISK)
        self._previous: DataFrame | None = None
        self.models = [
            TreeEnsemble(self.p.objective, self.p.classes, self.base_score, list(start.nodes) if start else []) for _ in runs
        ]

    # ----- preparation ----------------------------------------------------
    def _read(self, df, features, label, weight, row_key, fold, start, markers) -> DataFrame:
        """The labelled rows with 32-bit features, once per missing marker; the input is read only here."""
        p = self.p
        y = label.cast("double")
        rows = df.where(y.isNotNull() & ~F.isnan(y))
        if p.objective.startswith("multi:"):
            y = F.when((y >= 0) & (y < p.num_class) & (F.floor(y) == y), y).otherwise(
                F.raise_error(F.concat(F.lit("label out of range for num_class: "), y.cast("string")))
            )
        w = weight.cast("double") if weight is not None else F.lit(1.0)
        if p.scale_pos_weight != 1.0:
            w = w * F.when(y == 1.0, F.lit(float(p.scale_pos_weight))).otherwise(F.lit(1.0))
        columns = [
            without_marker(f, marker).cast("float").alias(f"x{v * len(features) + i}")
            for v, marker in enumerate(markers) for i, f in enumerate(features)
        ]
        columns += [y.alias("y"), w.alias("w")]
        if any(r.subsample < 1.0 for r in self.runs):
            key = [row_key] if row_key is not None else [*(f.cast("float").cast("double") for f in features), y, w]
            columns.append(F.xxhash64(F.xxhash64(*key, F.lit(p.seed))).alias("rk"))
        if fold is not None:
            columns.append(fold.cast("int").alias("fold"))
        if start is not None:
            margin = margin_array(start, [without_marker(f, markers[0]) for f in features])
            columns.append(F.flatten(F.array_repeat(margin, len(self.runs))).alias("margin"))
        return rows.select(*columns).checkpoint()

    def _scales(self, rows: DataFrame, weighted: bool) -> float:
        """Set the units of exact sums from the largest label and weight; returns the base margin."""
        p = self.p
        found = rows.agg(
            F.max("w").alias("w"), F.bool_and(F.col("w") == F.floor("w")).alias("whole"), F.max(F.abs("y")).alias("y"),
            (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("mean"), F.count("*").alias("rows"),
        ).first()
        self.rows = found["rows"]
        largest = 2.0 ** math.ceil(math.log2(found["w"])) if found["w"] and found["w"] > 0 else 1.0
        self.largest_weight = largest
        self.weighted = weighted or p.scale_pos_weight != 1.0
        self.weight_unit = 1.0 if found["whole"] in (True, None) and largest <= 2**20 else 2.0**20 / largest
        gradient = 2.0**32
        if p.objective == "reg:squarederror" and found["y"]:
            # Without weights there is room for 20 more bits.
            gradient /= 2.0 ** max(0, math.ceil(math.log2(found["y"])) - (0 if self.weighted else 20))
        self.units = (gradient, 2.0**32)
        if p.base_score is not None:
            return float(p.base_score)
        return float(found["mean"] or 0.0) if p.objective == "reg:squarederror" else 0.0

    def _find_cuts(self, rows: DataFrame) -> list[list[float]]:
        p = self.p
        names = [c for c in rows.columns if c.startswith("x")]
        values = {c: F.col(c).cast("double") for c in names}
        # The row weight as an integer, in units of 2^-40 of the largest one.
        whole = f"CAST(floor(w / {self.largest_weight!r}D * {float(WEIGHT_SCALE)!r}D + 0.5D) AS {WEIGHT_TYPE})"
        weight = F.expr(whole) if self.weighted else None
        if p.tree_method == "approx":
            cuts = collect_cuts(approx_cuts(rows, values, p.max_bin, p.sketch_eps, weight), names)
        else:
            cuts = float_cuts(rows, names, p.max_bin, weight)
        return [[float(np.float32(c)) for c in cuts[n]] for n in names]

    def _binned(self, rows: DataFrame) -> DataFrame:
        """The training table: blocks of rows with binned features, label, weight and margins."""
        p, cuts, bundles = self.p, [np.array(c, np.float32) for c in self.cuts], self.bundles
        others = [c for c in rows.columns if not c.startswith("x")]
        codes = [f"b{i}" for i in range(len(bundles.sizes))]

        def encode(batches):
            import pyarrow as pa

            for batch in batches:
                bins = [tree_growing.encode(batch.column(f"x{i}").to_numpy(), c) for i, c in enumerate(cuts)]
                own = [pa.array(c) for c in bundles.codes(bins, batch.num_rows)]
                yield pa.RecordBatch.from_arrays([*own, *(batch.column(c) for c in others)], [*codes, *others])

        types = [f"{c} int" for c in codes] + [f"{c} {rows.schema[c].dataType.simpleString()}" for c in others]
        table, size = rows.mapInArrow(encode, ", ".join(types)), self.rows
        kinds = math.prod(len(c) + 2 for c in cuts) * max(p.margins, 2)
        few = kinds <= min(MAX_KINDS, size // 4) and p.objective != "reg:squarederror" and not self.weighted and not {"rk", "fold"} & set(others)
        runs = "rk" in others and size >= MANY_ROWS
        if runs:
            # Equal rows become neighbours; the key spreads those of a frequent kind over several tasks.
            keys = [c for c in table.columns if c != "rk"]
            table = table.repartitionByRange(*keys, "rk").sortWithinPartitions(*keys)
        elif few or (size >= MANY_ROWS and "rk" not in others):
            table = self._counted(table).checkpoint()
            size = table.count()
        want = max(int(p.num_workers or 0), self.spark.sparkContext.defaultParallelism)
        # Small tables aren't worth many tasks.
        want = max(min(want, size * len(self.runs) // tree_growing.BLOCK_ROWS + 1), size // TASK_ROWS)
        block = max(1024, min(tree_growing.BLOCK_ROWS, size // (8 * want)))
        columns = ["codes", "margin", *(c for c in table.columns if c not in codes and c != "margin"), *(["n"] if runs else []), *(["past"] if self.remember else [])]
        base, margins = self.base_score, len(self.runs) * p.margins
        packed = table.mapInArrow(
            lambda batches: tree_growing.blocks(batches, bundles, block, columns, base, margins, runs),
            ", ".join(["size int", *(f"{c} binary" for c in columns)]),
        )
        self.partitions = want
        packed = packed.repartition(want)
        if not self.below:
            return packed
        below, rnd = self.below, self.round
        return packed.mapInArrow(
            lambda batches: tree_growing.first_draws(batches, bundles, below, rnd), ", ".join(["size int", *(f"{c} binary" for c in [*columns, "drawn"])])
        )

    @staticmethod
    def _below(p: BoostParams) -> int:
        return int(p.subsample * 2**32)

    def _counted(self, table: DataFrame) -> DataFrame:
        """Equal rows as one, with their number ``n``; labels of a plain regression are added up instead of compared."""
        if self.p.objective != "reg:squarederror" or self.weighted or "fold" in table.columns:
            return table.groupBy(*table.columns).agg(F.count("*").alias("n"))
        whole = F.floor(F.col("y") * F.lit(self.units[0]) + 0.5)
        return table.groupBy(*(c for c in table.columns if c != "y")).agg(
            F.count("*").alias("n"), F.sum(F.shiftright(whole, 32)).alias("y_high"), F.sum(whole.bitwiseAND(F.lit(2**32 - 1))).alias("y_low")
        )

    def scores(self, past: bool = False) -> DataFrame:
        """``y, fold, n, margin`` of all rows, with the margins of all models; or those of held-out rows over past rounds.

        A row stands for ``n`` equal ones.
        """
        bundles, held_out = self.bundles, self.held_out[0] if past else None
        return self.table.mapInArrow(
            lambda batches: tree_growing.scored_rows(batches, bundles, held_out), "y double, fold int, n long, margin array<double>"
        )

    # ----- training -------------------------------------------------------
    def grow_round(self) -> None:
        """Add one tree per class to every model that still has rounds to go."""
        rnd, classes = self.round, self.p.margins
        trees, pools, totals = [], [], []
        for i, p in enumerate(self.runs):
            for c in range(classes if rnd < p.num_round else 0):
                drawn = self.below.index(self._below(p)) if p.subsample < 1.0 else None
                trees.append(Growing(Shape(), i, c, self.view[i] * self.n_features, self.held_out[i], drawn))
                pools.append(_sample_features(p.colsample_bytree, np.random.default_rng([p.seed, rnd, c, 0]), list(range(self.n_features))))
                totals.append({0: (0.0, 0.0)})
        for depth in range(max(p.max_depth for p in self.runs)):
            if not any(t.open for t in trees):
                break
            allowed = {}
            for i, t in enumerate(trees):
                p = self.runs[t.model]
                rng = np.random.default_rng([p.seed, rnd, t.cls, depth + 1])
                allowed[i] = np.isin(np.arange(self.n_features), _sample_features(p.colsample_bylevel, rng, pools[i]))
            found = self._splits(trees, allowed)
            if self._previous is not None:
                # The first job of a round has put the new table in the cache.
                self._previous.unpersist()
                self._previous = None
            for i, t in enumerate(trees):
                t.open = []
            for s in found:
                tree, node = trees[s["tree"]], s["node"]
                totals[s["tree"]][node] = (s["G"], s["H"])
                if s["f"] is None:
                    continue
                p = self.runs[tree.model]
                tree.shape.split(node, s["f"], s["k"], s["default_left"])
                threshold = self.cuts[tree.first_feature + s["f"]][s["k"]]
                self.models[tree.model].nodes.append(
                    Node(rnd, tree.cls, node, s["f"], threshold, s["default_left"], None, s["gain"], s["H"])
                )
                del totals[s["tree"]][node]
                totals[s["tree"]] |= {2 * node + 1: (s["GL"], s["HL"]), 2 * node + 2: (s["GR"], s["HR"])}
                if depth + 1 < p.max_depth:
                    tree.open += [2 * node + 1, 2 * node + 2]
        for tree, left in zip(trees, totals):
            for node, (g, h) in left.items():
                value = _leaf_weight(g, h, self.runs[tree.model])
                tree.shape.leaf[node] = value
                self.models[tree.model].nodes.append(Node(rnd, tree.cls, node, None, None, None, value, None, h))
            tree.open = []
        for model in self.models:
            model.nodes.sort(key=lambda n: (n.round, n.cls, n.node))
        self.round += 1
        self._add_leaves(trees)

    def _splits(self, trees: list[Growing], allowed: dict[int, np.ndarray]) -> list[dict]:
        p, features, bins, units, weight_unit = self.p, self.n_features, self.bins, self.units, self.weight_unit
        bundles = self.bundles
        # The row keys, the largest column, are only needed once a round, to draw rows.
        sums = self.table.drop("rk", "past").mapInArrow(
            lambda rows: tree_growing.histograms(rows, trees, p.objective, p.margins, features, bins, units, weight_unit, bundles),
            tree_growing.HISTOGRAM,
        )
        count = {i: np.array([len(c) for c in self.cuts[t.first_feature : t.first_feature + features]]) for i, t in enumerate(trees)}
        settings = {i: self._split_params(self.runs[t.model]) for i, t in enumerate(trees)}
        whole = tuple(unit * weight_unit for unit in units)
        search = lambda parts: tree_growing.best_splits(parts, count, allowed, settings, features, bins, whole)
        # A cell takes 36 bytes in a partial histogram.
        bound = 36 * self.partitions * features * bins * sum(len(t.open) for t in trees)
        if bound <= MERGE_BYTES:
            return search(sums.toArrow()).to_pylist()
        return sums.groupBy("tree", "node").applyInArrow(search, tree_growing.SPLITS).toArrow().to_pylist()

    @staticmethod
    def _split_params(p: BoostParams) -> SplitParams:
        return SplitParams(p.reg_lambda, p.alpha, p.gamma, p.min_child_weight)

    def _add_leaves(self, trees: list[Growing]) -> None:
        classes, bundles, remember, below, rnd = self.p.margins, self.bundles, self.remember, self.below, self.round
        updated = self.table.mapInArrow(lambda rows: tree_growing.advance(rows, trees, classes, bundles, remember, below, rnd), self.table.schema)
        if self.round % max(1, self.p.lineage_interval) == 0:
            updated = updated.checkpoint()
        updated = updated.persist(StorageLevel.MEMORY_AND_DISK)
        if self._previous is not None:
            self._previous.unpersist()
        self._previous, self.table = self.table, updated

    def close(self) -> None:
        """Free the cached tables."""
        for table in (self._previous, self.table):
            if table is not None:
                table.unpersist()


# ----- checkpoints ----------------------------------------------------------


def _latest_checkpoint(spark: SparkSession, path: str) -> tuple[TreeEnsemble, dict] | None:
    """The model of the complete checkpoint with the most rounds, and its settings."""
    names = [n for n in list_dir(spark, path) if n.startswith("rounds-") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    if not names:
        return None
    nodes = spark.read.parquet(f"{path}/{max(names)}")
    meta = nodes.select("objective", "num_class", "base_score", "settings").first()
    return TreeEnsemble.from_node_table(nodes, meta["objective"], meta["num_class"], meta["base_score"]), json.loads(meta["settings"])


def _write_checkpoint(spark: SparkSession, model: TreeEnsemble, params: BoostParams, cuts: list[list[float]]) -> None:
    # One write per checkpoint, into a new folder, so nothing is ever replaced; the
    # writer's success marker shows the checkpoint is complete.
    folder = f"{params.checkpoint_path}/rounds-{model.rounds:06d}-{uuid.uuid4().hex[:12]}"
    settings = {"parameters": params.of_the_model(), "cuts": cuts}
    model.to_dataframe(spark).withColumns(
        {
            "objective": F.lit(model.objective),
            "num_class": F.lit(model.num_class),
            "base_score": F.lit(float(model.base_score)),
            "settings": F.lit(json.dumps(settings)),
        }
    ).coalesce(1).write.parquet(folder)


# ----- one model ------------------------------------------------------------


class Booster:
    """Trains a :class:`TreeEnsemble` from a DataFrame."""

    def __init__(self, params: BoostParams):
        params.validate()
        self.p = params

    def fit(
        self,
        df: DataFrame,
        features: list[Column],
        label: Column,
        weight: Column | None = None,
        max_rounds_now: int | None = None,
        row_key: Column | None = None,
        start: TreeEnsemble | None = None,
    ) -> TreeEnsemble:
        """Train on ``features`` (double columns, NULL or NaN missing) and ``label``.

        ``max_rounds_now`` stops after that many new rounds (the partial model is returned, and
        checkpointed if a checkpoint folder is set).  ``start`` is an earlier model to continue; its
        rounds count towards ``num_round``.  A run that finds a checkpoint resumes with the cut points
        stored there, and fails if the parameters differ.
        """
        p, spark, cuts = self.p, df.sparkSession, None
        latest = _latest_checkpoint(spark, p.checkpoint_path) if p.checkpoint_path else None
        if latest is not None:
            start, settings = latest
            now, cuts = p.of_the_model(), settings["cuts"]
            changed = sorted(k for k in now if now[k] != settings["parameters"].get(k))
            if changed:
                raise ValueError(f"the checkpoint was written with other values of {changed}")
            start.nodes = [n for n in start.nodes if n.round < p.num_round]
            if start.rounds >= p.num_round:
                return start
        trainer = Trainer(df, features, label, [p], weight, row_key, start=start, cuts=cuts)
        model, first = trainer.models[0], trainer.round
        last = p.num_round if max_rounds_now is None else min(p.num_round, first + max_rounds_now)
        try:
            while trainer.round < last:
                trainer.grow_round()
                done = trainer.round
                if p.checkpoint_path and p.checkpoint_interval and (done % p.checkpoint_interval == 0 or done == p.num_round):
                    _write_checkpoint(spark, model, p, trainer.cuts)
        finally:
            trainer.close()
        return model


def train(
    df: DataFrame,
    features: list[Column],
    label: Column,
    params: BoostParams,
    weight: Column | None = None,
    max_rounds_now: int | None = None,
    row_key: Column | None = None,
    start: TreeEnsemble | None = None,
) -> TreeEnsemble:
    """Train on the labelled rows of ``df``.

    Row sampling draws by ``row_key``; without one, rows with equal values are drawn alike.
    """
    return Booster(params).fit(df, features, label, weight, max_rounds_now, row_key, start)


def array_features(col: str, n: int) -> list[Column]:
    """Columns for the first ``n`` elements of an array column (NaN when absent)."""
    return [F.coalesce(F.get(F.col(col), F.lit(i)).cast("double"), F.lit(float("nan"))) for i in range(n)]


__all__ = ["BoostParams", "Booster", "Trainer", "train", "array_features"]
