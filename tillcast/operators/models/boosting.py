"""Train gradient-boosted regression trees on a feature matrix, producing a Spark ML model."""

import json
import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillcast.config import Boosting
from tillcast.errors import MalformedModelError, MissingInputError
from tillcast.operators.features.matrix import get_input_names
from tillcast.operators.models import scoring
from tillcast.operators.models.binned_rows import compute_bin_edges
from tillcast.operators.models.ensemble import Node, TreeEnsemble, validate_model_size
from tillcast.operators.models.tree_growth import BoostingState, Tree, grow_trees
from tillcast.sources import files, scratch
from tillcast.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

# Written after the trees, so it also marks a saved model as complete.
_MODEL_CARD_FILE = "card.json"
# Min and max rows per task. Boosting runs hundreds of short jobs, which use as many cores as
# these bounds allow.
_ROWS_PER_TASK = (20_000, 1_000_000)
_HOLDOUT_PREDICATE = "pmod(xxhash64(row_id), 5) = 0"
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass(frozen=True)
class BoostedModel:
    """A fitted gradient-boosted tree model with its feature names and training row count.

    ``ensemble`` holds the same trees in a form suited to vectorised batch scoring.
    """

    trees: GBTRegressionModel
    inputs: tuple[str, ...]
    n_rows: int
    ensemble: TreeEnsemble = field(repr=False)

    @classmethod
    def fit(cls, matrix: DataFrame, settings: Boosting, is_validation: Column) -> Self:
        """Fit all rows that have a ``target``, using the tree count with the best validation error.

        The count comes from a tuning model that excludes rows where ``is_validation`` is true. If
        either split is empty, a deterministic 20% holdout is used instead. The tuning model and
        the final model share their passes over the data.
        """
        training_df, split_counts = _prepare_training_rows(matrix, is_validation)
        if len(split_counts) < 2:
            logger.warning(
                "the validation period holds no rows or all; holding back a fifth"
            )
            training_df, split_counts = _prepare_training_rows(
                matrix, expr(_HOLDOUT_PREDICATE)
            )
        # A tiny dataset may still leave one split empty, but is then too small for a tree to split.
        max_rounds = settings.max_trees if len(split_counts) == 2 else 1
        edges = compute_bin_edges(training_df)
        tuning_state = BoostingState(sees_held_back=False)
        final_state = BoostingState(sees_held_back=True)
        errors = _train_with_early_stopping(
            training_df,
            edges,
            [tuning_state, final_state],
            split_counts.get(True, 1),
            settings,
            max_rounds,
        )
        n_trees = errors.index(min(errors)) + 1
        logger.info("%d of %d trees validate best", n_trees, len(errors))
        folder = _write_spark_ml_model(
            matrix.sparkSession, final_state.trees[:n_trees], edges, settings
        )
        return cls._read(
            matrix.sparkSession,
            folder,
            get_input_names(matrix),
            sum(split_counts.values()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        model_card = _require_model_card(spark, folder)
        return cls._read(
            spark, folder, tuple(model_card["inputs"]), model_card["n_rows"]
        )

    @classmethod
    def _read(
        cls, spark: SparkSession, folder: str, inputs: tuple[str, ...], n_rows: int
    ) -> Self:
        trees = GBTRegressionModel.load(folder)
        return cls(
            trees,
            inputs,
            n_rows,
            _read_ensemble(spark, folder, inputs, trees.treeWeights),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.trees.write().overwrite().save(folder)
        model_card = {
            "inputs": self.inputs,
            "n_rows": self.n_rows,
            "weights": self.trees.treeWeights,
        }
        files.write_json(spark, f"{folder}/{_MODEL_CARD_FILE}", model_card)

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add ``actual``, ``predicted`` and ``residual`` to a matrix with the model's features."""
        if get_input_names(matrix) != self.inputs:
            raise MalformedModelError(
                f"the model takes {self.inputs}, not {get_input_names(matrix)}"
            )
        return scoring.score(matrix, self.ensemble)


def read_model_card(spark: SparkSession, folder: str) -> dict | None:
    """Read a saved model's feature names, row count and tree weights, or ``None`` if incomplete."""
    return files.read_json(spark, f"{folder}/{_MODEL_CARD_FILE}")


def load_ensemble(
    spark: SparkSession, folder: str, max_nodes: int = Boosting.max_nodes
) -> TreeEnsemble:
    """Load a saved ``BoostedModel`` as a ``TreeEnsemble`` for feature attribution."""
    model_card = _require_model_card(spark, folder)
    validate_model_size(_read_saved_nodes(spark, folder).count(), max_nodes)
    return _read_ensemble(spark, folder, model_card["inputs"], model_card["weights"])


def compute_feature_importances(spark: SparkSession, folder: str) -> dict[str, float]:
    """Return each feature's share of a saved model's total split gain, in descending order.

    Spark ML's own importances ignore the learning rate w. The first tree counts in full, but later
    trees are fitted to twice the residuals and then shrunk, so their gain is scaled by w(1 - w).
    """
    model_card = _require_model_card(spark, folder)
    splits = _read_saved_nodes(spark, folder).filter("leftChild >= 0")
    gain_factor = lit(
        [1.0, *(rate * (1 - rate) for rate in model_card["weights"][1:])]
    )[col("treeID")]
    gains = splits.groupBy("split.featureIndex").agg(
        F.sum(gain_factor * expr("gain * rawCount"))
    )
    feature_gains = dict.fromkeys(model_card["inputs"], 0.0)
    feature_gains |= {
        model_card["inputs"][feature_index]: gain
        for feature_index, gain in gains.collect()
    }
    total_gain = sum(feature_gains.values()) or 1.0
    return {
        name: feature_gains[name] / total_gain
        for name in sorted(feature_gains, key=lambda name: (-feature_gains[name], name))
    }


def compute_validation_curve(
    matrix: DataFrame, settings: Boosting, is_validation: Column, max_rounds: int
) -> DataFrame:
    """Return the training and validation RMSE after each boosting round, flagging the best round.

    The curve ends at ``max_rounds``, or after ``patience`` consecutive rounds without a new lowest
    validation error.
    """
    training_df, split_counts = _prepare_training_rows(matrix, is_validation)
    if len(split_counts) < 2:
        raise MissingInputError(
            "a validation curve needs both fitted and held-back rows"
        )
    tuning_state = BoostingState(sees_held_back=False)
    validation_rmse = _train_with_early_stopping(
        training_df,
        compute_bin_edges(training_df),
        [tuning_state],
        split_counts[True],
        settings,
        max_rounds,
    )
    train_rmse = [
        math.sqrt(train_sse / split_counts[False])
        for train_sse, _ in tuning_state.squared_errors
    ]
    best_index = validation_rmse.index(min(validation_rmse))
    curve = [
        (
            index + 1,
            max_rounds,
            split_counts[False],
            split_counts[True],
            train_rmse[index],
            error,
            index == best_index,
        )
        for index, error in enumerate(validation_rmse)
    ]
    return create_small_dataframe(
        matrix.sparkSession,
        curve,
        "round_no int, max_rounds int, n_train bigint, n_validation bigint, "
        "train_rmse double, validation_rmse double, is_best boolean",
    )


def find_early_stopping_round(
    errors: Sequence[float], patience: int, max_rounds: int
) -> int | None:
    """Return the round at which these validation errors stop training, or ``None`` to continue."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index >= patience or index + 1 == max_rounds:
            return index + 1
    return None


def _train_with_early_stopping(
    training_df: DataFrame,
    edges: Sequence[Sequence[float]],
    states: Sequence[BoostingState],
    n_validation: int,
    settings: Boosting,
    max_rounds: int,
) -> list[float]:
    """Train all models until the first stops early, and return its validation RMSE per round."""
    with closing(grow_trees(training_df, edges, states, settings)) as rounds:
        for n_trees in rounds:
            for state in states:
                n_nodes = sum(len(tree.counts) for tree in state.trees[:n_trees])
                validate_model_size(n_nodes, settings.max_nodes)
            errors = [
                math.sqrt(validation_sse / n_validation)
                for _, validation_sse in states[0].squared_errors
            ]
            if n_trees % 50 == 0:
                logger.info(
                    "validation error after %d trees: %.4f", n_trees, errors[-1]
                )
            if find_early_stopping_round(errors, settings.patience, max_rounds):
                break
    return errors


def _prepare_training_rows(
    matrix: DataFrame, is_validation: Column
) -> tuple[DataFrame, dict[bool, int]]:
    """Stage the labelled rows for repeated reads, and return them with the row count per split.

    ``ticket`` is a row hash that determines which trees sample the row. Rows are repartitioned and
    sorted by ``row_id``, which makes the trees independent of the input partitioning.
    """
    columns = ("row_id", "features", "target", is_validation.alias("held_back"))
    labelled = scratch.stage_as_parquet(
        matrix.filter("target IS NOT NULL").select(*columns), "matrix"
    )
    split_counts = dict(labelled.groupBy("held_back").count().collect())
    if not split_counts:
        raise MissingInputError("there are no rows with units_sold to train on")
    max_tasks, min_tasks = (
        math.ceil(sum(split_counts.values()) / limit) for limit in _ROWS_PER_TASK
    )
    n_tasks = min(
        max_tasks, max(min_tasks, matrix.sparkSession.sparkContext.defaultParallelism)
    )
    repartitioned = labelled.repartition(n_tasks, "row_id").sortWithinPartitions(
        "row_id"
    )
    return (
        repartitioned.selectExpr(
            "features", "target", "held_back", "hash(row_id) AS ticket"
        ),
        split_counts,
    )


def _read_ensemble(
    spark: SparkSession, folder: str, inputs: Sequence[str], weights: Sequence[float]
) -> TreeEnsemble:
    split_columns = ("split.featureIndex", "get(split.leftCategoriesOrThreshold, 0)")
    columns = (
        "treeID",
        "id",
        "rawCount",
        "prediction",
        *split_columns,
        "leftChild",
        "rightChild",
    )
    column_values = (
        _read_saved_nodes(spark, folder)
        .selectExpr(*columns)
        .toArrow()
        .to_pydict()
        .values()
    )
    nodes = {node[:2]: node[2:] for node in zip(*column_values, strict=True)}

    def build_subtree(tree_id: int, node_id: int) -> Node:
        cover, value, feature_index, threshold, left, right = nodes[tree_id, node_id]
        if left < 0:
            return Node(cover, weights[tree_id] * value)
        # Spark ML goes left when value <= threshold; a Node takes its yes branch only when <.
        children = build_subtree(tree_id, left), build_subtree(tree_id, right)
        return Node(
            cover, None, feature_index, math.nextafter(threshold, math.inf), *children
        )

    return TreeEnsemble(
        tuple(inputs),
        tuple(build_subtree(tree_id, 0) for tree_id in range(len(weights))),
    )


def _write_spark_ml_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Sequence[Sequence[float]],
    settings: Boosting,
) -> str:
    """Write the trees to a scratch folder in Spark ML's persistence format and return its path.

    Spark ML can only accept externally trained trees by loading them in this format.
    """
    folder = files.create_scratch_folder(
        spark, scratch.get_shared_folder(spark), "trees"
    )
    weights = [1.0] + [float(settings.learning_rate)] * (len(trees) - 1)
    parameters = {
        "featuresCol": "vector",
        "predictionCol": "predicted",
        "impurity": "variance",
    }

    def build_metadata(class_name: str) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": class_name,
                "timestamp": 0,
                "sparkVersion": spark.version,
                "paramMap": parameters
                | {"maxDepth": settings.max_depth, "seed": settings.seed},
                "defaultParamMap": {},
                "numFeatures": len(edges),
                "numTrees": len(trees),
            }
        )

    metadata_rows = [
        (tree_id, build_metadata("DecisionTreeRegressionModel"), w)
        for tree_id, w in enumerate(weights)
    ]
    node_rows = [
        row
        for tree in trees
        for row in _tree_to_node_rows(tree, weights[tree.number], edges)
    ]
    metadata_df = create_small_dataframe(
        spark, metadata_rows, "treeID int, metadata string, weights double"
    )
    metadata_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    create_small_dataframe(spark, node_rows, _SAVED_NODE_SCHEMA).write.parquet(
        f"{folder}/data"
    )
    files.write_text(
        spark, f"{folder}/metadata/part-00000", build_metadata("GBTRegressionModel")
    )
    return folder


def _tree_to_node_rows(
    tree: Tree, weight: float, edges: Sequence[Sequence[float]]
) -> Iterator[tuple]:
    """Yield a tree's nodes as ``_SAVED_NODE_SCHEMA`` rows. Node variance is unknown and unused."""
    scale = tree.step / weight
    for node_id, (count, mean) in enumerate(zip(tree.counts, tree.means, strict=True)):
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node_id in tree.splits:
            feature_index, threshold_bin, left_child = tree.splits[node_id]
            split = (feature_index, [float(edges[feature_index][threshold_bin])], -1)
            split_fields = (
                scale**2 * tree.gains[node_id] / count,
                left_child,
                left_child + 1,
                split,
            )
        impurity_stats = [float(count), count * scale * mean, math.nan]
        yield tree.number, (
            node_id,
            scale * mean,
            math.nan,
            impurity_stats,
            count,
            *split_fields,
        )


def _read_saved_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")


def _require_model_card(spark: SparkSession, folder: str) -> dict:
    model_card = read_model_card(spark, folder)
    if model_card is None:
        raise MissingInputError(
            f"no complete boosted model in {folder}; train one first"
        )
    return model_card
