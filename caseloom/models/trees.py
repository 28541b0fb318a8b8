"""Boosted tree models, persisted as tables with one row per tree. A model's log-odds are the sum of its tree outputs."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.sql import create_local_df
from caseloom.sources import files
from caseloom.sources.parquet import write_table

TREE_SCHEMA = (
    "model_group string, fold int, tree_num int, "
    "splits array<struct<feature: string, threshold: double, category: string>>, leaf_values array<double>, "
    "branches array<int>"
)
CARD_FILE = "_model.json"

# Models are broadcast, so their size is capped. This limit allows 30 models of 8,000 trees each.
MAX_TREES = 250_000


class Split(NamedTuple):
    """A split condition: ``feature == category`` if a category is set, otherwise ``feature > threshold``."""

    feature: str | None
    threshold: float | None = None
    category: str | None = None


class Tree(NamedTuple):
    """A decision tree, where ``number`` is its boosting iteration.

    Without ``branches``, the tree is symmetric (oblivious): every split is evaluated for every row, and the leaf index
    is the sum of 2^i over the splits i that are true. Otherwise, traversal starts at split 0 and moves from split i to
    ``branches[2 * i + 1]`` if it is true, or to ``branches[2 * i]`` if it is false. Negative entries refer to leaves:
    -1 is the first leaf, -2 the second, and so on.
    """

    number: int
    splits: list[Split]
    leaf_values: list[float]
    branches: list[int] | None = None

    def scaled(self, factor: float) -> "Tree":
        """Return a copy with the leaf values multiplied by ``factor``."""
        return self._replace(leaf_values=[factor * value for value in self.leaf_values])


class Model(NamedTuple):
    """A tree ensemble, where ``fold`` is the fold held out during training."""

    group: str
    fold: int
    trees: list[Tree]

    def reading(self, name_mapping: Mapping[str, str]) -> "Model":
        """Return a copy with the features renamed according to ``name_mapping``."""
        trees = [
            tree._replace(
                splits=[
                    split._replace(feature=name_mapping.get(split.feature))
                    for split in tree.splits
                ]
            )
            for tree in self.trees
        ]
        return self._replace(trees=trees)


def get_used_features(models: Iterable[Model]) -> set[str]:
    """Return the names of all features used in the models' splits."""
    return {
        split.feature
        for model in models
        for tree in model.trees
        for split in tree.splits
        if split.feature
    }


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read all tree tables that match a path or glob pattern."""
    table_paths = files.glob_paths(spark, path)
    if not table_paths:
        raise FileNotFoundError(f"No models match {path}.")
    return spark.read.schema(TREE_SCHEMA).parquet(*table_paths)


def load_models(
    spark: SparkSession, path: str, groups: Collection[str] | None = None
) -> list[Model]:
    """Load models sorted by group and fold, optionally filtered to ``groups``."""
    trees_df = read_trees(spark, path)
    if groups is not None:
        trees_df = trees_df.filter(F.col("model_group").isin(list(groups)))
    rows = trees_df.take(MAX_TREES + 1)
    if len(rows) > MAX_TREES:
        raise ValueError(
            f"{path} holds more than {MAX_TREES} trees; score fewer groups at a time."
        )
    trees_by_model = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.model_group, row.fold, row.tree_num)):
        splits = [Split(*split) if split else Split(None) for split in row.splits]
        leaf_values = [value or 0.0 for value in row.leaf_values]
        trees_by_model[row.model_group, row.fold].append(
            Tree(row.tree_num, splits, leaf_values, row.branches)
        )
    return [
        Model(group, fold, trees) for (group, fold), trees in trees_by_model.items()
    ]


def model_path(output_dir: str, group: str = "*", fold: int | str = "*") -> str:
    """Return a model's output path. The defaults produce a glob pattern matching all models in ``output_dir``."""
    return f"{output_dir}/models/{group}-fold{fold}.parquet"


def save_model(
    spark: SparkSession, output_dir: str, model: Model, card: dict[str, Any]
) -> None:
    """Save a model and its model card. The card is written last and serves as a completion marker."""
    trees_df = create_local_df(
        spark, ((model.group, model.fold, *tree) for tree in model.trees), TREE_SCHEMA
    )
    write_table(
        trees_df.coalesce(1), f"{output_dir}/models", f"{model.group}-fold{model.fold}"
    )
    model_key = {"group": model.group, "fold": model.fold}
    files.write_json(
        spark,
        f"{model_path(output_dir, model.group, model.fold)}/{CARD_FILE}",
        model_key | card,
    )


def read_card(
    spark: SparkSession, output_dir: str, group: str, fold: int
) -> dict[str, Any] | None:
    """Read a completed model's card, or return None if it does not exist."""
    path = f"{model_path(output_dir, group, fold)}/{CARD_FILE}"
    return files.read_json(spark, path) if files.exists(spark, path) else None


def read_cards(spark: SparkSession, path: str) -> dict[tuple[str, int], dict[str, Any]]:
    """Read the model cards under a path or glob pattern, keyed by group and fold. Legacy models have no card."""
    cards = [
        files.read_json(spark, card_path)
        for card_path in files.glob_paths(spark, f"{path}/{CARD_FILE}")
    ]
    cards_by_model = {(card["group"], card["fold"]): card for card in cards}
    if len(cards_by_model) < len(cards):
        raise ValueError(f"{path} names several models of the same group and fold.")
    return cards_by_model
