"""Load saved models and build the input features that each one requires.

Models trained by this library have a model card recording their recipe and data types, which is used to reproduce
their training features. Legacy models have no card: they use the job's default feature table, and split conditions
on features missing from that table evaluate to false.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, TARGET, WEEK
from caseloom.functions.sql import literal, quote
from caseloom.functions.text import category_to_string
from caseloom.models.recipes import STANDARD_RECIPE, Recipe
from caseloom.models.scoring import predict_soft_vote
from caseloom.models.trees import Model, get_used_features, load_models, read_cards
from caseloom.operators.assembly import (
    SideTable,
    ColumnPredicate,
    join_side_tables,
    build_side_tables,
)
from caseloom.operators.catalog import require_features
from caseloom.operators.lookup import prefilter_by_cases
from caseloom.operators.profiles import PROFILES
from caseloom.plans.inputs import (
    RISK_BAND,
    feature_table,
    build_recipe_table,
    with_risk_band,
)
from caseloom.sources.store import CaseStore
from caseloom.workspace import run_concurrently, materialize

SAVED_TREES = "saved_trees"

# The model group whose soft vote is used to monitor the portfolio and flag suspect labels.
VOTING_GROUP = "b3"


@dataclass(frozen=True)
class Ensemble:
    """Models ordered by group and fold, with their model cards where available."""

    models: list[Model]
    cards: dict[tuple[str, int], dict[str, Any]]

    @classmethod
    def load(
        cls,
        store: CaseStore,
        groups: Collection[str] | None = None,
        path: str | None = None,
    ) -> "Ensemble":
        """Load models from the store's tree table, or from a given path or pattern such as a training job's output."""
        path = path or store.pattern(SAVED_TREES)
        return cls(
            load_models(store.spark, path, groups), read_cards(store.spark, path)
        )

    def required(self) -> "Ensemble":
        """Return this ensemble, or raise ``LookupError`` if it has no models."""
        if not self.models:
            raise LookupError("There are no saved models of the chosen groups.")
        return self

    def by_recipe(self) -> dict[Recipe | None, list[Model]]:
        """Group the models by recipe, using the key ``None`` for models without a card."""
        models_by_recipe = defaultdict(list)
        for model in self.models:
            card = self.cards.get((model.group, model.fold))
            models_by_recipe[Recipe.from_json(card["recipe"]) if card else None].append(
                model
            )
        return models_by_recipe or {None: []}

    def inputs(
        self, build_features: Callable[[Recipe | None, ColumnPredicate], DataFrame]
    ) -> tuple[DataFrame, list[Model]]:
        """Return a single input DataFrame for the ensemble, and the models remapped to its columns.

        The DataFrame has ``case_id``, ``week_num``, ``target`` if present, and all features. ``build_features`` builds
        the requested features for a recipe. Two recipes may define the same feature name differently, so features of
        models with a card are aliased to avoid collisions. Raises an error if no source provides one of them.
        """
        feature_dfs, models_by_key = [], {}
        for recipe_index, (recipe, models) in enumerate(self.by_recipe().items()):
            df = build_features(recipe, required_features(models))
            if recipe:
                df, models = self._as_trained(
                    df, models, recipe, prefix=f"recipe{recipe_index}"
                )
            feature_dfs.append(df.drop(WEEK, TARGET) if feature_dfs else df)
            models_by_key |= {(model.group, model.fold): model for model in models}
        joined_df = reduce(
            lambda left, right: left.join(right.hint("merge"), CASE_ID), feature_dfs
        )
        return joined_df, [
            models_by_key[model.group, model.fold] for model in self.models
        ]

    def _as_trained(
        self, df: DataFrame, models: list[Model], recipe: Recipe, prefix: str
    ) -> tuple[DataFrame, list[Model]]:
        """Select the keys and each distinct training-time feature expression, and remap the models to the aliases."""
        alias_by_expr, remapped_models = {}, []
        for model in models:
            card, used_features = self.cards[model.group, model.fold], sorted(
                get_used_features([model])
            )
            require_features(df, used_features)
            feature_exprs = {
                name: _model_input_expr(df, name, card, recipe)
                for name in used_features
            }
            feature_aliases = {
                name: alias_by_expr.setdefault(expr, f"{prefix}_{len(alias_by_expr)}")
                for name, expr in feature_exprs.items()
            }
            remapped_models.append(model.reading(feature_aliases))
        key_columns = (name for name in (CASE_ID, WEEK, TARGET) if name in df.columns)
        return (
            df.selectExpr(
                *key_columns,
                *(f"{expr} AS {alias}" for expr, alias in alias_by_expr.items()),
            ),
            remapped_models,
        )


def _model_input_expr(
    df: DataFrame, name: str, card: dict[str, Any], recipe: Recipe
) -> str:
    if name in card["categories"]:
        return f"coalesce({category_to_string(df.schema[name])}, {literal(recipe.null_category)})"
    # Only reapply float rounding: integer downcasts were lossless, and new values may exceed the training range.
    return f"float({quote(name)})" if card["types"][name] == "float" else quote(name)


def required_features(models: Collection[Model]) -> ColumnPredicate:
    """Return a predicate matching the features used by the models, plus the week and target columns."""
    return get_used_features(models).union([WEEK, TARGET]).__contains__


def include_risk_band(predicate: ColumnPredicate) -> ColumnPredicate:
    """Extend a column predicate to also match the bureau risk band, case-insensitively."""
    return lambda name: predicate(name) or name.lower() == RISK_BAND


def build_features_with_risk_band(
    store: CaseStore, predicate: ColumnPredicate
) -> DataFrame:
    """Build the requested standard features, plus the width and midpoint of the risk band."""
    return with_risk_band(feature_table(store, include_risk_band(predicate)))


def build_model_inputs(
    store: CaseStore,
    ensemble: Ensemble,
    default_builder: Callable[[CaseStore, ColumnPredicate], DataFrame] = feature_table,
) -> tuple[DataFrame, list[Model]]:
    """Build ``Ensemble.inputs`` from a store's tables, using ``default_builder`` for models without a card."""

    def build_features(recipe: Recipe | None, predicate: ColumnPredicate) -> DataFrame:
        return (
            build_recipe_table(store, recipe, predicate)
            if recipe
            else default_builder(store, predicate)
        )

    return ensemble.inputs(build_features)


def compute_case_votes(
    store: CaseStore, group: str = VOTING_GROUP, models_path: str | None = None
) -> DataFrame:
    """Return ``case_id``, ``week_num``, ``target`` and a model group's ``vote``, computing only features it uses."""
    return predict_soft_vote(
        *build_model_inputs(
            store, Ensemble.load(store, [group], models_path).required()
        ),
        [CASE_ID, WEEK, TARGET],
    )


def make_batch_scorer(
    store: CaseStore, ensemble: Ensemble
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that predicts ``probability`` for a batch of new cases.

    The side table aggregates are materialized on its first call and reused afterwards.
    """
    side_table_cache: dict[Recipe | None, list[SideTable]] = {}

    def build_batch_features(
        cases_df: DataFrame, recipe: Recipe | None, predicate: ColumnPredicate
    ) -> DataFrame:
        if recipe not in side_table_cache:
            profile, excluded_tables, _ = recipe or STANDARD_RECIPE
            side_tables = build_side_tables(
                cases_df.columns,
                store.tables(store.sides_without(excluded_tables)),
                PROFILES[profile],
                predicate,
            )
            side_table_cache[recipe] = run_concurrently(
                store.spark,
                lambda side: SideTable(materialize(side.rows), side.features),
                side_tables,
            )
        filtered_dfs = prefilter_by_cases(
            [side.rows for side in side_table_cache[recipe]], cases_df
        )
        return join_side_tables(
            cases_df,
            [
                SideTable(df, side.features)
                for df, side in zip(filtered_dfs, side_table_cache[recipe])
            ],
            predicate,
        )

    return lambda cases_df: predict_soft_vote(
        *ensemble.inputs(partial(build_batch_features, cases_df)),
        [CASE_ID, WEEK],
        "probability",
    )
