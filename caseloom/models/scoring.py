"""Applying tree models to feature tables.

Thousands of trees are too many for generated code, so they are evaluated on Arrow batches, a column at a time. Only
the features that the models test leave the JVM, and nothing is shuffled.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caseloom.functions.naming import TARGET, category_columns, numeric_columns
from caseloom.functions.numbers import sigmoid, row_mean
from caseloom.functions.packing import unpack_numeric_columns, unpack_string_columns
from caseloom.functions.sql import array_of, quote
from caseloom.functions.text import category_to_string
from caseloom.models.trees import Model, Split, Tree, get_used_features
from caseloom.operators.folds import FOLD

# A column with this prefix is named after its feature or, if it is an array, after the JSON list of its features.
FEATURE_PREFIX = "feature:"


def feature_inputs(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Projections that hand the named features to ``FeatureBatch``, as doubles and text. Absent ones are skipped."""
    names = set(names)
    numbers, texts = (
        [name for name in own(frame) if name in names]
        for own in (numeric_columns, category_columns)
    )
    arrays = [
        (numbers, array_of(f"double({quote(name)})" for name in numbers)),
        (texts, array_of(category_to_string(frame.schema[name]) for name in texts)),
    ]
    return [
        f"{array} AS {quote(FEATURE_PREFIX + json.dumps(own))}"
        for own, array in arrays
        if own
    ]


class FeatureBatch:
    """The features of a batch of cases."""

    def __init__(self, batch: pa.RecordBatch):
        self.n_rows = batch.num_rows
        self.numbers: dict[str, np.ndarray] = {}
        self.texts: dict[str, pa.Array] = {}
        self._matches: dict[Split, np.ndarray] = {}
        for name, column in zip(batch.schema.names, batch.columns):
            if name.startswith(FEATURE_PREFIX):
                self._add(name.removeprefix(FEATURE_PREFIX), column)

    def _add(self, name: str, column: pa.Array) -> None:
        if pa.types.is_list(column.type):
            names = json.loads(name)
            if pa.types.is_floating(column.type.value_type):
                self.numbers.update(
                    zip(names, unpack_numeric_columns(column, len(names)))
                )
            else:
                self.texts.update(zip(names, unpack_string_columns(column, len(names))))
        elif pa.types.is_floating(column.type):
            self.numbers[name] = column.to_numpy(zero_copy_only=False)
        else:
            self.texts[name] = column

    def holds(self, split: Split) -> np.ndarray:
        """For which cases a test holds. Null and absent features, and those of the wrong type, fail it."""
        if split.category is not None and split.feature in self.texts:
            if split not in self._matches:
                equal = pc.equal(self.texts[split.feature], split.category)
                self._matches[split] = equal.fill_null(False).to_numpy(
                    zero_copy_only=False
                )
            return self._matches[split]
        if (
            split.category is None
            and split.threshold is not None
            and split.feature in self.numbers
        ):
            return self.numbers[split.feature] > split.threshold
        return np.zeros(self.n_rows, bool)

    def leaf_values(self, tree: Tree) -> np.ndarray:
        """What a tree gives each case; 0 where it has no value at the case's position."""
        if tree.branches:
            return self._walk(tree)
        positions = np.zeros(self.n_rows, np.int64)
        for split in reversed(tree.splits):
            positions <<= 1
            positions |= self.holds(split)
        return np.append(tree.leaf_values, 0.0).take(positions, mode="clip")

    def _walk(self, tree: Tree) -> np.ndarray:
        """A node's cases are a mask, which is much cheaper to divide than a list of their positions."""
        leaves = np.zeros(self.n_rows, np.min_scalar_type(len(tree.leaf_values)))
        pending = [(0, np.ones(self.n_rows, bool))]
        while pending:
            node, cases = pending.pop()
            if node < 0:
                leaves += cases.view(np.uint8) * leaves.dtype.type(-node - 1)
            elif np.count_nonzero(cases):
                holds = cases & self.holds(tree.splits[node])
                pending += [
                    (tree.branches[2 * node], cases ^ holds),
                    (tree.branches[2 * node + 1], holds),
                ]
        return np.array(tree.leaf_values, float).take(leaves)

    def log_odds(self, trees: Iterable[Tree]) -> np.ndarray:
        """The sum of the trees, added in their order."""
        return sum(map(self.leaf_values, trees), np.zeros(self.n_rows))


def _score_batches(
    frame: DataFrame,
    models: Sequence[Model],
    keep: Sequence[str],
    added: dict[str, str],
    score: Callable[
        [pa.RecordBatch, Sequence[Model]], Iterator[tuple[pa.RecordBatch, list]]
    ],
) -> DataFrame:
    """Run ``score``, which yields rows of a batch along with the values of the ``added`` columns for them."""
    types = dict(frame.dtypes)
    outputs = {name: types[name] for name in keep} | added
    # As plain tuples, the models can be unpickled by executors that have no copy of this package.
    shared = frame.sparkSession.sparkContext.broadcast(
        [
            (
                *model[:2],
                [(x.number, list(map(tuple, x.splits)), *x[2:]) for x in model.trees],
            )
            for model in models
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_models = [
            Model(
                group,
                fold,
                [
                    Tree(number, list(starmap(Split, splits)), *rest)
                    for number, splits, *rest in trees
                ],
            )
            for group, fold, trees in shared.value
        ]
        for batch in batches:
            for rows, values in score(batch, own_models):
                yield pa.record_batch(
                    [*rows.columns[: len(keep)], *values], names=list(outputs)
                )

    inputs = frame.selectExpr(
        *map(quote, keep), *feature_inputs(frame, get_used_features(models))
    )
    return inputs.mapInArrow(
        run,
        ", ".join(f"{quote(name)} {sql_type}" for name, sql_type in outputs.items()),
    )


def _predict_batch_log_odds(
    batch: pa.RecordBatch, models: Sequence[Model]
) -> Iterator[tuple[pa.RecordBatch, list]]:
    cases = FeatureBatch(batch)
    yield batch, [cases.log_odds(model.trees) for model in models]


def with_log_odds(frame: DataFrame, model: Model, name: str) -> DataFrame:
    """Add a model's log-odds to a table."""
    return _score_batches(
        frame, [model], frame.columns, {name: "double"}, _predict_batch_log_odds
    )


def probability_column_name(group: str, fold: int) -> str:
    """The column that holds a model's probability."""
    return f"p_{group}_{fold}"


def predict_probabilities(
    frame: DataFrame, models: Sequence[Model], keep: Sequence[str]
) -> DataFrame:
    """The ``keep`` columns and each model's probability of default, for every case."""
    names = [probability_column_name(model.group, model.fold) for model in models]
    scored = _score_batches(
        frame, models, keep, dict.fromkeys(names, "double"), _predict_batch_log_odds
    )
    return scored.selectExpr(
        *map(quote, keep), *(f"{sigmoid(quote(x))} AS {quote(x)}" for x in names)
    )


def soft_vote_expr(models: Iterable[Model]) -> str:
    """The plain mean of the models' probabilities, as an expression over the result of ``probabilities``."""
    return row_mean(
        quote(probability_column_name(model.group, model.fold)) for model in models
    )


def predict_soft_vote(
    frame: DataFrame, models: Sequence[Model], keep: Sequence[str], name: str = "vote"
) -> DataFrame:
    """The ``keep`` columns and the models' vote, for every case."""
    return predict_probabilities(frame, models, keep).selectExpr(
        *map(quote, keep), f"{soft_vote_expr(models)} AS {name}"
    )


def _filter_held_out_fold(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    return batch.filter(pc.equal(batch[FOLD], model.fold))


def held_out_log_odds(
    frame: DataFrame, models: Sequence[Model], keep: Sequence[str]
) -> DataFrame:
    """One row per model and case of its own fold: ``fold``, the ``keep`` columns, ``model_group`` and ``log_odds``."""

    def score(
        batch: pa.RecordBatch, models: Sequence[Model]
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for model in models:
            if rows := _filter_held_out_fold(batch, model):
                yield rows, [
                    pa.repeat(model.group, rows.num_rows),
                    FeatureBatch(rows).log_odds(model.trees),
                ]

    return _score_batches(
        frame,
        models,
        [FOLD, *keep],
        {"model_group": "string", "log_odds": "double"},
        score,
    )


def staged_counts(
    frame: DataFrame, models: Sequence[Model], rounds: range
) -> DataFrame:
    """For each ``fold`` and ``tree_num`` in ``rounds``: ``n_pos`` and ``n_neg`` of its cases by ``log_odds`` so far.

    The models are those of one group. Ties are counted together within each batch.
    """

    def score(
        batch: pa.RecordBatch, models: Sequence[Model]
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for model in models:
            if rows := _filter_held_out_fold(batch, model):
                cases, labels, total = (
                    FeatureBatch(rows),
                    rows[TARGET].to_numpy(zero_copy_only=False),
                    0.0,
                )
                for number, trees in groupby(model.trees, key=lambda tree: tree.number):
                    total = total + cases.log_odds(trees)
                    if number in rounds:
                        scores, tie = np.unique(total, return_inverse=True)
                        counts = (
                            np.bincount(tie[labels == label], minlength=len(scores))
                            for label in (1, 0)
                        )
                        yield rows[: len(scores)], [
                            np.full(len(scores), number, np.int32),
                            scores,
                            *counts,
                        ]

    so_far = [
        model._replace(
            trees=[tree for tree in model.trees if tree.number < rounds.stop]
        )
        for model in models
    ]
    added = {
        "tree_num": "int",
        "log_odds": "double",
        "n_pos": "bigint",
        "n_neg": "bigint",
    }
    return _score_batches(frame, so_far, [FOLD, TARGET], added, score).drop(TARGET)
