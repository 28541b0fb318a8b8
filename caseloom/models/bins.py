"""Feature binning, computed once and shared by all fits on a table.

Each fit bins numeric features at the quantiles of its own training set. Bin indices are stored in one-byte columns.
If the combined cut points of all fits need only one byte, the fits share a column and each evaluates only its own cut
points. Features with few bins are also packed into one column with mixed-radix encoding, so that they are read and
aggregated in a single pass.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import batched, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from caseloom.functions.naming import numeric_columns
from caseloom.models.families import MAX_BINS
from caseloom.models.scoring import FeatureBatch, feature_inputs
from caseloom.models.trees import Model, Split, get_used_features
from caseloom.models.vectors import MISSING_SENTINEL, MAX_FEATURE_VALUE, category_values
from caseloom.operators.folds import FOLD

# Approximate size of a feature's quantile sketch, built by sorting each batch and sampling at evenly spaced ranks.
SKETCH_SIZE = 4 * MAX_BINS**2

BYTE_VALUES = 256

# Cases are distributed to tasks in small chunks, then merged into blocks to amortize the per-column NumPy call.
BYTES_PER_PIECE = 128 << 10
PIECES_PER_BLOCK = 560


class Feature(NamedTuple):
    """A categorical feature with its values in ``texts``, or a numeric feature with ``cuts`` keyed by held-out fold."""

    name: str
    texts: list[str] | None = None
    cuts: dict[int, np.ndarray] | None = None

    def all_cuts(self) -> np.ndarray:
        """Return the sorted, distinct cut points of all fits. A value's bin is the number of cut points it exceeds."""
        return np.unique(np.concatenate(list(self.cuts.values())))

    def tests(self, fold: int) -> list[tuple[int, Split]]:
        """Return a fit's candidate splits, each with the bin a value must equal (categorical) or exceed (numeric)."""
        if self.cuts is None:
            return [
                (bin_index, Split(self.name, category=category))
                for bin_index, category in enumerate(self.texts)
            ]
        cuts = self.cuts.get(fold, np.empty(0))
        bin_indices = np.searchsorted(self.all_cuts(), cuts)
        return [
            (bin_index, Split(self.name, cut))
            for bin_index, cut in zip(bin_indices.tolist(), cuts.tolist())
        ]

    def n_bins(self) -> int:
        """Return the bin count: one per category or cut point, plus a final bin for all other values."""
        return len(self.texts if self.cuts is None else self.all_cuts()) + 1

    def in_bytes(self) -> list["Feature"]:
        """Divide the feature into parts whose bins fit in one byte, preserving all candidate splits and their order."""
        if self.n_bins() <= BYTE_VALUES:
            return [self]
        if self.cuts is None:
            return [
                Feature(self.name, list(categories))
                for categories in batched(self.texts, BYTE_VALUES - 1)
            ]
        return [
            Feature(self.name, cuts={fold: cuts}) for fold, cuts in self.cuts.items()
        ]


class BinPosition(NamedTuple):
    """A feature's position in a packed column: its bin is a digit with radix ``base`` and place value ``unit``."""

    column: int
    unit: int
    base: int


class Layout(NamedTuple):
    """The packed position of each feature and the number of distinct values each column can hold."""

    digits: list[BinPosition]
    sizes: list[int]

    @classmethod
    def of(cls, features: Sequence[Feature]) -> "Layout":
        """Pack features into columns using first-fit decreasing on their bin counts."""
        bases = [feature.n_bins() for feature in features]
        positions = {}
        sizes = []
        for feature_index, base in sorted(enumerate(bases), key=lambda item: -item[1]):
            column = next(
                (i for i, size in enumerate(sizes) if size * base <= BYTE_VALUES),
                len(sizes),
            )
            if column == len(sizes):
                sizes.append(1)
            positions[feature_index] = BinPosition(column, sizes[column], base)
            sizes[column] *= base
        return cls(
            [positions[feature_index] for feature_index in range(len(bases))], sizes
        )

    def bins(self, feature: int, numbers: np.ndarray) -> np.ndarray:
        """Unpack a feature's bins from its column values. Avoids modulo, as division is much faster in NumPy."""
        column, unit, base = self.digits[feature]
        if base == self.sizes[column]:
            return numbers
        shifted = numbers // unit
        return shifted - shifted // base * base


class Block(NamedTuple):
    """A block of cases sorted by fold, with one array row per layout column and the log-odds for each of its fits."""

    folds: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    log_odds: dict[int, np.ndarray]

    @classmethod
    def of(cls, cached: tuple) -> "Block":
        """Load a block from a ``build_blocks`` tuple, memory-mapping its columns if they are on disk."""
        folds, labels, columns, log_odds = cached
        if isinstance(columns, str):
            columns = np.asarray(np.load(columns, mmap_mode="r"))
        return cls(folds, labels, columns, log_odds)


BLOCK_TYPES = (np.int32, np.uint8, np.uint8, np.float64)


def _clip_and_fill_missing(numbers: np.ndarray) -> np.ndarray:
    return np.where(
        numbers >= -MAX_FEATURE_VALUE,
        np.minimum(numbers, MAX_FEATURE_VALUE),
        MISSING_SENTINEL,
    )


def _quantile_cuts(numbers: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, or only those nearest the quantiles if there are too many."""
    values, counts = np.unique(numbers, return_counts=True)
    cuts = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum()[:-1]
    if len(cuts) < MAX_BINS:
        return cuts
    ranks = np.arange(1, MAX_BINS) * len(numbers) / MAX_BINS
    return cuts[
        np.unique(
            np.searchsorted((cumulative_counts[:-1] + cumulative_counts[1:]) / 2, ranks)
        )
    ]


def find_bins(
    df: DataFrame,
    names: Collection[str],
    folds: Collection[int],
    n_rows: int,
    min_leaf: int,
) -> list[Feature]:
    """Compute the bins of the named features for fits that each hold out one of ``folds``."""
    numeric_cols = [name for name in numeric_columns(df) if name in names]
    step = ceil(n_rows / SKETCH_SIZE)

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_seen = Counter()
        for batch in batches:
            columns, case_folds = FeatureBatch(batch).numbers, batch[FOLD].to_numpy()
            for fold in np.unique(case_folds).tolist():
                indices, start = (
                    np.flatnonzero(case_folds == fold),
                    (step // 2 - rows_seen[fold]) % step,
                )
                rows_seen[fold] += len(indices)
                samples = [
                    np.sort(_clip_and_fill_missing(values[indices]))[start::step].copy()
                    for values in columns.values()
                ]
                yield pa.record_batch(
                    {
                        "name": list(columns),
                        FOLD: [fold] * len(columns),
                        "ranked": samples,
                    }
                )

    def compute_cuts(sketches: pa.Table) -> pa.Table:
        train_samples = (
            pc.list_flatten(
                sketches.filter(pc.field(FOLD) != fold)["ranked"]
            ).to_numpy()
            for fold in folds
        )
        cuts = [_quantile_cuts(sample) for sample in train_samples]
        return pa.table(
            {
                "name": pa.repeat(sketches["name"][0], len(folds)),
                FOLD: list(folds),
                "cuts": cuts,
            }
        )

    features = {name: Feature(name, cuts={}) for name in numeric_cols}
    if numeric_cols:
        key_schema = f"name string, {FOLD} long"
        inputs_df = df.selectExpr(FOLD, *feature_inputs(df, numeric_cols))
        grouped_sketches = inputs_df.mapInArrow(
            build_sketches, f"{key_schema}, ranked array<double>"
        ).groupBy("name")
        for name, fold, cuts in grouped_sketches.applyInArrow(
            compute_cuts, f"{key_schema}, cuts array<double>"
        ).collect():
            features[name].cuts[fold] = np.unique(cuts)
    return [
        *features.values(),
        *(Feature(*item) for item in category_values(df, names, min_leaf).items()),
    ]


def bin_cases(
    df: DataFrame,
    label: str,
    features: Sequence[Feature],
    layout: Layout,
    init_models: Sequence[Model],
) -> DataFrame:
    """Bin all cases into small chunks. Each row holds the arrays of a ``Block``, with log-odds per initial model."""
    chunk_size = ceil(BYTES_PER_PIECE / (len(layout.sizes) + 8 * len(init_models)))
    parts_by_name = {
        name: list(parts)
        for name, parts in groupby(features, key=lambda feature: feature.name)
    }
    part_cuts = {
        name: [part.all_cuts() for part in parts]
        for name, parts in parts_by_name.items()
        if parts[0].cuts is not None
    }
    merged_cuts = {
        name: np.unique(np.concatenate([*cuts, [np.inf]]))
        for name, cuts in part_cuts.items()
    }
    bin_lookups = {
        name: [np.searchsorted(x, merged_cuts[name]).astype(np.uint16) for x in cuts]
        for name, cuts in part_cuts.items()
    }

    def iter_part_bins(cases: FeatureBatch) -> Iterator[np.ndarray]:
        for name, parts in parts_by_name.items():
            if name in merged_cuts:
                ranks = np.searchsorted(
                    merged_cuts[name], _clip_and_fill_missing(cases.numbers[name])
                )
                yield from (lookup.take(ranks) for lookup in bin_lookups[name])
                continue
            for part in parts:
                category_indices = pc.index_in(
                    cases.texts[name], pa.array(part.texts, pa.string())
                )
                yield category_indices.fill_null(len(part.texts)).to_numpy()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cases, columns = FeatureBatch(batch), np.zeros(
                (len(layout.sizes), batch.num_rows), np.uint8
            )
            for bins, position in zip(
                iter_part_bins(cases), layout.digits, strict=True
            ):
                columns[position.column] += (bins * position.unit).astype(np.uint8)
            log_odds = np.array([cases.log_odds(model.trees) for model in init_models])
            arrays = (
                batch[FOLD].to_numpy(),
                batch["label"].to_numpy(),
                columns,
                log_odds,
            )
            offsets = range(chunk_size, batch.num_rows, chunk_size)
            field_chunks = (
                np.split(array.astype(dtype), offsets, axis=-1)
                for array, dtype in zip(arrays, BLOCK_TYPES)
            )
            yield pa.record_batch(
                [[chunk.tobytes() for chunk in chunks] for chunks in field_chunks],
                names=Block._fields,
            )

    input_exprs = feature_inputs(
        df, {feature.name for feature in features} | get_used_features(init_models)
    )
    schema = ", ".join(f"{name} binary" for name in Block._fields)
    return df.selectExpr(
        f"int({FOLD}) AS {FOLD}", f"int({label} = 1) AS label", *input_exprs
    ).mapInArrow(encode, schema)


def build_blocks(
    chunks_df: DataFrame, fit_indices: Sequence[int], mounted_folder: str | None
) -> RDD:
    """Merge the chunks from ``bin_cases`` into size-bounded blocks for the given fits, each as a plain tuple.

    During a scan, copying the columns out of the JVM costs as much as aggregating them. If a folder is mounted on all
    executors, the columns are written there instead and the block stores only their path.
    """

    def merge_chunks(chunks: Sequence[Row]) -> tuple:
        folds, labels, columns, log_odds = (
            np.hstack(
                [
                    np.frombuffer(chunk[name], dtype).reshape(-1, len(chunk.labels))
                    for chunk in chunks
                ]
            )
            for name, dtype in zip(Block._fields, BLOCK_TYPES)
        )
        fold_order = folds[0].argsort(kind="stable")
        folds, labels, columns, log_odds = (
            x.take(fold_order, axis=1) for x in (folds, labels, columns, log_odds)
        )
        if mounted_folder:
            np.save(path := f"{mounted_folder}/{uuid.uuid4().hex}.npy", columns)
        return (
            folds[0],
            labels[0],
            path if mounted_folder else columns,
            {i: log_odds[i] for i in fit_indices},
        )

    return chunks_df.rdd.mapPartitions(
        lambda partition: map(merge_chunks, batched(partition, PIECES_PER_BLOCK))
    )
