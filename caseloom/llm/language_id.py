"""Language identification with hyperdimensional profiles.

Every letter has a random bipolar (+1/-1) vector. A trigram's vector is the elementwise product (binding) of its letter
vectors, each rotated by its position. A text's profile is the sum (bundling) of its trigram vectors, and a language's
prototype is the sum of its texts' profiles. A text is assigned to the prototype with the highest cosine similarity.
The model is one vector per language, however many scripts and trigrams the corpus has.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.arrays import chunks, map_column_chunks, splitmix64
from caseloom.llm.columns import TEXT, text_or_empty, with_struct_fields

UNDETERMINED = "und"

DIMENSIONS = 2048
MAX_LANGUAGES = 1000

# A chunk's counts form a dense text-by-trigram matrix, which is multiplied by the trigram vectors block by block.
TEXTS_PER_CHUNK = 1024
MAX_COUNTS = 1 << 23
TRIGRAMS_PER_BLOCK = 1024

BYTE_TO_SIGNS = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
).astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in the same order as ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """A cosine similarity that unrelated profiles rarely reach: four standard deviations."""
        return 4 / self.prototypes.shape[1] ** 0.5


def _extract_trigrams(texts: pa.Array) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the trigram count of each text, the sequence of trigram ids, and the code points for each id.

    A trigram is a character with its two neighbours, lowercased and with non-letters replaced by spaces.
    """
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        f" {' '.join(decoded)}  ".encode("utf-32-le"), np.int32
    ).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, unique_code_points)
    ]
    alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
    code_lookup = np.zeros(
        unique_code_points[-1] + 1, np.min_scalar_type(-(len(alphabet) ** 3))
    )
    code_lookup[unique_code_points] = alphabet_indices
    codes = code_lookup.take(code_points)
    encoded = pa.array(
        (codes[:-2] * len(alphabet) + codes[1:-1]) * len(alphabet) + codes[2:]
    ).dictionary_encode()
    trigram_codes = np.column_stack(
        np.unravel_index(encoded.dictionary.to_numpy(), [len(alphabet)] * 3)
    )
    return (
        [len(text) + 1 for text in decoded],
        encoded.indices.to_numpy(),
        alphabet[trigram_codes],
    )


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode rows of three code points as vectors of +1 and -1. Signs are stored as bits, so multiplication is XOR."""
    letters, letter_indices = np.unique(trigrams, return_inverse=True)
    random_bits = np.unpackbits(
        splitmix64(letters[:, None] << 32 | np.arange(dimensions // 64)).view(np.uint8),
        axis=1,
    )
    packed = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        packed ^= np.packbits(np.roll(random_bits, position, axis=1), axis=1)[
            letter_indices[:, position]
        ]
    return BYTE_TO_SIGNS.take(packed, axis=0).reshape(len(trigrams), dimensions)


def compute_text_profiles(
    texts: pa.Array, dimensions: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the profile of each text, or the sum per group if given ``groups``, a group-by-text membership matrix.

    Each trigram centred on a letter is weighted by the rounded square root of its count. This stops one repeated word
    from dominating a text, and keeps all sums integers that do not depend on how rows are partitioned.
    """
    sizes, trigram_ids, trigrams = _extract_trigrams(texts)
    if len(texts) > 1 and len(texts) * len(trigrams) > MAX_COUNTS:
        middle = len(texts) // 2
        profiles = np.vstack(
            [
                compute_text_profiles(texts[:middle], dimensions),
                compute_text_profiles(texts[middle:], dimensions),
            ]
        )
        return profiles if groups is None else groups @ profiles
    feature_ids = np.flatnonzero(trigrams[:, 1] != ord(" "))
    weights = np.empty((len(texts), len(feature_ids)), np.float32)
    for row, text_trigram_ids in zip(weights, np.split(trigram_ids, np.cumsum(sizes))):
        row[:] = np.bincount(text_trigram_ids, minlength=len(trigrams))[feature_ids]
    weights = np.rint(np.sqrt(weights, out=weights), out=weights)
    weights = weights if groups is None else groups @ weights
    profiles = np.zeros((len(weights), dimensions))
    for block in (
        slice(start, start + TRIGRAMS_PER_BLOCK)
        for start in range(0, len(feature_ids), TRIGRAMS_PER_BLOCK)
    ):
        profiles += weights[:, block] @ trigram_vectors(
            trigrams[feature_ids[block]], dimensions
        )
    return profiles


def fit_language_profiles(
    docs: DataFrame, label: str = "lang", dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per ``label`` value by summing its text profiles. Each task emits one vector per language.

    Rows with a null label or no letters are ignored, and duplicate rows count each time. With no usable training rows,
    the model has no languages.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The number of dimensions must be a positive multiple of 64.")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for chunk in (
            chunk for batch in batches for chunk in chunks(batch, TEXTS_PER_CHUNK)
        ):
            labels = chunk["language"].dictionary_encode()
            groups = (
                np.arange(len(labels.dictionary))[:, None] == labels.indices.to_numpy()
            ).astype(np.float32)
            for language, profile in zip(
                labels.dictionary.to_pylist(),
                compute_text_profiles(chunk[TEXT], dimensions, groups),
            ):
                sums[language] += profile.astype(np.int64)
            _check_language_count(len(sums))
        if sums:
            yield pa.record_batch(
                {"language": list(sums), "profile": list(sums.values())}
            )

    labelled = docs.select(F.col(label).cast("string").alias("language"), TEXT).dropna()
    totals = labelled.mapInArrow(
        sum_by_language, "language string, profile array<long>"
    )
    totals = (
        totals.select("language", F.posexplode("profile"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    vectors = totals.groupBy("language").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    )
    rows = vectors.take(MAX_LANGUAGES + 1)
    _check_language_count(len(rows))
    rows = sorted(row for row in rows if any(row[1]))
    sums = np.array([row[1] for row in rows], float).reshape(len(rows), dimensions)
    return LanguageProfiles(
        tuple(row[0] for row in rows),
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
    )


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")


def _prediction_column(spark: SparkSession, model: LanguageProfiles) -> Column:
    broadcast_prototypes = spark.sparkContext.broadcast(model.prototypes)
    labels = (*model.languages, UNDETERMINED)

    def predict(texts: pa.Array) -> pa.Array:
        prototypes = broadcast_prototypes.value
        profiles = compute_text_profiles(texts, prototypes.shape[1])
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        # The last column is the undetermined label, selected only when no cosine similarity is defined.
        cosines = np.full((len(texts), len(labels)), -np.inf)
        cosines[:, -1] = -2
        np.divide(profiles @ prototypes.T, norms, out=cosines[:, :-1], where=norms > 0)
        predictions = pa.array(labels).take(cosines.argmax(axis=1))
        scores = cosines.max(axis=1).clip(0, 1).round(9)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    return map_column_chunks(
        text_or_empty(),
        predict,
        "struct<lang_pred: string, score: double>",
        TEXTS_PER_CHUNK,
    )


def identify_languages(docs: DataFrame, model: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity of the whole text to that language, clipped at 0.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the model has no languages. Ties
    go to the first language by name. Rows are scored independently, and existing columns of these names are replaced.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def filter_known_languages(
    docs: DataFrame, model: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Return the rows, unchanged, that score above ``min_score``, which defaults to the model's ``chance_score``.

    Texts that are null or have no letters are dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(F.col(TEXT).rlike(r"\p{L}"))
    score = _prediction_column(docs.sparkSession, model)["score"]
    return docs.filter(score > (model.chance_score if min_score is None else min_score))
