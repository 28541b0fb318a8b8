"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.sql import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 ?!",
    "no\xa0break\u2003wide\x85next \xa0 \x1c\x1f spaces  and\ttabs \n\n end ",
    "İstanbul \u212aelvin ǅ straße 漢字かな 😀😀 e\u0301 nul\x00byte",
    "it's they're we've I'LL <|endoftext|> 'd''s",
    "a" * 3000,
]


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate a text of random words in which repeated word n-grams are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with a seed-specific placeholder."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_local_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).repartition(3)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
