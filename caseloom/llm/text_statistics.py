"""Text statistics for quality filtering, computed as row-level Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.columns import (
    WHITESPACE_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

REPEAT_WINDOW = 3

# Character classes to count, keyed by output column.
CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}

# Ratio features available to quality rules, as (numerator, denominator) column names.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting integers is much cheaper than sorting strings, so only windows with duplicate hashes are compared as text.
    """

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        window_hash = F.hash(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.shiftleft(window_hash.cast("long"), 32) + start

    def extract_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(0x7FFFFFFF).cast("int")
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _filter_duplicates_by_key(
        F.transform(first_words, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    starts = _filter_duplicates_by_key(
        F.transform(candidates, extract_window), lambda window: window["text"]
    )["start"]
    covered_positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each full text and the derived ``RATIOS``, overwriting columns with the same names.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` non-blank lines that
    duplicate an earlier one, and ``n_repeat_words`` words in three-word windows that occur more than once. All counts
    and ratios are 0 for a null or empty text.
    """
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        } | {
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in CHARACTER_COUNTS.items()
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, r"\n"), lambda line: ~line.rlike(rf"\A{WHITESPACE_PATTERN}*+\z")
    )
    counts_df = with_struct_fields(
        docs,
        let(
            split_words(text),
            lambda words: let(
                non_blank_lines, lambda lines: build_counts(words, lines)
            ),
        ),
    )
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return counts_df.withColumns(ratios)
