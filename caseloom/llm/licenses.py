"""Licence scanning with ordered detection rules, implemented as per-row Spark expressions with no shuffle."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.columns import let, text_or_empty, with_struct_fields
from caseloom.llm.license_rules import RULES, Priority, Rule

RULES_SCHEMA = "array<struct<rule: int, label: string, priority: int, keyword: string, regex: string>>"


def _normalize_words(text: Column) -> Column:
    """Tokenize text into the normalized words the patterns expect, splitting on non-alphanumeric ASCII characters."""
    ascii_text = F.regexp_replace(
        F.replace(text, F.lit("_"), F.lit(" ")), r"[^\x00-\x7F]+", "_"
    )
    return F.array_remove(F.split(F.lower(ascii_text), r"\W+"), "")


def _rules_literal(rules: Sequence[Rule]) -> Column:
    """Encode the rules as one literal. To locate matches, their regexes expect indexed words: ``7#mit 8#license``."""
    index_prefix = r"(?: \d++#)"
    records = [
        rule._asdict()
        | {"rule": index, "keyword": rule.keyword}
        | {
            "regex": f" (?:{rule.pattern.lower()})".replace(" ", index_prefix)
            + r"(?!\w)"
        }
        for index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(records)), RULES_SCHEMA)


def _matches(words: Column, rules: Column) -> Column:
    """Return the rule matches with zero-based word offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    def parse_match(rule: Column, match: Column) -> Column:
        start = F.substring_index(match, "#", 1).cast("int")
        end = (
            F.substring_index(F.substring_index(match, " ", -1), "#", 1).cast("int") + 1
        )
        rule_fields = (rule[name].alias(name) for name in ("rule", "label", "priority"))
        return F.struct(start.alias("start"), end.alias("end"), *rule_fields)

    def search(text: Column, rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, rule["regex"], 0),
            lambda match: parse_match(rule, match),
        )

    indexed = F.transform(
        words, lambda word, i: F.concat(F.lit(" "), i.cast("string"), F.lit("#"), word)
    )
    return let(
        F.concat_ws("", indexed),
        lambda text: F.flatten(F.transform(rules, lambda rule: search(text, rule))),
    )


def _resolve_overlaps(
    matches: Column,
    rank: Callable[[Column], list[Column]],
    counts: Callable[[Column], Column],
) -> Column:
    """Drop each match that shares a word with a match of lower ``rank``, if ``counts`` holds for its entry there.

    Matches are expanded to one entry per word. Sorting the entries is O(n log n), whereas comparing all pairs of
    matches would be quadratic.
    """

    def expand_match(match: Column, index: Column) -> Column:
        fields = [
            F.array(*rank(match)).alias("rank"),
            index.alias("number"),
            match["start"].alias("start"),
        ]
        offsets = F.sequence(match["start"], match["end"] - 1)
        return F.transform(
            offsets, lambda offset: F.struct(offset.alias("word"), *fields)
        )

    def find_suppressed(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: (entry["word"] == F.get(entries, i - 1)["word"])
            & counts(entry),
        )

    def drop_suppressed(candidates: Column) -> Column:
        suppressed = let(
            F.sort_array(F.flatten(F.transform(candidates, expand_match))),
            find_suppressed,
        )["number"]
        indices = F.transform(candidates, lambda _, index: index)
        return F.transform(
            F.array_except(indices, suppressed), lambda index: candidates[index]
        )

    return let(matches, drop_suppressed)


def _select_detections(matches: Column) -> Column:
    """Drop matches contained in another match, then those that overlap a match with higher precedence."""
    outermost = _resolve_overlaps(
        matches,
        rank=lambda match: [
            -match["end"],
            match["start"],
            -match["priority"],
            match["rule"],
        ],
        counts=lambda entry: entry["word"] == entry["start"],
    )
    return _resolve_overlaps(
        outermost,
        rank=lambda match: [
            -match["priority"],
            match["start"] - match["end"],
            match["rule"],
        ],
        counts=lambda entry: F.lit(True),
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all rule ``matches``, the ``detections`` left after resolving overlaps, and a ``score``.

    A match has ``start`` and ``end`` word offsets, a ``rule`` index, a ``label`` and a ``priority``. A match contained
    in another is suppressed, so "CC BY-NC-SA" is not also "CC BY-NC". Other overlaps are resolved by higher priority,
    then longer match, then earlier rule. The score ranges from 0 for no detections to 1 for an explicit grant.

    A null or empty text has no words and no matches. Rows are scanned independently, so duplicates are preserved and
    empty input gives empty output. Existing columns of these four names are replaced.
    """
    keywords = F.from_json(
        F.lit(json.dumps(sorted({rule.keyword for rule in rules}))), "array<string>"
    )

    def match_candidate_rules(words: Column, keyword_hits: Column) -> Column:
        candidate_rules = F.filter(
            _rules_literal(rules),
            lambda rule: F.array_contains(keyword_hits, rule["keyword"]),
        )
        return F.when(
            F.size(keyword_hits) > 0, F.sort_array(_matches(words, candidate_rules))
        ).otherwise(F.array())

    def scan(words: Column) -> Column:
        matches = let(
            F.array_intersect(words, keywords),
            lambda hits: match_candidate_rules(words, hits),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    scanned = with_struct_fields(docs, let(_normalize_words(text_or_empty()), scan))
    detections = F.filter(
        _select_detections(F.col("matches")), lambda match: match["label"].isNotNull()
    )
    score = F.zeroifnull(F.array_max("detections.priority")) / int(Priority.GRANT)
    return scanned.withColumn("detections", detections).withColumn(
        "score", F.least(score, F.lit(1.0))
    )
