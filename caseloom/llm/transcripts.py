"""Chat formatting: parse raw transcripts into turns and render them in a canonical format.

Speaker markers vary in format, may be missing, or may use names that do not indicate a role, and a message line can
look like a marker. A hidden Markov model resolves these ambiguities. Its states indicate whether a line opens or
continues a turn for a given role, or precedes the first turn. It observes a few features per line, and the Viterbi
algorithm finds the most likely state sequence for the whole transcript.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.arrays import map_table_chunks, map_column_chunks
from caseloom.llm.columns import TEXT
from caseloom.llm.joins import stored

NAME = r"([^\W\d_][\w.'-]{0,19}(?: \w{1,12})?)"

# Speaker marker formats. Each may be preceded by a time of day.
MARKERS = {
    "token": rf"<\|{NAME}\|>",
    "tag": rf"<{NAME}>",
    "bracket": rf"\[{NAME}\]:?",
    "bold": rf"\*\*{NAME}(?::\*\*|\*\*:)",
    "heading": rf"#{{1,4}} {NAME}(?::|$)",
    "colon": rf"{NAME}:(?!\S)",
}
TIME_OF_DAY = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
MARKER = re.compile(rf"{TIME_OF_DAY}(?:{'|'.join(MARKERS.values())}) ?")

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

PREAMBLE, OPENS, CONTINUES = "-", "+", "="
OTHER = "<other>"

# Only the most frequent speaker names are kept. The rest map to OTHER, and their role is inferred from turn order.
MAX_NAMES = 1000
MIN_NAME_COUNT = 3
MAX_ROLES = 32
SMOOTHING = 0.1


class LineFeatures(NamedTuple):
    """Observed features of a line, assumed conditionally independent given the state."""

    speaker: str
    setting: str
    length: str
    ending: str


def parse_lines(text: str) -> tuple[list[str], list[str], list[LineFeatures]]:
    """Return a transcript's raw lines, the lines with markers stripped, and the features of each line.

    ``setting`` records whether a marker uses the transcript's most common format and spacing, and whether it is
    inside a code fence. This helps distinguish real markers from ones quoted in a message.
    """
    lines = re.split(r"\r?\n", text)
    markers = [MARKER.match(line) for line in lines]
    spacings = [
        "first",
        *("tight" if line.strip() else "spaced" for line in lines[:-1]),
    ]
    format_counts = Counter(marker.lastindex for marker in markers if marker)
    spacing_counts = Counter(
        spacing for marker, spacing in zip(markers[1:], spacings[1:]) if marker
    )
    top_format, top_spacing = (
        max(counts, key=counts.get, default=None)
        for counts in (format_counts, spacing_counts)
    )
    bodies, features, in_code_fence = [], [], False
    for line, marker, spacing in zip(lines, markers, spacings):
        body = line[marker.end() :] if marker else line
        if in_code_fence or not marker:
            speaker = ""
            setting = "fenced" if in_code_fence else spacing
        elif marker.lastindex != top_format:
            speaker, setting = "", "unusual shape"
        else:
            speaker = marker[marker.lastindex].lower()
            setting = "usual" if spacing in ("first", top_spacing) else "unusual gap"
        length_bucket = min(len(body).bit_length() // 2, 5)
        last_char = body.rstrip()[-1:]
        bodies.append(body)
        features.append(
            LineFeatures(
                speaker,
                setting,
                str(length_bucket),
                last_char if last_char in ".?!:" else "word",
            )
        )
        in_code_fence ^= body.startswith("```")
    return lines, bodies, features


@dataclass(frozen=True)
class TranscriptModel:
    """Hidden Markov model with initial, transition and per-feature emission log-probabilities."""

    states: tuple[str, ...]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: tuple[dict[str, np.ndarray], ...]

    def likelihoods(self, line: LineFeatures) -> np.ndarray:
        """Return the log-likelihood of a line under each state."""
        return sum(
            table.get(value, table[OTHER]) for table, value in zip(self.emissions, line)
        )

    def viterbi(self, lines: Sequence[LineFeatures]) -> list[str]:
        """Return the most likely state sequence for one or more lines. Ties resolve to the lowest state index."""
        backpointers = np.zeros((len(lines), len(self.states)), np.uint8)
        scores = self.initial + self.likelihoods(lines[0])
        for i in range(1, len(lines)):
            path_scores = scores[:, None] + self.transitions
            backpointers[i], scores = path_scores.argmax(axis=0), path_scores.max(
                axis=0
            ) + self.likelihoods(lines[i])
        path = [scores.argmax()]
        for prev_states in backpointers[:0:-1]:
            path.append(prev_states[path[-1]])
        return [self.states[state] for state in reversed(path)]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """Return the role and message of each turn, with markers and surrounding whitespace stripped."""
        if not text or text.isspace():
            return []
        lines, bodies, features = parse_lines(text)
        turns = []
        for line, body, state in zip(lines, bodies, self.viterbi(features)):
            if state.startswith(OPENS):
                turns.append((state[1:], [body]))
            elif state.startswith(CONTINUES):
                turns[-1][1].append(line)
        return [
            (role, "\n".join(message_lines).strip()) for role, message_lines in turns
        ]


def _extract_events(text: str, openings: list[dict]) -> Iterator[tuple[str, str, str]]:
    """Yield ``(state, feature, value)`` transition and emission events for each line of a labelled transcript."""
    roles = {
        opening["line"]: opening["role"]
        for opening in openings
        if opening and opening["role"] is not None
    }
    prev_state = ""
    for line_index, line in enumerate(parse_lines(text)[2]):
        if line_index in roles:
            state = OPENS + roles[line_index]
        else:
            state = (
                PREAMBLE if prev_state in ("", PREAMBLE) else CONTINUES + prev_state[1:]
            )
        yield from (
            (state, feature, value)
            for feature, value in [
                ("before", prev_state),
                *zip(LineFeatures._fields, line),
            ]
        )
        prev_state = state


def _count_events(transcripts: pa.RecordBatch) -> pa.RecordBatch:
    counts = Counter(
        event
        for row in transcripts.to_pylist()
        for event in _extract_events(row[TEXT], row["openings"])
    )
    keys = [
        pa.array([event[field] for event in counts], pa.string()) for field in range(3)
    ]
    return pa.record_batch(
        [*keys, pa.array(counts.values(), pa.int64())],
        ["state", "feature", "value", "n"],
    )


def _is_valid_transition(prev_state: str, state: str) -> bool:
    if state == PREAMBLE:
        return prev_state in ("", PREAMBLE)
    return state.startswith(OPENS) or prev_state in (state, OPENS + state[1:])


def _log_probabilities(counts: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=axis, keepdims=True))


def fit_transcript_model(transcripts: DataFrame) -> TranscriptModel:
    """Fit the model on labelled transcripts, whose ``openings`` list each turn's zero-based ``line`` and ``role``.

    Rows with a null text or null openings are ignored. A model fitted on no data finds no turns.
    """
    labelled_df = transcripts.select(
        F.make_valid_utf8(TEXT).alias(TEXT), "openings"
    ).dropna()
    events_df = map_table_chunks(
        labelled_df, _count_events, "state string, feature string, value string, n long"
    )
    events_df = stored(
        events_df.groupBy("state", "feature", "value").agg(F.sum("n").alias("n"))
    )
    is_opening = F.col("state").startswith(OPENS)
    roles = sorted(
        state[1:]
        for (state,) in events_df.filter(is_opening)
        .select("state")
        .distinct()
        .take(MAX_ROLES + 1)
    )
    if len(roles) > MAX_ROLES:
        raise ValueError(f"The transcripts have more than {MAX_ROLES} roles.")
    is_name = F.expr("feature = 'speaker' AND value <> ''")
    names_df = (
        events_df.filter(is_name)
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= MIN_NAME_COUNT)
    )
    top_names = [
        row.value for row in names_df.orderBy(F.desc("n"), "value").take(MAX_NAMES)
    ]
    value_col = F.when(is_name & ~F.col("value").isin(top_names), OTHER).otherwise(
        F.col("value")
    )
    counts = Counter(
        {
            tuple(key): n
            for *key, n in events_df.groupBy("state", "feature", value_col)
            .sum("n")
            .collect()
        }
    )

    states = (
        PREAMBLE,
        *(prefix + role for role in roles for prefix in (OPENS, CONTINUES)),
    )

    def get_smoothed_counts(feature: str, values: Sequence[str]) -> np.ndarray:
        return np.array(
            [
                [counts[state, feature, value] + SMOOTHING for state in states]
                for value in values
            ]
        )

    valid_mask = np.array(
        [
            [_is_valid_transition(prev_state, state) for state in states]
            for prev_state in ("", *states)
        ]
    )
    transitions = _log_probabilities(
        get_smoothed_counts("before", ("", *states)) * valid_mask, axis=1
    )
    emissions = []
    for feature in LineFeatures._fields:
        values = sorted(
            {value for _, event_feature, value in counts if event_feature == feature}
            | {OTHER}
        )
        emissions.append(
            dict(
                zip(
                    values,
                    _log_probabilities(get_smoothed_counts(feature, values), axis=0),
                )
            )
        )
    return TranscriptModel(states, transitions[0], transitions[1:], tuple(emissions))


def render_turns(turns: Column) -> Column:
    """Render turns as a ChatML string. Delimiters inside messages are escaped to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        message = F.replace(turn[TEXT], F.lit("<|im_"), F.lit("< |im_"))
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            message,
            F.lit(f"{TURN_END}\n"),
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``text`` and add ``turns`` (role and text structs) and ``rendered`` (their ChatML form).

    Lines before the first turn are dropped. A null or blank transcript has no turns and renders as an empty string.
    Rows are parsed independently, without a shuffle, so duplicates are preserved and empty input gives empty output.
    Existing ``turns`` and ``rendered`` columns are overwritten.
    """
    turns_type = pa.list_(pa.struct([("role", pa.string()), (TEXT, pa.string())]))

    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.turns, texts.to_pylist()), turns_type)

    turns = map_column_chunks(
        F.make_valid_utf8(TEXT),
        parse_turns,
        f"array<struct<role: string, {TEXT}: string>>",
    )
    return transcripts.withColumn("turns", turns).withColumn(
        "rendered", render_turns(F.col("turns"))
    )
