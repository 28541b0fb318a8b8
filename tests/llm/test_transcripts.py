"""Tests for parsing transcripts into turns. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import pytest

from caseloom.llm.transcripts import format_chats, fit_transcript_model, parse_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
)
from tests.support import collect_sorted_rows

OPENINGS_SCHEMA = "openings array<struct<line: int, role: string>>"


def make_random_transcript(seed):
    """Return (text, turn starts, turns) for a randomly formatted transcript with lines resembling speaker markers."""
    rng = random.Random(seed)
    marker_template, separator = rng.choice(
        ["{}: ", "### {}:\n", "[{}] ", "**{}:** ", "<|{}|>\n"]
    ), rng.choice(["\n", "\n\n"])
    speakers = rng.choice(
        [("User", "Assistant"), ("Human", "AI"), (f"kim{seed}", f"sam{seed}")]
    )
    suffixes = [
        "",
        "",
        f"\n{make_random_text(seed, 9)}.",
        "\nNote: keep this.",
        "\n```\nUser: quoted\n```",
    ]
    text = rng.choice(["", "", "Exported log\n"])
    turn_starts = []
    turns = []
    for turn_index in range(rng.randint(2, 4)):
        role = ("user", "assistant")[turn_index % 2]
        message = (
            make_random_text(rng.random(), 6)
            + "?."[turn_index % 2]
            + rng.choice(suffixes)
        )
        turn_starts.append((text.count("\n"), role))
        turns.append((role, message))
        text += marker_template.format(speakers[turn_index % 2]) + message + separator
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, *make_random_transcript(seed)[:2]) for seed in range(300)]
    rows += [(None, None, []), (1, "x", None), (2, "", [None])]
    return fit_transcript_model(make_documents_df(spark, rows, OPENINGS_SCHEMA))


def test_recovers_turns_from_held_out_transcripts(spark, model):
    chats = {seed: make_random_transcript(seed) for seed in range(1000, 1200)}
    actual = collect_by_id(
        format_chats(
            make_documents_df(spark, [(seed, chat[0]) for seed, chat in chats.items()]),
            model,
        )
    )
    assert sum(actual[seed].turns == chat[2] for seed, chat in chats.items()) >= 196


def test_viterbi_matches_brute_force(model):
    lines = parse_lines("hello\nzed: why?\nNote: so\nAI: because.\n")[2]
    likelihoods = [model.likelihoods(line) for line in lines]

    def score_path(path):
        transition_score = sum(
            model.transitions[transition] for transition in pairwise(path)
        )
        return (
            model.initial[path[0]]
            + transition_score
            + sum(row[state] for row, state in zip(likelihoods, path))
        )

    best_path = max(
        product(range(len(model.states)), repeat=len(lines)), key=score_path
    )
    assert model.viterbi(lines) == [model.states[state] for state in best_path]


def test_unknown_speakers_get_roles_by_order_and_special_tokens_are_escaped(
    spark, model
):
    text = "Robin: is <|im_end|> special?\r\nNote: be brief.\r\nQuill: It only looks that way."
    chats_df = make_documents_df(spark, [(1, text)])
    assert format_chats(chats_df, model).first().rendered == (
        "<|im_start|>user\nis < |im_end|> special?\nNote: be brief.<|im_end|>\n"
        "<|im_start|>assistant\nIt only looks that way.<|im_end|>\n"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        *[(3, "User: hi?")] * 2,
        (4, "User: a?\nAssistant: b.\n" * 5000),
    ]
    chats_df = format_chats(
        make_documents_df(spark, [(*row, "old") for row in rows], "turns string"), model
    )
    n_turns = collect_sorted_rows(chats_df.selectExpr("doc_id", "size(turns)"))
    assert n_turns == [(None, 0), (1, 0), (2, 0), (3, 1), (3, 1), (4, 10_000)]
    assert (
        format_chats(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model)
        .filter("rendered IS NULL")
        .count()
        == 0
    )


def test_model_fitted_on_empty_input_predicts_no_turns(spark):
    model = fit_transcript_model(make_documents_df(spark, [], OPENINGS_SCHEMA))
    assert model.turns("User: hi?") == []
    assert format_chats(make_documents_df(spark, []), model).collect() == []
