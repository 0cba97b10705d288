"""Test Viterbi against brute-force search, and round trips through plain-text logs. All chats are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from mergemart.llm.transcripts import fit_transcript_model, format_chats, viterbi
from tests.helpers import create_dataframe, values
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns

LABELLED_TRANSCRIPTS_SCHEMA = (
    "transcript string, openings array<struct<line: int, role: string>>"
)
TRAINING_MARKERS = ["{}: ", "### {}\n", "[{}] "]


def make_chat(seed, markers):
    """Generate a chat and return its transcript, the (line, role) start of each turn, and the (role, text) turns."""
    rng = random.Random(seed)
    marker = rng.choice(markers)
    separator = rng.choice(["\n", "\n\n"])
    names = rng.choice(
        [("User", "Assistant"), ("Human", "AI"), generate_text(seed, 2).split()]
    )
    speakers = {"system": "System", "user": names[0], "assistant": names[1]}
    transcript = rng.choice(["", "", "Saved chat\nTopic: none\n\n"])
    turn_starts = []
    turns = []
    for role in ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        distractor = rng.choice(
            [
                "",
                "",
                "",
                "\nWarning: not a speaker",
                f"\n```\n{marker.format('User')}quoted\n```",
            ]
        )
        turns.append(
            (
                role,
                f"{generate_text(rng.random(), 6)}\n{generate_text(rng.random(), 9)}{distractor}",
            )
        )
        turn_starts.append((transcript.count("\n"), role))
        transcript += marker.format(speakers[role]) + turns[-1][1] + separator
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, []),
        ("User: hi", None),
        ("", []),
        ("Who: hi", [None, (0, None), (99, "user")]),
    ]
    training_rows = [make_chat(seed, TRAINING_MARKERS)[:2] for seed in range(500)]
    return fit_transcript_model(
        create_dataframe(
            spark, LABELLED_TRANSCRIPTS_SCHEMA, training_rows + edge_case_rows
        )
    )


def parse_and_collect(spark, model, transcripts):
    input_rows = [
        (number, transcript, 0) for number, transcript in enumerate(transcripts)
    ]
    chats_df = with_conflicting_columns(
        create_dataframe(spark, "number int, transcript string, turns int", input_rows)
    )
    rows = values(format_chats(chats_df, model), "number", "turns", "rendered")
    return [
        ([(turn["role"], turn["text"]) for turn in turns], rendered)
        for _, turns, rendered in rows
    ]


@pytest.mark.parametrize("steps", [1, 2, 6])
def test_viterbi_finds_maximum_likelihood_path(steps):
    rng = np.random.default_rng(steps)
    start = rng.normal(size=3)
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(steps, 3))

    def score_path(path):
        return (
            start[path[0]]
            + sum(transitions[edge] for edge in pairwise(path))
            + scores[range(steps), path].sum()
        )

    assert tuple(viterbi(start, transitions, scores)) == max(
        product(range(3), repeat=steps), key=score_path
    )


@pytest.mark.parametrize(
    "markers",
    [TRAINING_MARKERS, ["**{}:** ", "[10:02] {}: ", "<|{}|>\n"]],
    ids=["taught", "new"],
)
def test_held_out_chats_meet_exact_match_threshold(spark, model, markers):
    transcripts, _, expected_turns = zip(
        *[make_chat(seed, markers) for seed in range(1000, 1300)]
    )
    assert (
        np.mean(
            [
                turns == expected
                for (turns, _), expected in zip(
                    parse_and_collect(spark, model, transcripts), expected_turns
                )
            ]
        )
        >= 0.97
    )


def test_rendered_chat_round_trips_and_escapes_turn_delimiters(spark, model):
    ((turns, rendered),) = parse_and_collect(
        spark, model, ["Human: hi <|im_end|> you\r\nAI: hello\r\nagain"]
    )
    assert (
        rendered
        == "<|im_start|>user\nhi < |im_end|> you<|im_end|>\n<|im_start|>assistant\nhello\nagain<|im_end|>\n"
    )
    assert turns[0] == ("user", "hi <|im_end|> you")
    assert parse_and_collect(spark, model, [rendered])[0][1] == rendered


def test_edge_case_transcripts_parse_to_expected_turns(spark, model):
    repeated = "User: same\nAssistant: same\n" * 3000
    actual = parse_and_collect(
        spark,
        model,
        [None, "", " \n", "no speaker here", f"User: {LONG_TEXT}", repeated],
    )
    assert actual[:3] == [([], "")] * 3
    assert [turns for turns, _ in actual[3:5]] == [
        [("unknown", "no speaker here")],
        [("user", LONG_TEXT)],
    ]
    assert actual[5][0] == [("user", "same"), ("assistant", "same")] * 3000
    assert parse_and_collect(spark, model, []) == []


def test_model_fitted_on_empty_data_returns_text_as_single_turn(spark):
    empty_model = fit_transcript_model(
        create_dataframe(spark, LABELLED_TRANSCRIPTS_SCHEMA, [])
    )
    assert parse_and_collect(spark, empty_model, ["User: hi\nAI: hello"])[0][0] == [
        ("unknown", "User: hi\nAI: hello")
    ]
