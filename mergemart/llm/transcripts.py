"""Parse chat transcripts in any layout into role-tagged turns, and render them in a canonical format.

A hidden Markov model labels each line as preamble, or as the start or continuation of a turn with a given role.
It observes the line's speaker marker and a few simple features. Viterbi decoding combines these with the role
transition probabilities, so it can infer the roles of unknown speakers and tell a quoted ``User:`` from a real one.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    lit,
    regexp_replace,
    transform,
    when,
)

from mergemart.llm.batches import as_strings, map_texts

ROLES = ("system", "user", "assistant", "tool", "unknown")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Hidden states: preamble, followed by a turn-start state and a continuation state for each role.
_NUM_STATES = 1 + 2 * len(ROLES)
_IS_TURN_START_STATE = np.arange(_NUM_STATES) % 2 == 1
_START_FEATURE = "after start"
_RARE_NAME_FEATURE = "rare name"
_PSEUDOCOUNT = 0.05
# Weights for interpolating each emission probability with the feature's marginal probability. Line formatting
# varies widely between sources, so these features may settle a close decision but should not override a marker.
_SMOOTHING_WEIGHTS = {"length": 0.3, "asks": 0.3, "spoke": 0.02, "set": 0.02}
_MIN_SMOOTHING_WEIGHT = 0.001

_NAME_PATTERN = r"(?P<name>[^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24})?)"
_TIME_PATTERN = r"[\[(]?\d{1,2}:\d\d(?::\d\d)?(?: ?[AaPp][Mm])?[\])]?"
# Supported speaker marker styles.
_MARKER_PATTERNS = {
    "token": re.compile(rf"<\|(?:im_start\|>)?{_NAME_PATTERN}(?:\|> ?|$)"),
    "timed": re.compile(rf"{_TIME_PATTERN} (?:- )?<?{_NAME_PATTERN}[:>](?: |$)"),
    "heading": re.compile(rf"#{{1,6}} ?{_NAME_PATTERN}(?:: |:?$)"),
    "bold": re.compile(rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)(?: |$)"),
    "bracket": re.compile(rf"[\[<]{_NAME_PATTERN}[\]>]:?(?: |$)"),
    "colon": re.compile(rf"{_NAME_PATTERN} ?[:：](?: |$)"),
}
_FEATURE_COUNTS_SCHEMA = pa.schema(
    {"feature": pa.string(), "state": pa.int32(), "n": pa.int64()}
)
_TURN_TYPE = pa.struct(
    [("role", pa.string()), ("speaker", pa.string()), ("text", pa.string())]
)


class _Line(NamedTuple):
    whole: str
    speaker: str | None
    said: str
    features: list[str]


@dataclass(frozen=True)
class TranscriptModel:
    """A hidden Markov model, stored as start, transition and emission log probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: Mapping[str, np.ndarray]

    @classmethod
    def from_counts(cls, counts: Mapping[str, np.ndarray]) -> "TranscriptModel":
        """Estimate the model from per-state feature counts, which include the previous state as a feature.

        Roles that were never observed get zero probability.
        """
        transition_features = [
            *(f"after {state}" for state in range(_NUM_STATES)),
            _START_FEATURE,
        ]
        transition_counts = np.stack(
            [counts.get(name, np.zeros(_NUM_STATES)) for name in transition_features]
        )
        state_counts = transition_counts.sum(axis=0)
        # A turn can start after any state, but only continue within the same role. Preamble can only come first.
        allowed = np.tile(
            _IS_TURN_START_STATE & (state_counts > 0), (len(transition_features), 1)
        )
        allowed[np.arange(_NUM_STATES), (np.arange(_NUM_STATES) + 1) // 2 * 2] = (
            allowed[-1, 0]
        ) = True
        smoothed_counts = (transition_counts + _PSEUDOCOUNT) * allowed
        with np.errstate(divide="ignore"):
            transitions = np.log(
                smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
            )
        name_counts, known_name_counts = (
            sum(
                (
                    observed
                    for feature, observed in counts.items()
                    if feature.startswith(prefix)
                ),
                np.zeros(_NUM_STATES),
            )
            for prefix in ("spoke ", "name ")
        )
        counts, emissions = {
            **counts,
            _RARE_NAME_FEATURE: name_counts
            - known_name_counts
            + _PSEUDOCOUNT * (name_counts > 0),
        }, {}
        for feature in counts.keys() - transition_features:
            observed, weight = counts[feature], _SMOOTHING_WEIGHTS.get(
                feature.split()[0], _MIN_SMOOTHING_WEIGHT
            )
            if observed.any():
                # Inflate the state counts so that a rare state does not overfit its few observed features.
                emissions[feature] = np.log(
                    (1 - weight) * observed / (state_counts + 10)
                    + weight * observed.sum() / state_counts.sum()
                )
        return cls(transitions[-1], transitions[:-1], emissions)

    def parse(self, transcript: Column | str) -> Column:
        """Parse each transcript into an array of ``(role, speaker, text)`` turns; see ``format_chats``."""

        def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(
                    [self._turns(text) for text in as_strings(batch)],
                    pa.list_(_TURN_TYPE),
                )
                for batch in batches
            )

        return map_texts(
            transcript,
            parse_batches,
            "array<struct<role string, speaker string, text string>>",
        )

    def _emission(self, feature: str) -> np.ndarray | float:
        is_rare_name = feature.startswith("name ") and feature not in self.emissions
        return self.emissions.get(_RARE_NAME_FEATURE if is_rare_name else feature, 0.0)

    def _turns(self, transcript: str) -> list[tuple[str, str | None, str]]:
        if not transcript.strip():
            return []
        lines = _parse_lines(transcript)
        scores = np.zeros((len(lines), _NUM_STATES))
        for line_scores, line in zip(scores, lines):
            line_scores += sum(self._emission(feature) for feature in line.features)
        scores[
            np.ix_([line.speaker is None for line in lines], _IS_TURN_START_STATE)
        ] = -np.inf
        states = viterbi(self.start, self.transitions, scores)
        turn_starts = np.flatnonzero(_IS_TURN_START_STATE[states])
        if not len(turn_starts):
            return [("unknown", None, transcript.strip())]
        turns = []
        for start, end in pairwise([*turn_starts, len(lines)]):
            text = "\n".join(
                [lines[start].said, *(line.whole for line in lines[start + 1 : end])]
            )
            turns.append(
                (
                    ROLES[states[start] // 2],
                    lines[start].speaker,
                    text.strip().removesuffix(TURN_END).strip(),
                )
            )
        return turns


def fit_transcript_model(
    labelled_df: DataFrame,
    transcript_col: str = "transcript",
    turn_starts_col: str = "openings",
    max_features: int = 5000,
    min_name_count: int = 5,
) -> TranscriptModel:
    """Fit the model by counting transitions and features across all labelled transcripts.

    ``turn_starts_col`` lists the ``(line, role)`` at which each turn starts, with zero-based line numbers. A role
    that is null or not in ``ROLES`` is treated as ``unknown``, and rows with a null in either column are ignored.
    The model keeps the ``max_features`` most frequent features. Speaker names beyond that limit, or with fewer than
    ``min_name_count`` occurrences, share a single rare-name feature.
    """
    valid_df = labelled_df.select(
        col(transcript_col).alias("transcript"), col(turn_starts_col).alias("openings")
    ).dropna()
    partial_counts = valid_df.mapInArrow(
        _count_features, "feature string, state int, n long"
    )
    state_sums = [
        F.sum(when(col("state") == state, col("n")).otherwise(0))
        for state in range(_NUM_STATES)
    ]
    counts = partial_counts.groupBy("feature").agg(
        array(state_sums).alias("counts"), F.sum("n").alias("total")
    )
    is_name = col("feature").startswith("name ")
    candidates = counts.filter(~is_name | (col("total") >= min_name_count))
    top_features = (
        candidates.orderBy(is_name, desc("total"), "feature")
        .limit(max_features)
        .collect()
    )
    return TranscriptModel.from_counts(
        {row.feature: np.array(row.counts, float) for row in top_features}
    )


def format_chats(
    chats: DataFrame, model: TranscriptModel, transcript_col: str = "transcript"
) -> DataFrame:
    """Add the parsed ``turns`` of each transcript and their ``rendered`` ChatML text.

    Preamble, speaker markers and whitespace around each turn are stripped. A null or blank transcript has no turns
    and renders as an empty string; one with no detected turn becomes a single ``unknown`` turn. All rows are
    preserved, and existing columns with these two names are overwritten. Does not shuffle.
    """
    return chats.withColumn("turns", model.parse(transcript_col)).withColumn(
        "rendered", render_turns("turns")
    )


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML. Control tokens inside the text are escaped to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(
            coalesce(turn["text"], lit("")), r"<\|(?=im_(start|end)\|>)", "< |"
        )
        role = coalesce(turn["role"], lit("unknown"))
        return concat(lit(TURN_START), role, lit("\n"), text, lit(f"{TURN_END}\n"))

    return array_join(transform(turns, render_turn), "")


def viterbi(
    start: np.ndarray, transitions: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the most likely state sequence for ``scores``. Inputs are log probabilities; lower states win ties."""
    backpointers = np.zeros(scores.shape, np.intp)
    best_scores = start + scores[0]
    for step in range(1, len(scores)):
        path_scores = best_scores[:, None] + transitions
        backpointers[step] = path_scores.argmax(axis=0)
        best_scores = path_scores.max(axis=0) + scores[step]
    states = np.full(len(scores), best_scores.argmax())
    for step in range(len(scores) - 1, 0, -1):
        states[step - 1] = backpointers[step, states[step]]
    return states


def _parse_marker(line: str) -> tuple[str | None, str | None, str]:
    """Return the line's marker style, speaker name and remaining text."""
    for style, pattern in _MARKER_PATTERNS.items():
        if match := pattern.match(line):
            return style, match["name"], line[match.end() :]
    return None, None, line


def _parse_lines(transcript: str) -> list[_Line]:
    """Extract each line and its features. Marker features describe usage in context, to generalize to new layouts."""
    raw_lines = re.split(r"\r?\n", transcript)
    markers = [_parse_marker(text) for text in raw_lines]
    fenced = [
        False,
        *accumulate(
            (content.lstrip().startswith("```") for _, _, content in markers), xor
        ),
    ]
    after_blank = [None, *(not text.strip() for text in raw_lines)]
    occurrences_by_style = defaultdict(list)
    for (style, _, _), in_code, is_after_blank in zip(markers, fenced, after_blank):
        if style and not in_code:
            occurrences_by_style[style].append(is_after_blank)
    max_count = max(map(len, occurrences_by_style.values()), default=0)
    style_features = {
        style: f"first={rank == 0} commonest={len(occurrences) == max_count} plain={style == 'colon'}"
        for rank, (style, occurrences) in enumerate(occurrences_by_style.items())
    }
    spaced_styles = {
        style
        for style, occurrences in occurrences_by_style.items()
        if any(occurrences[1:])
    }

    lines, speakers = [], defaultdict(list)
    for text, (style, speaker, content), in_code, is_after_blank in zip(
        raw_lines, markers, fenced, after_blank
    ):
        features = [
            f"length {min(len(content).bit_length() // 2, 5)}",
            f"asks {content.rstrip().endswith('?')}",
        ]
        if style and not in_code:
            name = speaker.lower()
            recent_speakers = speakers[style][:-4:-1]
            features += [
                f"marker {style_features[style]}",
                f"set apart {is_after_blank} {style in spaced_styles}",
                f"name {name}",
            ]
            features.append(
                f"spoke {recent_speakers.index(name) if name in recent_speakers else 'earlier or never'}"
            )
            speakers[style].append(name)
        else:
            features.append("marker in code" if style else "unmarked")
        lines.append(_Line(text, speaker, content, features))
    return lines


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(feature, state)`` counts for each batch, treating the previous state as a feature."""
    for batch in batches:
        counts = Counter()
        for transcript, turn_starts in zip(
            as_strings(batch["transcript"]), batch["openings"].to_pylist()
        ):
            roles = {
                turn_start["line"]: turn_start["role"]
                for turn_start in turn_starts
                if turn_start
            }
            state, transition_feature = 0, _START_FEATURE
            for line_number, line in enumerate(_parse_lines(transcript)):
                if line_number in roles:
                    state = 1 + 2 * ROLES.index(
                        roles[line_number] if roles[line_number] in ROLES else "unknown"
                    )
                else:
                    state += state % 2
                counts.update(
                    (feature, state) for feature in (transition_feature, *line.features)
                )
                transition_feature = f"after {state}"
        rows = [
            {"feature": feature, "state": state, "n": n}
            for (feature, state), n in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _FEATURE_COUNTS_SCHEMA)
