"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model (HMM).

A line's hidden state is the speaker's role and whether the line starts or continues a turn. The
observations are its speaker marker combined with its layout position, its length and its last
character. Viterbi decoding combines these with the transition probabilities, so roles are also
recovered when speakers have personal names, markers are missing, or a marker is only quoted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import flat_map, sanitize_utf8, with_batch_columns
from pricewright.llm.expressions import column
from pricewright.runtime.stage import Fittable, Fitted

# Canonical roles and their common aliases in transcripts.
ROLE_ALIASES = {
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer", "a"),
    "system": ("system", "instruction", "instructions"),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# One alternative per style: "Name:", "### Name:", "**Name:**", "[Name]" and "<Name>" or "<|Name|>".
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,19})?)"
_MARKER_PATTERN = re.compile(
    rf"(?:{_SPEAKER_NAME_PATTERN}:|#{{1,4}} {_SPEAKER_NAME_PATTERN}:|\*\*{_SPEAKER_NAME_PATTERN}:\*\*|\[{_SPEAKER_NAME_PATTERN}]:?|<\|?{_SPEAKER_NAME_PATTERN}\|?>)(?: |$)"
)
_ROLE_BY_ALIAS = {name: role for role, names in ROLE_ALIASES.items() for name in names}
_UNKNOWN_SPEAKERS = (
    "first stranger",
    "second stranger",
    "third stranger",
    "later stranger",
)
_SPEAKERS = (
    *ROLES,
    *_UNKNOWN_SPEAKERS,
    "other style",
    "in code",
    "none",
    "none in transcript",
)
_LAYOUTS = ("first line", "after blank line", "after text")
_CUES = {cue: index for index, cue in enumerate(product(_SPEAKERS, _LAYOUTS))}
_END_PUNCTUATION = ".?!:"
_N_LENGTH_BUCKETS = 12

# State 2r starts a turn of role r, and state 2r + 1 continues it. Table 0 holds transition counts, with a last
# row for the initial state; the others hold emission counts by state, one table per line feature.
_N_STATES = 2 * len(ROLES)
_TABLE_WIDTHS = (_N_STATES, len(_CUES), _N_LENGTH_BUCKETS, len(_END_PUNCTUATION) + 1)

# Pseudo-count for a turn that continues even though an unknown speaker name or the layout suggests a new one.
_MISLEADING_CUE_WEIGHT = 1e-3
# Smoothing weight of the prior, fixed regardless of training set size so that unseen line types stay plausible.
_PRIOR_SHARE = 0.05

_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = """turns array<struct<role: string, content: string>>, chat string,
    assistant_spans array<struct<start: long, end: long>>"""


@dataclass
class TranscriptParser(Fittable):
    """Fits the HMM on labelled transcripts, where ``turn_lines`` lists each turn's ``role`` and ``n_lines``.

    Unlabelled transcripts and turns with a null or unknown role are skipped. Counts start from a prior
    that assumes speaker markers are correct, so fitting on an empty DataFrame gives a usable model.
    """

    text: str = "transcript"
    turn_lines: str = "turn_lines"

    def _fit(self, transcripts: DataFrame) -> TranscriptModel:
        labelled = transcripts.select(sanitize_utf8(self.text), column(self.turn_lines))
        counts = flat_map(
            labelled, _count_events, "table long, state long, value long, n long"
        )
        tables = _prior_counts()
        for table, state, value, count in (
            counts.groupBy("table", "state", "value").agg(F.sum("n")).collect()
        ):
            tables[table][state, value] += count
        distributions = zip(
            map(_normalize_rows, tables), map(_normalize_rows, _prior_counts())
        )
        return TranscriptModel(
            self.text,
            [
                fitted + _PRIOR_SHARE * (prior - fitted)
                for fitted, prior in distributions
            ],
        )


@dataclass
class TranscriptModel(Fitted):
    """Adds the parsed ``turns``, their ChatML rendering ``chat``, and the ``assistant_spans`` to train on.

    Each transcript is decoded independently as one sequence. Only the speaker marker and surrounding
    whitespace are stripped from a turn's content. Null and blank transcripts produce no turns and an
    empty ``chat``. Ties between roles are broken by their order in ``ROLES``.
    """

    text: str
    probabilities: Sequence[np.ndarray]

    def _transform(self, transcripts: DataFrame) -> DataFrame:
        with np.errstate(divide="ignore"):
            log_probs = [np.log(table) for table in self.probabilities]

        def parse_batch(texts: pa.Array) -> tuple:
            turns = [
                _parse_transcript(text or "", log_probs) for text in texts.to_pylist()
            ]
            rendered = [render_chat(conversation) for conversation in turns]
            chats = [chat for chat, _ in rendered]
            spans = [spans for _, spans in rendered]
            return (
                pa.array(turns, _TURNS_TYPE),
                pa.array(chats, pa.string()),
                pa.array(spans, _SPANS_TYPE),
            )

        return with_batch_columns(
            transcripts, sanitize_utf8(self.text), parse_batch, _RESULT_SCHEMA
        )


def render_chat(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the ChatML text and the code-point span of each assistant turn's content and end token.

    Turn delimiters inside the content are escaped with spaces so that it cannot inject another turn.
    """
    parts, spans, offset = [], [], 0
    for role, content in turns:
        for delimiter in (TURN_START, TURN_END):
            content = content.replace(delimiter, f"<| {delimiter[2:-2]} |>")
        header = f"{TURN_START}{role}\n"
        body = content + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def viterbi_decode(transitions: np.ndarray, emissions: np.ndarray) -> list[int]:
    """Return the Viterbi path for log-space ``transitions`` (initial row last) and ``emissions`` (lines x states)."""
    scores = transitions[-1] + emissions[0]
    backpointers = np.empty(emissions.shape, np.int8)
    for line_no in range(1, len(emissions)):
        candidates = scores[:, None] + transitions[:-1]
        backpointers[line_no], scores = (
            candidates.argmax(axis=0),
            candidates.max(axis=0) + emissions[line_no],
        )
    path = [int(scores.argmax())]
    for line_no in range(len(emissions) - 1, 0, -1):
        path.append(int(backpointers[line_no, path[-1]]))
    return path[::-1]


class _Line(NamedTuple):
    number: int
    marker_length: int
    observations: tuple[int, int, int]


def _detect_speaker_markers(lines: Sequence[str]) -> Iterator[tuple[str, int]]:
    """Yield the speaker label and marker length for each line. The first marker sets the expected style."""
    style, unknown_speakers, in_code = None, {}, False
    for line in lines:
        match = _MARKER_PATTERN.match(line.rstrip())
        if in_code or not match:
            yield "in code" if in_code else "none", 0
        elif match.lastindex != (style := style or match.lastindex):
            yield "other style", match.end()
        elif (name := match[match.lastindex].lower()) in _ROLE_BY_ALIAS:
            yield _ROLE_BY_ALIAS[name], match.end()
        else:
            yield unknown_speakers.setdefault(
                name,
                _UNKNOWN_SPEAKERS[
                    min(len(unknown_speakers), len(_UNKNOWN_SPEAKERS) - 1)
                ],
            ), match.end()
        in_code ^= line.count("```") % 2 == 1


def _extract_observations(lines: Sequence[str]) -> list[_Line]:
    """Extract the HMM observations for each non-blank line."""
    markers = list(_detect_speaker_markers(lines))
    has_markers = any(marker_length for _, marker_length in markers)
    observed = []
    for line_no, (line, (speaker, marker_length)) in enumerate(
        zip(map(str.rstrip, lines), markers)
    ):
        if line:
            layout = _LAYOUTS[
                bool(observed) + (bool(observed) and observed[-1].number == line_no - 1)
            ]
            cue = _CUES[
                (
                    "none in transcript"
                    if speaker == "none" and not has_markers
                    else speaker
                ),
                layout,
            ]
            length_bucket = min(
                max(len(line) - marker_length, 0).bit_length(), _N_LENGTH_BUCKETS - 1
            )
            observed.append(
                _Line(
                    line_no,
                    marker_length,
                    (cue, length_bucket, _END_PUNCTUATION.find(line[-1]) + 1),
                )
            )
    return observed


def _parse_transcript(
    transcript: str, log_probs: Sequence[np.ndarray]
) -> list[tuple[str, str]]:
    lines = transcript.split("\n")
    if not (observed := _extract_observations(lines)):
        return []
    features = np.array([line.observations for line in observed]).T
    states = viterbi_decode(
        log_probs[0],
        sum(table[:, feature] for table, feature in zip(log_probs[1:], features)).T,
    )
    turn_starts = [
        (line, ROLES[state // 2])
        for line, state in zip(observed, states)
        if state % 2 == 0
    ]
    bounds = pairwise([*(line.number for line, _ in turn_starts), len(lines)])
    return [
        (role, "\n".join(lines[start:stop])[line.marker_length :].strip())
        for (line, role), (start, stop) in zip(turn_starts, bounds)
    ]


def _count_events(transcripts: pa.Array, turn_lines: pa.Array) -> np.ndarray:
    """Count the transitions and emissions in a batch, returning table, state, value and count columns."""
    counts = Counter()
    for transcript, turns in zip(transcripts.to_pylist(), turn_lines.to_pylist()):
        turn_by_line = [
            turn for turn in turns or [] if turn for _ in range(turn["n_lines"] or 0)
        ]
        prev_turn, prev_state = None, _N_STATES
        for line in _extract_observations(
            (transcript or "").split("\n")[: len(turn_by_line)]
        ):
            turn, state = turn_by_line[line.number], None
            if turn["role"] in ROLES:
                state = 2 * ROLES.index(turn["role"]) + (turn is prev_turn)
                counts.update(
                    (table, state, value)
                    for table, value in enumerate(line.observations, start=1)
                )
                if prev_state is not None:
                    counts[0, prev_state, state] += 1
            prev_turn, prev_state = turn, state
    return (
        np.array([(*event, count) for event, count in counts.items()], np.int64)
        .reshape(-1, 4)
        .T
    )


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def _prior_counts() -> list[np.ndarray]:
    """Return prior pseudo-counts, assuming a turn keeps its role, speakers alternate, and role markers start turns."""
    transitions = np.zeros((_N_STATES + 1, _N_STATES))
    transitions[:, ::2] = 0.1
    transitions[-1, 0] = 1
    cues = np.zeros((_N_STATES, len(_CUES)))
    flat_priors = [np.ones((_N_STATES, width)) for width in _TABLE_WIDTHS[2:]]
    for index, role in enumerate(ROLES):
        begin_state = 2 * index
        inside_state = 2 * index + 1
        next_role = "assistant" if role in ("user", "tool") else "user"
        transitions[
            begin_state : inside_state + 1, [inside_state, 2 * ROLES.index(next_role)]
        ] = 1
        for (speaker, layout), cue in _CUES.items():
            if speaker == role or speaker not in ROLES:
                is_paragraph = (
                    speaker == "none in transcript" and layout == "after blank line"
                )
                starts_turn = (
                    speaker in (role, *_UNKNOWN_SPEAKERS)
                    or layout == "first line"
                    or is_paragraph
                )
                cues[[begin_state, inside_state], cue] = (
                    (1, _MISLEADING_CUE_WEIGHT) if starts_turn else (0, 1)
                )
    return [transitions, cues, *flat_priors]
