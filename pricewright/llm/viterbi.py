"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from math import inf
from sys import intern

# Penalty that SentencePiece subtracts from its minimum score for an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

# (last piece, path score) of the best path to a boundary. The piece's length serves as the backpointer.
Boundary = tuple[str, float]


class BoundedCache(dict):
    """A memoization cache that evicts all entries when full. Cache hits are cheaper than with ``lru_cache``."""

    def __init__(self, compute: Callable, capacity: int = 2**20):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        return self.setdefault(key, self._compute(key))


class UnigramSegmenter:
    """Segments text with a unigram model by maximizing the sum of piece scores."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.max_length = max(map(len, scores))
        self._unfinished = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._endings = BoundedCache(self._match_endings)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces incrementally. Each out-of-vocabulary character becomes its own piece.

        A path survives only while the text after it is a proper prefix of some piece, so all survivor
        paths end within the maximum piece length. Pieces before the boundary where their backpointers
        converge are final, and are emitted once the window exceeds that length.
        """
        window, active_suffix = [("", 0.0)], ""
        for character in characters:
            active_suffix, pieces = self._endings[active_suffix + character]
            window.append(self._choose(window, pieces))
            if len(window) > self.max_length:
                yield from _commit_pieces(
                    window, self._meeting_point(window, active_suffix)
                )
        yield from _commit_pieces(window, len(window) - 1)

    def _match_endings(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a proper prefix of a piece, and the suffixes that are pieces.

        The pieces are ordered longest first.
        """
        suffixes = [intern(text[start:]) for start in range(len(text) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self.scores or len(suffix) == 1
        ]
        return next(suffix for suffix in suffixes if suffix in self._unfinished), pieces

    def _choose(self, window: Sequence[Boundary], pieces: Sequence[str]) -> Boundary:
        candidates = (
            (
                piece,
                window[-len(piece)][1] + self.scores.get(piece, self._unknown_score),
            )
            for piece in pieces
        )
        return max(candidates, key=lambda candidate: candidate[1])

    def _meeting_point(self, window: Sequence[Boundary], suffix: str) -> int:
        offset = len(window) - 1 - len(suffix)
        survivors = {
            offset + start
            for start in range(len(suffix) + 1)
            if suffix[start:] in self._unfinished
        }
        while len(survivors) > 1:
            survivors.remove(rightmost := max(survivors))
            survivors.add(rightmost - len(window[rightmost][0]))
        return survivors.pop()


class BpeSegmenter(UnigramSegmenter):
    """Segments text with a byte-pair encoding (BPE) model, whose scores are merge priorities and cannot be summed.

    A sequence of pieces is the BPE segmentation of a text if and only if every adjacent pair is the
    BPE segmentation of its own concatenation. Each transition is therefore either valid or invalid,
    and exactly one path reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = BoundedCache(self._stay_apart)

    def _choose(self, window: Sequence[Boundary], pieces: Sequence[str]) -> Boundary:
        for piece in pieces:
            if len(piece) == 1 or self._may_follow[window[-len(piece)][0], piece]:
                break
        return piece, 0.0

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        while len(symbols) > 1:
            priorities = [
                self.scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols[-1] == pair[1]


def _commit_pieces(window: list[Boundary], boundary: int) -> list[str]:
    """Backtrack from ``boundary`` to return the pieces before it, and trim the window to start there."""
    pieces, position = [], boundary
    while position:
        pieces.append(window[position][0])
        position -= len(pieces[-1])
    del window[:boundary]
    return pieces[::-1]
