"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is a valid BPE encoding if and only if each adjacent pair is unchanged when re-encoded in
isolation (Berglund, Martens and van der Merwe, CIAA 2024). The transducer can therefore scan a piece left to right,
tracking hypotheses about token boundaries. Each deterministic state is the set of active hypotheses, and their
common token prefix is emitted. The required lookahead depends on the vocabulary, not on the length of the piece.
"""

from collections.abc import Mapping
from math import inf

Tokens = tuple[int, ...]
Hypothesis = tuple[Tokens, bytes]
"""Completed tokens that have not been emitted yet, and the byte prefix of the next token."""

# A state stores the (tokens, prefix) pairs of its hypotheses in one flat tuple.
_INITIAL_HYPOTHESIS = ((), b"")


class MergeTransducer:
    """BPE encoder. `ranks` maps token bytes to ids and must include every single byte; lower ranks merge first.

    At `max_arcs`, cached states and arcs are cleared and rebuilt on demand. This costs time but does not affect output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 300_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece. A piece in the vocabulary maps directly to its token, even if no merges produce it."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens, state = [], 0
        for byte in piece:
            state, emitted = self._arcs.get(state << 8 | byte) or self._new_arc(
                state, byte
            )
            tokens += emitted
        tokens += self._states[state][-2]
        return tokens

    @property
    def lookahead(self) -> int:
        """Maximum number of bytes read but not yet emitted, across all cached states."""
        return max(map(len, self._numbers))

    def _forget(self) -> None:
        self._states, self._pending, self._numbers = (
            [_INITIAL_HYPOTHESIS],
            [b""],
            {b"": 0},
        )
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._parts: dict[Tokens | bytes, Tokens | bytes] = {}

    def _shared(self, part: Tokens | bytes) -> Tokens | bytes:
        """Intern `part` so that states share a single copy."""
        return self._parts.setdefault(part, part)

    def _new_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Build one arc by subset construction. A state's last hypothesis always ends on a token boundary."""
        symbol = bytes((byte,))
        parts = iter(self._states[state])
        hypotheses = [
            (tokens, extended)
            for tokens, prefix in zip(parts, parts)
            if (extended := prefix + symbol) in self._prefixes
        ]
        hypotheses.append((self._ending_here(hypotheses), b""))
        first = min(hypotheses)[0]
        last = max(hypotheses)[0]
        common_len, pending = 0, self._pending[state] + symbol
        while common_len < len(first) and first[common_len] == last[common_len]:
            pending = pending[len(self._spellings[first[common_len]]) :]
            common_len += 1
        if cache_full := len(self._arcs) >= self._max_arcs:
            self._forget()
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states)
            self._pending.append(pending)
            self._states.append(
                tuple(
                    [
                        self._shared(part)
                        for tokens, prefix in hypotheses
                        for part in (tokens[common_len:], prefix)
                    ]
                )
            )
        arc = self._numbers[pending], self._shared(first[:common_len])
        if not cache_full:
            self._arcs[state << 8 | byte] = arc
        return arc

    def _ending_here(self, hypotheses: list[Hypothesis]) -> Tokens:
        """Return the tokens to emit if the piece ended at this byte. Exactly one hypothesis can be completed."""
        for tokens, prefix in hypotheses:
            token = self._ranks.get(prefix)
            if token is not None and self._history(token)[-1][1] == prefix:
                if not tokens or self._stay_apart(tokens[-1], token):
                    return *tokens, token
        raise ValueError("the vocabulary lacks a single byte")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in rank order and return True if no cross-boundary merge takes priority."""
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_history), next(
            right_history
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_history)
            elif left_rank < inf:
                left_rank, _, tail = next(left_history)
            else:
                return True

    def _history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return a token's cached merge history as (next merge rank, first part, last part) for each step."""
        if token not in self._histories:
            parts = [bytes((byte,)) for byte in self._spellings[token]]
            history = []
            while not history or history[-1][0] < inf:
                pair_ranks = [
                    self._ranks.get(left + right, inf)
                    for left, right in zip(parts, parts[1:])
                ] + [inf]
                merge_index = pair_ranks.index(min(pair_ranks))
                history.append((pair_ranks[merge_index], parts[0], parts[-1]))
                parts[merge_index : merge_index + 2] = [
                    b"".join(parts[merge_index : merge_index + 2])
                ]
            self._histories[token] = history
        return self._histories[token]
