"""Byte-pair encoding as a lazily determinised finite-state transducer.

Read from left to right, BPE is nondeterministic: the token covering the next byte may start at any
offset where the remaining bytes read so far form a proper prefix of a token. No merge crosses a
token boundary, so each candidate offset determines all tokens before it. A deterministic state
represents all candidates at once and is keyed by the bytes not yet emitted. A token is emitted as
soon as all candidates agree on it, which needs a lookahead bounded by the vocabulary (Berglund and
van der Merwe, 2023).
"""

from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise

# Each arc takes about 300 bytes, including amortised state overhead.
MAX_ARCS = 500_000

_WINDOW_CACHE_SIZE = 1 << 16
_SINGLE_BYTES = [bytes((byte,)) for byte in range(256)]

type _Arc = tuple[_State, tuple[int, ...]]


class _State(dict[int, _Arc]):
    """A state's outgoing arcs, keyed by byte. ``final`` is emitted if the input ends here."""

    __slots__ = ("determinise", "final", "pending")

    def __init__(
        self,
        pending: bytes,
        final: tuple[int, ...],
        determinise: Callable[[bytes], _Arc],
    ):
        self.pending = pending
        self.final = final
        self.determinise = determinise

    def __missing__(self, byte: int) -> _Arc:
        arc = self[byte] = self.determinise(self.pending + _SINGLE_BYTES[byte])
        return arc


class Transducer:
    """Encodes bytes as token ranks, with one lookup per byte.

    To bound memory, the arc cache is cleared when it reaches ``max_arcs`` and rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._never = max(ranks.values()) + 1
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._prefixes = {token[:size] for token in ranks for size in range(len(token))}
        self._tokens_of = lru_cache(_WINDOW_CACHE_SIZE)(self._merge)
        self._start = _State(b"", (), self._determinise)
        self.states = {b"": self._start}
        self.arcs = 0

    def run(self, piece: bytes, ids: list[int]) -> None:
        """Append the tokens of ``piece`` to ``ids``."""
        state = self._start
        for byte in piece:
            state, emitted = state[byte]
            ids += emitted
        ids += state.final

    def _merge(self, window: bytes) -> tuple[int, ...]:
        """Tokenise a lookahead window, merging the leftmost lowest-ranked pair first."""
        get_rank, sentinel = self._ranks.get, self._never
        parts = [_SINGLE_BYTES[byte] for byte in window]
        pair_ranks = [get_rank(a + b, sentinel) for a, b in pairwise(parts)]
        while pair_ranks and (min_rank := min(pair_ranks)) < sentinel:
            index = pair_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del pair_ranks[index]
            if index > 0:
                pair_ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], sentinel
                )
            if index < len(pair_ranks):
                pair_ranks[index] = get_rank(parts[index] + parts[index + 1], sentinel)
        return tuple(map(get_rank, parts))

    def _determinise(self, window: bytes) -> _Arc:
        if self.arcs >= self._max_arcs:
            self._forget()
        self.arcs += 1
        tokens = common_prefix = self._tokens_of(window)
        for start in range(len(window)):
            if window[start:] in self._prefixes:
                candidate = self._tokens_of(window[:start])
                while candidate[: len(common_prefix)] != common_prefix:
                    common_prefix = common_prefix[:-1]
                if not common_prefix:
                    break
        pending = window[sum(map(self._lengths.get, common_prefix)) :]
        if pending not in self.states:
            self.states[pending] = _State(
                pending, tokens[len(common_prefix) :], self._determinise
            )
        return self.states[pending], common_prefix

    def _forget(self) -> None:
        for state in self.states.values():
            state.clear()
        self.states, self.arcs = {b"": self._start}, 0
