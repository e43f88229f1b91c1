"""Build a text's suffix automaton (Blumer et al., 1985) and cross-parse other texts with it."""

from dataclasses import dataclass

import numpy as np

# Pads the last lane of a text. This byte never occurs in UTF-8.
PADDING = 0xFF

# Two parses of a text that start at different offsets nearly always converge within this many bytes.
_WARMUP_LENGTH = 128


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of an n-byte text, with at most 2n states and 3n arcs.

    ``arcs`` has one (state, byte, next state) row per arc. State 0 is the initial state.
    """

    text_bytes: int
    arcs: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton incrementally, in linear time."""
        arcs: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0

        def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
            arcs.append(outgoing)
            suffix_links.append(suffix_link)
            max_lengths.append(length)
            return len(arcs) - 1

        for byte in text:
            state, last = last, add_state({}, 0, max_lengths[last] + 1)
            while state >= 0 and byte not in arcs[state]:
                arcs[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = arcs[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = add_state(
                    dict(arcs[target]), suffix_links[target], max_lengths[state] + 1
                )
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and arcs[state][byte] == target:
                    arcs[state][byte] = clone
                    state = suffix_links[state]
        rows = [
            (state, *arc)
            for state, outgoing in enumerate(arcs)
            for arc in outgoing.items()
        ]
        return cls(len(text), np.array(rows, np.int32).reshape(-1, 3))

    def _parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-column mapping and a flattened transition table.

        Each entry is twice the next state's row offset, plus 1 if a phrase ends. A byte with no arc
        starts the next phrase. A byte absent from the text leads to an extra state with no arcs, so
        it forms a phrase by itself. No phrase ends in the initial state.
        """
        state, byte, target = self.arcs.T
        alphabet = np.flatnonzero(np.bincount(byte, minlength=256))
        byte_to_column = np.full(256, len(alphabet), np.uint8)
        byte_to_column[alphabet], byte_to_column[PADDING] = (
            np.arange(len(alphabet)),
            len(alphabet) + 1,
        )
        width = len(alphabet) + 2
        dead_state = target.max(initial=0) + 1

        restart_states = np.full(width, dead_state, np.int32)
        restart_states[byte_to_column[byte[state == 0]]] = target[state == 0]
        table = np.tile(restart_states * (2 * width) + 1, (dead_state + 1, 1))
        table[0] -= 1
        table[state, byte_to_column[byte]] = target * (2 * width)
        table[:, byte_to_column[PADDING]] = 0
        return byte_to_column, table.ravel()

    def count_phrases(
        self, lanes: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the longest matches that start in each lane (a column of bytes).

        A lane flagged in ``is_continuation`` resumes from the previous lane's end state. To parse
        all lanes in parallel, that state is first predicted from a short warm-up. Mispredicted
        lanes are parsed again, so the counts are exact.
        """
        byte_to_column, table = self._parser()

        def parse(
            chunk: np.ndarray, states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros_like(states)
            for next_bytes in chunk:
                transitions = table.take(states + byte_to_column.take(next_bytes))
                phrase_counts += transitions & 1
                states = transitions >> 1
            return states, phrase_counts

        predicted_ends, _ = parse(
            lanes[-_WARMUP_LENGTH:], np.zeros(len(is_continuation), np.int32)
        )
        start_states = np.roll(predicted_ends, 1) * is_continuation
        end_states, phrase_counts = parse(lanes, start_states)
        transitions = memoryview(table)
        for lane in np.flatnonzero(is_continuation):
            if (state := int(end_states[lane - 1])) != start_states[lane]:
                count = 0
                for column in byte_to_column[lanes[:, lane]].tolist():
                    transition = transitions[state + column]
                    state = transition >> 1
                    count = count + (transition & 1)
                end_states[lane], phrase_counts[lane] = state, count
        return phrase_counts + ~is_continuation
