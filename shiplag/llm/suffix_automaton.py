"""Suffix automata and greedy longest-match parsing of texts into phrases."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# With fewer active texts than this, a scalar loop is faster because each vectorised step has a fixed overhead.
_MIN_LANES = 16


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a text of `size` bytes.

    It has at most 3 * size transitions. State 0 is the initial state.
    """

    size: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton in linear time, one byte at a time (Blumer et al., 1985)."""
        edges: list[dict[int, int]] = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last_state = 0

        def add_state(
            state_edges: dict[int, int], suffix_link: int, length: int
        ) -> int:
            edges.append(state_edges)
            suffix_links.append(suffix_link)
            max_lengths.append(length)
            return len(edges) - 1

        for symbol in text:
            state = last_state
            last_state = add_state({}, 0, max_lengths[last_state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last_state
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last_state] = edges[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = suffix_links[last_state] = suffix_links[target] = add_state(
                    dict(edges[target]), suffix_links[target], max_lengths[state] + 1
                )
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]

        return cls(
            len(text),
            np.repeat(
                np.arange(len(edges), dtype=np.int32),
                [len(state_edges) for state_edges in edges],
            ),
            np.array(
                [symbol for state_edges in edges for symbol in state_edges], np.uint8
            ),
            np.array(
                [target for state_edges in edges for target in state_edges.values()],
                np.int32,
            ),
        )


class CrossParser:
    """Parses texts into longest matches against several automata at once (Ziv and Merhav, 1993).

    All automata share one dense transition table with a row per state. An entry is twice the offset of
    the next row, plus one if the match ended and this byte starts a new phrase. A byte outside an
    automaton's alphabet forms its own phrase.
    """

    def __init__(self, automata: Sequence[SuffixAutomaton]):
        self._columns = np.zeros((256, len(automata)), np.int32)
        tables, starts, offset = [], [], 0
        for automaton_index, automaton in enumerate(automata):
            alphabet = np.unique(automaton.symbols)
            self._columns[alphabet, automaton_index] = np.arange(1, len(alphabet) + 1)
            tables.append(
                _build_transition_table(
                    automaton, self._columns[:, automaton_index], offset
                ).ravel()
            )
            starts.append(offset)
            offset += len(tables[-1])
        self._table = np.concatenate(tables)
        self._starts = np.array(starts, self._table.dtype)

    def phrase_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text (row) under each automaton (column). `offsets` delimit the texts."""
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order].tolist()
        states = np.tile(self._starts, (len(order), 1))
        counts = np.zeros_like(states)

        # Process texts in lockstep, sorted by descending length so that the active lanes always come first.
        position, active_lanes = 0, len(order)
        while active_lanes >= _MIN_LANES:
            if position == lengths[active_lanes - 1]:
                active_lanes -= 1
                continue
            entries = self._table.take(
                states[:active_lanes]
                + self._columns.take(
                    data.take(starts[:active_lanes] + position), axis=0
                )
            )
            counts[:active_lanes] += entries & 1
            states[:active_lanes] = entries >> 1
            position += 1
        for lane in range(active_lanes):
            remaining_bytes = data[
                starts[lane] + position : starts[lane] + lengths[lane]
            ]
            for automaton_index, state in enumerate(states[lane].tolist()):
                counts[lane, automaton_index] += self._count_from(
                    state, self._columns[remaining_bytes, automaton_index]
                )
        return counts[np.argsort(order)]

    def _count_from(self, state: int, columns: np.ndarray) -> int:
        table, num_phrases = memoryview(self._table), 0
        for column in memoryview(columns):
            entry = table[state + column]
            num_phrases += entry & 1
            state = entry >> 1
        return num_phrases


def _build_transition_table(
    automaton: SuffixAutomaton, symbol_to_column: np.ndarray, offset: int
) -> np.ndarray:
    width = int(symbol_to_column.max()) + 1
    num_states = int(automaton.targets.max()) + 1
    columns = symbol_to_column[automaton.symbols]
    entries = 2 * (offset + automaton.targets.astype(np.int64) * width)

    restart_row = np.full(
        width,
        2 * offset + 1,
        np.int32 if 2 * (offset + num_states * width) < 2**31 else np.int64,
    )
    is_start_edge = automaton.sources == 0
    restart_row[columns[is_start_edge]] = entries[is_start_edge] + 1
    table = np.tile(restart_row, (num_states, 1))
    table[automaton.sources[~is_start_edge], columns[~is_start_edge]] = entries[
        ~is_start_edge
    ]
    return table
