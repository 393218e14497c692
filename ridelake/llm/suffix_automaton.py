"""Greedy parsing of texts into the longest phrases found in a sample, using the sample's suffix automaton."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ridelake.llm.text import lengths_to_segment_ids

# Parsing is vectorized across windows of this many bytes. A phrase never crosses a window boundary.
WINDOW_BYTES = 512

# The first two states. The first has no transitions, so their IDs equal their table offsets.
_BETWEEN_PHRASES, _ROOT = 0, 1
# This byte never occurs in valid UTF-8.
_SENTINEL_BYTE = 0xFF


def build_transition_table(sample: bytes) -> np.ndarray:
    """Build the automaton of a UTF-8 ``sample`` without NUL bytes, as a table with a few entries per sample byte.

    Sparse transition rows are packed by row displacement (Tarjan and Yao, 1979), and a state is identified by its row
    offset. The entry at ``state + byte`` stores the next state in its high bits and the input byte in its low 8 bits.
    """
    transitions, occupied, offsets, offset = _build_transitions(sample), set(), [], 0
    for row in transitions:
        while any(offset + byte in occupied for byte in row):
            offset += 1
        occupied.update(offset + byte for byte in row)
        offsets.append(offset)
        offset += 1

    table = np.full(offset + 256, _SENTINEL_BYTE, np.int64)
    for offset, row in zip(offsets, transitions):
        for byte, target in row.items():
            table[offset + byte] = offsets[target] << 8 | byte
    return table


def count_phrases(texts: Sequence[bytes], tables: Sequence[np.ndarray]) -> np.ndarray:
    """Count the phrases per text (row) and sample (column). A byte missing from the sample counts as one phrase."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0")
        for text, count in zip(texts, window_counts)
    )
    bytes_by_position = (
        np.frombuffer(padded, np.uint8)
        .reshape(-1, WINDOW_BYTES)
        .T.astype(np.int64, order="C")
    )

    extension_counts = np.zeros((len(texts), len(tables)), np.int64)
    for table_index, table in enumerate(tables):
        root_entries = table[_ROOT : _ROOT + 256]
        restart_states = np.where(
            root_entries & 0xFF == np.arange(256), root_entries >> 8, _BETWEEN_PHRASES
        )
        states, match_counts = np.zeros((2, sum(window_counts)), np.int64)
        for input_bytes in bytes_by_position:
            entries = table.take(states + input_bytes)
            has_transition = entries & 0xFF == input_bytes
            match_counts += has_transition
            states = np.where(
                has_transition, entries >> 8, restart_states.take(input_bytes)
            )
        extension_counts[:, table_index] = np.bincount(
            lengths_to_segment_ids(window_counts), match_counts, len(texts)
        )
    return np.array([len(text) for text in texts], np.int64)[:, None] - extension_counts


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build the automaton online (Blumer et al., 1985). Paths from the root are exactly the sample's substrings."""
    transitions: list[dict[int, int]] = [{}, {}]
    suffix_links = [_BETWEEN_PHRASES, _BETWEEN_PHRASES]
    depths = [0, 0]
    last = _ROOT

    def add_state(row: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(row)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state({}, _ROOT, depths[last] + 1)
        while state != _BETWEEN_PHRASES and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state == _BETWEEN_PHRASES:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
