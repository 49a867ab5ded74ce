"""Suffix automaton construction and vectorized greedy parsing of text batches."""

from typing import NamedTuple

import numpy as np

from tenantry.llm.batches import counts_to_offsets, run_sums

# Texts are parsed in parallel chunks of this many bytes. Each chunk starts a new phrase.
CHUNK_BYTES = 512
_PADDING = 0


class SuffixAutomaton(NamedTuple):
    """Edge list of the minimal automaton that accepts exactly the substrings of a text, starting at state 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def build_suffix_automaton(text: bytes) -> SuffixAutomaton:
    """Build a suffix automaton incrementally (Blumer et al., 1985), with under two states and three edges per byte."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last_state = 0
    for symbol in text:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if depths[next_state] == depths[state] + 1:
            suffix_links[last_state] = next_state
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[next_state]))
        suffix_links.append(suffix_links[next_state])
        depths.append(depths[state] + 1)
        suffix_links[next_state] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state].get(symbol) == next_state:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    edges = [
        (state, symbol, target)
        for state, outgoing in enumerate(transitions)
        for symbol, target in outgoing.items()
    ]
    return SuffixAutomaton(*np.array(edges, np.int32).reshape(-1, 3).T)


class ChunkedTexts:
    """Texts chunked and transposed so that one array operation reads a byte from every chunk.

    Texts must not contain zero bytes, which are used as padding.
    """

    def __init__(self, texts: list[bytes]):
        chunk_counts = [-(-len(text) // CHUNK_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(n * CHUNK_BYTES, bytes([_PADDING]))
            for text, n in zip(texts, chunk_counts, strict=True)
        )
        self.bounds = counts_to_offsets(chunk_counts)
        self.steps = (
            np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES).T.tobytes()
        )

    def count_phrases(self, automaton: SuffixAutomaton) -> np.ndarray:
        """Count the phrases in each text's longest-match parse against the automaton. An unknown byte counts as one."""
        byte_to_column, table, dead_entry = _build_transition_table(automaton)
        entries = np.full(self.bounds[-1], dead_entry, np.int32)
        phrase_counts = np.zeros(self.bounds[-1], np.int32)
        for symbols in np.frombuffer(
            self.steps.translate(byte_to_column), np.uint8
        ).reshape(CHUNK_BYTES, -1):
            entries = table.take((entries >> 1) + symbols)
            phrase_counts += entries & 1
        return run_sums(phrase_counts, self.bounds)


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[bytes, np.ndarray, int]:
    """Return the byte-to-column mapping, the dense transition table and the entry for the dead state.

    Each entry is twice the offset of the next state's row, plus one if the byte starts a new phrase.
    """
    alphabet = np.unique(automaton.symbols)
    n_columns = len(alphabet) + 2
    dead_state = int(automaton.targets.max(initial=0)) + 1
    byte_to_column = np.full(256, n_columns - 1, np.uint8)
    byte_to_column[[_PADDING, *alphabet]] = np.arange(n_columns - 1)
    restart_states = np.full(n_columns, dead_state)
    is_root_edge = automaton.sources == 0
    restart_states[byte_to_column[automaton.symbols[is_root_edge]]] = automaton.targets[
        is_root_edge
    ]
    table = np.tile(
        (2 * n_columns * restart_states + (np.arange(n_columns) > 0)).astype(np.int32),
        (dead_state + 1, 1),
    )
    table[automaton.sources, byte_to_column[automaton.symbols]] = (
        2 * n_columns * automaton.targets
    )
    return byte_to_column.tobytes(), table.ravel(), 2 * n_columns * dead_state
