"""A suffix automaton over passages from multiple documents, stored in flat arrays."""

from itertools import chain
from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """Accepts every substring of its passages. For ``n`` symbols it has under ``2n`` states and ``3n`` edges."""

    alphabet: np.ndarray  # sorted; a symbol's code is its index in this array
    edge_keys: np.ndarray  # sorted: state * (len(alphabet) + 2) + code
    edge_targets: np.ndarray
    links: np.ndarray  # each state's suffix link; the root links to itself
    lengths: np.ndarray  # the length of each state's longest string
    first_owners: (
        np.ndarray
    )  # the smallest ID of a document containing each state's strings

    @classmethod
    def build(
        cls, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> "SuffixAutomaton":
        """Build an automaton from one or more passages, which must be sorted by document ID."""
        alphabet, codes = np.unique(symbols, return_inverse=True)
        delimited_codes = np.insert(codes, offsets[1:], len(alphabet))
        edges, links, lengths, first_ends = _build_automaton(delimited_codes.tolist())
        sources = np.repeat(np.arange(len(edges)), list(map(len, edges)))
        keys = sources * (len(alphabet) + 2) + np.fromiter(
            chain.from_iterable(edges), np.int64
        )
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
        order = np.argsort(keys)
        first_doc_ids = np.repeat(doc_ids, np.diff(offsets) + 1)[first_ends]
        return cls(
            alphabet,
            keys[order],
            targets[order],
            np.maximum(links, 0),
            np.array(lengths),
            first_doc_ids,
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each position of each passage.

        Only matches in documents with a smaller ID count. The traversal is vectorized across passages.
        """
        codes = np.searchsorted(self.alphabet[:-1], symbols)
        codes[self.alphabet[codes] != symbols] = len(self.alphabet) + 1
        match_lengths = np.zeros(len(symbols), np.int64)
        positions, ends = offsets[:-1], offsets[1:]
        states = n_matched = np.zeros(len(positions), np.int64)
        while (active := positions < ends).any():
            positions, ends, doc_ids, states, n_matched = (
                array[active] for array in (positions, ends, doc_ids, states, n_matched)
            )
            keys = states * (len(self.alphabet) + 2) + codes[positions]
            edge_indices = np.searchsorted(self.edge_keys[:-1], keys)
            targets = self.edge_targets[edge_indices]
            can_extend = (self.edge_keys[edge_indices] == keys) & (
                self.first_owners[targets] < doc_ids
            )
            consumed = can_extend | (states == 0)
            states = np.where(can_extend, targets, self.links[states])
            n_matched = np.where(can_extend, n_matched + 1, self.lengths[states])
            match_lengths[positions] = n_matched
            positions = positions + consumed
        return match_lengths


def _build_automaton(
    codes: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Run the standard online construction, also recording each state's first end position."""
    edges: list[dict[int, int]] = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [0]
    last = 0
    for position, code in enumerate(codes):
        state, last = last, len(edges)
        edges.append({})
        links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while state >= 0 and (target := edges[state].setdefault(code, last)) == last:
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[target])
        links[target] = links[last] = clone
        while state >= 0 and edges[state][code] == target:
            edges[state][code] = clone
            state = links[state]
    return edges, links, lengths, first_ends
