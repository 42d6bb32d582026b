"""Word-level suffix automaton over multiple passages that tracks the first document containing each substring."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.arrays import lookup_sorted, lengths_to_row_indices
from claimsieve.llm.texts import Words


@dataclass(frozen=True)
class SuffixAutomaton:
    """Array-backed suffix automaton with initial state 0.

    ``moves`` holds the sorted transition keys (``state << 32 | word``) and ``targets`` their destination states.
    """

    vocabulary: pa.Array
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def build(cls, passages: Words, doc_ids: np.ndarray) -> SuffixAutomaton:
        """Build the automaton from passages sorted by ascending ``doc_ids``."""
        encoded = passages.to_arrow().dictionary_encode()
        sequence = np.insert(
            encoded.indices.to_numpy(), passages.offsets[1:], len(encoded.dictionary)
        )
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_ids = [0]
        last = 0

        def add_state(
            state_transitions: dict, link: int, length: int, first_id: int
        ) -> int:
            transitions.append(state_transitions)
            links.append(link)
            lengths.append(length)
            first_ids.append(first_id)
            return len(transitions) - 1

        for word, doc_id in zip(
            sequence.tolist(), np.repeat(doc_ids, passages.counts + 1).tolist()
        ):
            state = last
            last = add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word], state = last, links[state]
            if state < 0:
                continue
            target = links[last] = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    transitions[target].copy(),
                    links[target],
                    lengths[state] + 1,
                    first_ids[target],
                )
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word], state = clone, links[state]

        keys = lengths_to_row_indices(
            np.fromiter(map(len, transitions), np.int64)
        ) << 32 | np.fromiter(chain(*transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(keys)
        state_arrays = (
            np.array(links, np.int32).clip(0),
            np.array(lengths, np.int32),
            np.array(first_ids, np.int64),
        )
        return cls(encoded.dictionary, keys[order], targets[order], *state_arrays)

    def matching_statistics(self, passages: Words, doc_ids: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest match ending at each word, among indexed passages with a smaller id.

        Matching is vectorized across passages: at each step, a passage consumes a word or follows a suffix link.
        """
        unknown_id = len(self.vocabulary) + 1
        word_ids = (
            pc.index_in(passages.to_arrow(), value_set=self.vocabulary)
            .fill_null(unknown_id)
            .to_numpy()
        )
        match_lengths = np.zeros(len(word_ids), np.int64)
        zeros = np.zeros(len(doc_ids), np.int64)
        streams = np.stack(
            [passages.offsets[:-1], passages.offsets[1:], doc_ids, zeros, zeros]
        )
        while (streams := streams[:, streams[0] < streams[1]]).size:
            cursors, _, query_doc_ids, states, current_lengths = streams
            targets = lookup_sorted(
                self.moves, self.targets, states << 32 | word_ids[cursors], 0
            )
            can_extend = (targets > 0) & (self.first_ids[targets] < query_doc_ids)
            fallback = self.links[states]
            match_lengths[cursors] = current_lengths[:] = np.where(
                can_extend, current_lengths + 1, self.lengths[fallback]
            )
            cursors += can_extend | (states == 0)
            states[:] = np.where(can_extend, targets, fallback)
        return match_lengths
