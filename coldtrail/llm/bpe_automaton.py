"""A deterministic automaton for a list of BPE merges (Berglund, Martens and van der Merwe, 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences that BPE produces. Each word
therefore has one accepting path, which encoding finds with table lookups instead of ranking and merging pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from coldtrail.llm.arrays import lengths_to_offsets

Merge = tuple[bytes, bytes]

_BYTES = [bytes([byte]) for byte in range(256)]
# Sentinel for "no token". Token-indexed tables have an extra trailing entry so that -1 is a valid index.
_NONE = -1


@dataclass(frozen=True)
class Automaton:
    """BPE automaton that stores only missing transitions, since all transitions with one label share a target state.

    ``token`` is valid in ``state`` unless bit ``columns[token]`` of ``missing[state]`` is set, and leads to
    ``targets[token]``. Its label is ``lengths[token]`` bytes long, and ``shorter[token]`` is the longest token that is
    a proper prefix of the label. The other tables form a trie of the labels, whose first 256 nodes are single bytes.
    """

    missing: np.ndarray
    columns: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray
    #: For each trie node and block of 64 byte values: a bitmap of the children and the index of the first child.
    child_bits: np.ndarray
    first_child: np.ndarray
    #: For each trie node, the longest token on the path from the root.
    node_tokens: np.ndarray

    @classmethod
    def compile(cls, tokens: dict[bytes, int], merges: Sequence[Merge]) -> "Automaton":
        """Build the automaton by applying each merge, in order, to a single state that accepts all bytes.

        Merging ``left + right`` adds a transition with the merged label alongside every path ``left, right``, then
        redirects the ``left`` transitions to a copy of their target state that has no ``right`` transition.
        """
        columns, blocked_ranges = _columns(merges)
        masks = dict.fromkeys(_BYTES, 0)
        for (left, right), (start, end) in zip(merges, blocked_ranges):
            if (
                left in masks
                and right in masks
                and not masks[left] >> columns[right] & 1
            ):
                masks[left + right] = masks[right]
                masks[left] |= (1 << end) - (1 << start)
        states = {
            mask: state_id
            for state_id, mask in enumerate(dict.fromkeys([0, *masks.values()]))
        }
        width = max(columns.values()) // 8 + 1
        missing = np.empty((len(states), width), np.uint8)
        for mask, state_id in states.items():
            missing[state_id] = np.frombuffer(mask.to_bytes(width, "little"), np.uint8)

        prefixes = {
            label[:length] for label in masks for length in range(1, len(label) + 1)
        }
        nodes = {
            prefix: i
            for i, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        longest_match = {b"": _NONE}
        for prefix in nodes:
            longest_match[prefix] = (
                tokens[prefix] if prefix in masks else longest_match[prefix[:-1]]
            )
        is_child = np.zeros((len(nodes) * 4, 64), bool)
        is_child.reshape(-1)[
            [
                nodes[prefix[:-1]] << 8 | prefix[-1]
                for prefix in nodes
                if len(prefix) > 1
            ]
        ] = True

        def build_token_table(values: list[int]) -> np.ndarray:
            table = np.zeros(max(tokens.values()) + 2, np.int32)
            table[[tokens[label] for label in masks]] = values
            return table

        return cls(
            missing,
            columns=build_token_table([columns[label] for label in masks]),
            targets=build_token_table([states[mask] for mask in masks.values()]),
            lengths=build_token_table([len(label) for label in masks]),
            shorter=build_token_table([longest_match[label[:-1]] for label in masks]),
            child_bits=np.packbits(is_child, bitorder="little").view("<u8"),
            first_child=(len(_BYTES) + lengths_to_offsets(is_child.sum(1))).astype(
                np.int32
            ),
            node_tokens=np.array([longest_match[prefix] for prefix in nodes], np.int32),
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words delimited by ``offsets`` in the bytes ``data``; return token IDs and per-word offsets.

        All words advance in lockstep. Each tries the tokens that match at its position, longest first, and backtracks
        if none is valid in its state. Every prefix of a word also has one accepting path, so no position is reached
        twice and the running time is linear in the word length.
        """
        longest_match = np.append(self._longest_tokens(data, offsets), _NONE)
        # For each position, the token that led to it and the token that leaves it on the accepting path.
        incoming, outgoing = np.full((2, len(data) + 1), _NONE, np.int32)
        positions, ends = offsets[:-1], offsets[1:]
        candidates = longest_match[positions]
        while len(positions):
            columns = self.columns[candidates]
            previous = incoming[positions]
            blocked = (
                self.missing[self.targets[previous], columns >> 3] >> (columns & 7) & 1
            )
            backtrack = candidates == _NONE
            advance = (blocked == 0) & ~backtrack
            outgoing[positions] = candidates
            positions = (
                positions
                + self.lengths[candidates] * advance
                - self.lengths[previous] * backtrack
            )
            active = positions < ends
            incoming[positions[advance & active]] = candidates[advance & active]
            candidates = np.where(
                advance,
                longest_match[positions],
                self.shorter[np.where(backtrack, previous, candidates)],
            )
            positions = positions[active]
            ends = ends[active]
            candidates = candidates[active]
        starts = np.flatnonzero(outgoing != _NONE)
        return outgoing[starts], np.searchsorted(starts, offsets)

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each position and does not cross a word boundary."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        nodes = data.astype(np.int32)
        byte_blocks = nodes >> 6
        bits = np.uint64(1) << (data & 63).astype(np.uint64)
        cursors, depth = np.flatnonzero(is_interior), 1
        while len(cursors):
            slots = nodes[cursors - depth] * 4 + byte_blocks[cursors]
            bit = bits[cursors]
            children = self.child_bits[slots]
            matched = np.flatnonzero(children & bit)
            cursors = cursors[matched]
            child_ranks = np.bitwise_count(
                children[matched] & (bit[matched] - np.uint64(1))
            )
            nodes[cursors - depth] = self.first_child[slots[matched]] + child_ranks
            cursors = cursors[is_interior[cursors + 1]] + 1
            depth = depth + 1
        return self.node_tokens[nodes]


def _columns(merges: Sequence[Merge]) -> tuple[dict[bytes, int], list[list[int]]]:
    """Return each label's column in the transition table and the column range that each merge blocks in a state.

    A state that lacks a transition never gains the transitions that later merges derive from its label. Derived labels
    are laid out directly after that label, and labels that no merge distinguishes share a column.
    """
    subtree_sizes, spans = {}, []
    for left, right in reversed(merges):
        offset = subtree_sizes.get(left, 1)
        subtree_sizes[left] = offset + subtree_sizes.get(left + right, 1)
        spans.append((offset, subtree_sizes.get(right, 1)))
    positions = dict(
        zip(
            _BYTES,
            lengths_to_offsets(
                [subtree_sizes.get(label, 1) for label in _BYTES]
            ).tolist(),
        )
    )
    ranges = []
    for (left, right), (offset, width) in zip(merges, reversed(spans)):
        if left + right in positions or left not in positions or right not in positions:
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not make a new token of two earlier ones"
            )
        positions[left + right] = positions[left] + offset
        ranges.append((positions[right], positions[right] + width))
    boundaries = np.unique(ranges)
    columns = np.searchsorted(boundaries, list(positions.values()), "right").tolist()
    return (
        dict(zip(positions, columns)),
        np.searchsorted(boundaries, ranges, "right").tolist(),
    )
