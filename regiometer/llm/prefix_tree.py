"""A prefix tree of ordered, weighted sets for batched similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from regiometer.llm.arrays import (
    explode_indices,
    flatten,
    lengths_to_offsets,
    find_runs,
)

# Edges start short and grow to this many tokens, so that non-matching probes are pruned early.
_MAX_EDGE_LENGTH = 1024


class SetBatch:
    """A batch of rows with `doc_id`, `size`, and ascending `tokens` with their `weights`.

    `size` also counts elements that are unique to the set and have no token.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["doc_id"].to_numpy()
        self.sizes = batch["size"].to_numpy()
        tokens, self.lengths = flatten(batch["tokens"])
        self.tokens = tokens.to_numpy()
        self.weights = batch["weights"].flatten().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self._weight_before = lengths_to_offsets(self.weights)

    def remaining(self, set_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each set's suffix weight, starting at the given position in `tokens`."""
        return (
            self._weight_before[self.offsets[set_indices + 1]]
            - self._weight_before[positions]
        )


@dataclass
class Node:
    """A node with its incoming edge tokens, the sets that end at it, and bounds for its subtree."""

    edge: slice
    ending: np.ndarray
    least_size: int
    most_remaining: int
    children: list["Node"] = field(default_factory=list)


def build_tree(sets: SetBatch) -> list[Node]:
    """Build the tree and return the root's children. Sets with a common prefix share a path."""
    root_children: list[Node] = []
    stack = [(root_children, np.arange(len(sets.ids)), 0)]
    while stack:
        siblings, set_indices, depth = stack.pop()
        next_tokens = sets.tokens[sets.offsets[set_indices] + depth]
        order = np.argsort(next_tokens)
        for start, count in zip(*find_runs(next_tokens[order])):
            branch = set_indices[order[start : start + count]]
            starts = sets.offsets[branch]
            limit = min(
                sets.lengths[branch].min(), depth + min(8 * depth + 8, _MAX_EDGE_LENGTH)
            )
            lookahead = sets.tokens[starts[:, None] + np.arange(depth, limit)]
            stop = (
                depth
                + np.logical_and.accumulate(
                    (lookahead == lookahead[0]).all(axis=0)
                ).sum()
            )
            is_terminal = sets.lengths[branch] == stop
            node = Node(
                slice(starts[0] + depth, starts[0] + stop),
                branch[is_terminal],
                sets.sizes[branch].min(),
                sets.remaining(branch, starts + stop).max(),
            )
            siblings.append(node)
            if not is_terminal.all():
                stack.append((node.children, branch[~is_terminal], stop))
    return root_children


def find_similar_sets(
    indexed: SetBatch, probes: SetBatch, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each indexed set with the probes whose Jaccard similarity is at least `threshold_pct`.

    The overlap along a path is computed once for all sets below it. A probe is pruned from a
    subtree when even a full match of its own suffix, or the subtree's, cannot reach the threshold.
    """
    vocabulary, token_ids = np.unique(
        np.concatenate([indexed.tokens, probes.tokens]), return_inverse=True
    )
    indexed_tokens, probe_tokens = np.split(token_ids, [len(indexed.tokens)])
    probe_idx, _ = explode_indices(probes.lengths)
    bitmap = np.zeros((len(vocabulary), len(probes.ids) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bitmap, (probe_tokens, probe_idx // 8), (128 >> probe_idx % 8).astype(np.uint8)
    )
    probe_keys = probe_idx * len(vocabulary) + probe_tokens

    def meets_threshold(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (100 + threshold_pct) * overlap >= threshold_pct * sizes

    all_probes = np.arange(len(probes.ids))
    stack = [
        (node, all_probes, np.zeros_like(all_probes)) for node in build_tree(indexed)
    ]
    while stack:
        node, active, overlap = stack.pop()
        edge = indexed_tokens[node.edge]
        overlap = (
            overlap
            + indexed.weights[node.edge]
            @ np.unpackbits(bitmap[edge], axis=1)[:, active]
        )
        sizes = probes.sizes[active]
        for set_idx in node.ending:
            yield set_idx, active[
                meets_threshold(overlap, sizes + indexed.sizes[set_idx])
            ]
        if node.children:
            suffix_starts = np.searchsorted(
                probe_keys, active * len(vocabulary) + edge[-1], side="right"
            )
            max_overlap = overlap + np.minimum(
                probes.remaining(active, suffix_starts), node.most_remaining
            )
            can_match = meets_threshold(max_overlap, sizes + node.least_size)
            if can_match.any():
                active, overlap = active[can_match], overlap[can_match]
                stack += [(child, active, overlap) for child in node.children]
