"""Dual-tree search for each item's top-k documents by inner product.

Based on Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012), with bounding boxes instead of cones:
each node stores the element-wise maximum of its subtree. Values are non-negative, so the inner product of two nodes is
an upper bound for every item-document pair below them. A node pair is pruned if that bound is below the lowest top-k
threshold among its items.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.occurrences import run_starts
from tillhouse.llm.terms import expand_ranges

FAN_OUT = 8


class Vectors(NamedTuple):
    """Sparse vectors in CSR format. The entries of vector ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> "Vectors":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entry_indices = expand_ranges(self.bounds[rows], sizes)
        return Vectors(
            np.append(0, np.cumsum(sizes)),
            self.terms[entry_indices],
            self.values[entry_indices],
        )

    def maxima(self) -> "Vectors":
        """Return the element-wise maximum of each group of ``FAN_OUT`` consecutive vectors."""
        keys = self.owners() // FAN_OUT << 32 | self.terms
        order = np.argsort(keys, kind="stable")
        group_starts = run_starts(keys[order])
        unique_keys = keys[order[group_starts]]
        bounds = np.append(run_starts(unique_keys >> 32), len(unique_keys))
        return Vectors(
            bounds,
            unique_keys.astype(np.int32),
            np.maximum.reduceat(self.values[order], group_starts),
        )


class MaxTree:
    """A tree of element-wise maxima. ``levels[0]`` holds the leaves: the input vectors, permuted by ``order``.

    Bounds are tighter when adjacent vectors are similar. Vectors are sorted by their term with the highest document
    frequency, which separates languages and topics, and then by their number of terms. Vectors must be non-empty.
    """

    def __init__(self, vectors: Vectors, min_height: int = 0):
        frequency_keys = np.bincount(vectors.terms)[vectors.terms] << 32 | vectors.terms
        self.order = np.lexsort(
            (
                np.diff(vectors.bounds),
                np.maximum.reduceat(frequency_keys, vectors.bounds[:-1]),
            )
        )
        self.levels = [vectors.take(self.order)]
        while self.levels[-1].count > 1 or self.height < min_height:
            self.levels.append(self.levels[-1].maxima())

    @property
    def height(self) -> int:
        return len(self.levels) - 1

    def below(self, level: int, nodes: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the level and indices of the nodes' children. Leaves are returned unchanged."""
        if not level:
            return level, nodes
        children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        return level - 1, children[children < self.levels[level - 1].count]


class TopKSearch:
    """Incremental search for each item's top ``k`` documents. A document must reach the item's minimum score.

    ``scored`` counts the item-document pairs whose exact score was computed.
    """

    def __init__(self, items: MaxTree, min_scores: np.ndarray, k: int):
        self.items = items
        self.floors = min_scores[items.order]
        self.k = k
        self.scored = 0
        self.scores, self.doc_ids = np.zeros((2, len(min_scores), k), np.int64)
        self._siblings = np.zeros((items.levels[0].terms.max() + 1, FAN_OUT), np.int64)
        self._note_weakest()

    def add(self, doc_ids: np.ndarray, vectors: Vectors) -> None:
        """Search another batch of documents. Their vectors may only contain terms that occur in the items."""
        # Make the document tree taller so that items reach their leaves first and can each prune whole document groups.
        doc_tree = MaxTree(vectors, self.items.height + 1)
        root = np.zeros(1, np.int64)
        self._visit(
            doc_tree,
            doc_ids[doc_tree.order],
            self.items.height,
            root,
            doc_tree.height,
            root,
        )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item indices, document ids and scores of the current top-k results."""
        rows, ranks = np.nonzero(self.scores >= self.floors[:, None])
        return (
            self.items.order[rows],
            self.doc_ids[rows, ranks],
            self.scores[rows, ranks],
        )

    def _note_weakest(self) -> None:
        """Update each item node's pruning threshold: the lowest score that could enter any of its items' top k."""
        self._weakest = [np.maximum(self.scores[:, -1], self.floors)]
        for level in self.items.levels[:-1]:
            self._weakest.append(
                np.minimum.reduceat(
                    self._weakest[-1], np.arange(0, level.count, FAN_OUT)
                )
            )

    def _products(self, items: Vectors, docs: Vectors) -> np.ndarray:
        indices = docs.terms, docs.owners()
        self._siblings[indices] = docs.values
        products = np.add.reduceat(
            self._siblings.take(items.terms, axis=0) * items.values[:, None],
            items.bounds[:-1],
        )
        self._siblings[indices] = 0
        return products[:, : docs.count]

    def _visit(
        self,
        doc_tree: MaxTree,
        doc_ids: np.ndarray,
        item_level: int,
        items: np.ndarray,
        doc_level: int,
        docs: np.ndarray,
    ) -> None:
        """Compute upper bounds for item nodes against sibling document nodes, and recurse into the unpruned pairs."""
        upper_bounds = self._products(
            self.items.levels[item_level].take(items),
            doc_tree.levels[doc_level].take(docs),
        )
        if not doc_level:
            self._offer(items, doc_ids[docs], upper_bounds)
            return
        for sibling in np.argsort(-upper_bounds.max(axis=0)):
            # Keep bounds equal to the threshold, since a lower document id can still win the tie.
            candidates = items[
                upper_bounds[:, sibling] >= self._weakest[item_level][items]
            ]
            if len(candidates):
                children = doc_tree.below(doc_level, docs[[sibling]])
                self._visit(
                    doc_tree,
                    doc_ids,
                    *self.items.below(item_level, candidates),
                    *children
                )

    def _offer(
        self, items: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.scored += scores.size
        meets_threshold = scores.max(axis=1) >= self._weakest[0][items]
        if meets_threshold.any():
            items = items[meets_threshold]
            scores = scores[meets_threshold]
            all_ids = np.hstack(
                (self.doc_ids[items], np.broadcast_to(doc_ids, scores.shape))
            )
            all_scores = np.hstack((self.scores[items], scores))
            top_k_indices = (
                np.arange(len(items))[:, None],
                np.lexsort((all_ids, -all_scores))[:, : self.k],
            )
            self.scores[items], self.doc_ids[items] = (
                all_scores[top_k_indices],
                all_ids[top_k_indices],
            )
            self._note_weakest()
