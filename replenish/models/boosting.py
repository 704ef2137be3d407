"""Vectorised tree growing for the gradient-boosted ensembles of multiple SKUs."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from replenish.models.splits import BLOCK, Binned, best_candidates, midway, running_sums


class BoostedFit(NamedTuple):
    """Training data, prediction inputs and learning ``rate`` for one ensemble."""

    train: Binned
    x_new: np.ndarray
    rate: float


class BoostedTreeGrower:
    """Grows the next tree for a batch of ensembles, using one histogram bin per distinct value.

    Only the smaller child's histogram is built; the larger child's is found by subtracting it from
    the parent's. Each row contributes 1 plus its residual, quantised to a fraction small enough
    that rounding a sum gives its row count. These sums are exact, so ensembles in the same batch do
    not affect each other.
    """

    def __init__(self, fits: Sequence[BoostedFit], depth: int):
        datasets = [fit.train for fit in fits]
        self.depth = depth
        self.n_fits = len(fits)
        self.n_rows = np.array([len(dataset.y) for dataset in datasets])
        blocks_per_feature = np.array([dataset.n_blocks for dataset in datasets])
        self.n_features = blocks_per_feature.shape[1]
        self.n_blocks = blocks_per_feature.sum(axis=1)
        self.first_block = self.n_blocks.cumsum() - self.n_blocks
        self.last_blocks = blocks_per_feature.cumsum() - 1
        block_to_feature = np.arange(blocks_per_feature.size).repeat(
            blocks_per_feature.ravel()
        )
        self.block_fit, self.block_feature = divmod(block_to_feature, self.n_features)
        self.bins = np.vstack(
            [d.bins + BLOCK * start for d, start in zip(datasets, self.first_block)]
        )
        self.stored = self.bins % BLOCK * len(block_to_feature) + self.bins // BLOCK
        self.values = np.concatenate([dataset.values for dataset in datasets])
        self.x_new = np.vstack([fit.x_new for fit in fits]).ravel()
        self.root = np.arange(self.n_fits).repeat(self.n_rows)
        self.new_root = np.arange(self.n_fits).repeat([len(fit.x_new) for fit in fits])
        self.starts = np.arange(0, self.bins.size, self.n_features)
        self.new_starts = np.arange(0, self.x_new.size, self.n_features)
        self.grain = np.spacing(self.n_rows + 0.5)
        self.scores = np.empty((1 << (depth - 1), BLOCK, len(block_to_feature)))

    def grow(
        self, y: np.ndarray, feature_rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow one tree per ensemble and return predictions for the training rows and new rows.

        Ties between splits are broken in favour of the lowest ``feature_rank``.
        """
        node, new_node = self.root, self.new_root
        l1_norm = np.add.reduceat(np.abs(y), self.n_rows.cumsum() - self.n_rows)
        scale = np.ldexp(0.25 / self.grain, -np.frexp(np.maximum(l1_norm, 1e-250))[1])
        packed = 1 + np.rint(y * scale.repeat(self.n_rows)) * self.grain.repeat(
            self.n_rows
        )
        sums, totals = self._sums(self.stored, packed, node, self.n_fits)
        for level in range(1, self.depth + 1):
            n_nodes = len(totals)
            feature, split_bin, left_is_larger = self._best_splits(
                sums, totals, feature_rank
            )
            bins = self.bins.take(self.starts + feature[node])
            # The smaller child reuses its parent's node id.
            in_larger_child = (bins > split_bin[node]) ^ left_is_larger[node]
            node = node + n_nodes * in_larger_child
            threshold = self._thresholds(node, bins, n_nodes)
            goes_right = (
                self.x_new[self.new_starts + feature[new_node]] > threshold[new_node]
            )
            new_node = new_node + n_nodes * (goes_right ^ left_is_larger[new_node])
            if level < self.depth:
                rows = (~in_larger_child).nonzero()[0]
                hist_indices = self.stored.take(rows, axis=0)
                row_nodes = node[rows]
                hist_indices += (row_nodes // self.n_fits * len(self.values))[:, None]
                smaller_sums, smaller_totals = self._sums(
                    hist_indices, packed[rows], row_nodes, n_nodes
                )
                for parent, child in zip(sums, smaller_sums):
                    parent -= child
                sums = smaller_sums + sums
                totals = np.concatenate([smaller_totals, totals - smaller_totals])
        leaf_counts = np.bincount(node, minlength=self.n_fits << self.depth)
        leaf_values = np.bincount(node, y, len(leaf_counts)) / np.maximum(
            leaf_counts, 1
        )
        return leaf_values[node], leaf_values[new_node]

    def _sums(
        self,
        hist_indices: np.ndarray,
        packed: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each node's per-feature cumulative histograms, and the node totals."""
        nodes_per_tree = n_nodes // self.n_fits
        weights = packed.repeat(self.n_features)
        sums = np.bincount(
            hist_indices.ravel(), weights, nodes_per_tree * len(self.values)
        )
        sums = sums.astype(float, copy=False).reshape(nodes_per_tree, BLOCK, -1)
        totals = np.bincount(node, packed, n_nodes)
        sums[:, -1, self.last_blocks] -= totals.repeat(self.n_features).reshape(
            nodes_per_tree, -1
        )
        return list(running_sums(sums)), totals

    def _best_splits(
        self, sums: list[np.ndarray], totals: np.ndarray, feature_rank: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's split feature, last left bin, and whether its left child is larger."""
        counts = np.maximum(np.rint(totals), 1)
        scores = self.scores
        block_max = np.empty((len(sums), len(self.block_fit)))
        # Inflate the counts slightly so that a split with an empty right child has a finite score.
        means = self._per_block(totals / counts)
        padded_counts = self._per_block(counts * (1 + 1e-10))
        with np.errstate(invalid="ignore"):
            for left, mean, n_rows, score, best in zip(
                sums, means, padded_counts, scores, block_max
            ):
                n_left = np.rint(left)
                np.multiply(n_left, mean, out=score)
                score -= left
                score *= score
                n_left *= n_rows - n_left
                score /= n_left
                np.fmax.reduce(score, out=best)

        # These scores have rounding error, so recompute all candidates close to the maximum.
        node_max = np.fmax.reduceat(block_max, self.first_block, axis=1)
        cutoff = self._per_block(
            np.where(node_max > self.grain**2, node_max * 0.9999, np.inf)
        )
        candidate_blocks = (block_max >= cutoff).ravel().nonzero()[0]
        local_node, block = divmod(candidate_blocks, len(self.block_fit))
        approx_scores = scores[local_node, :, block]
        is_candidate = approx_scores >= cutoff.take(candidate_blocks)[:, None]
        # Skip bins that are empty for this node, since they duplicate the previous split.
        is_candidate[:, 1:] &= approx_scores[:, 1:] != approx_scores[:, :-1]
        candidate_index, offset = divmod(is_candidate.ravel().nonzero()[0], BLOCK)
        local_node = local_node[candidate_index]
        block = block[candidate_index]
        hist_indices = offset * len(self.block_fit) + block
        bounds = local_node.searchsorted(range(len(sums) + 1))
        left = np.concatenate(
            [s.take(hist_indices[a:b]) for s, a, b in zip(sums, bounds, bounds[1:])]
        )
        node = local_node * self.n_fits + self.block_fit[block]
        n_left = np.rint(left)
        centred_left_sum = (left - n_left) - n_left / counts[node] * (totals - counts)[
            node
        ]
        features = self.block_feature[block]
        best, _ = best_candidates(
            node, centred_left_sum, n_left, counts, feature_rank[features]
        )

        feature = np.zeros(len(counts), dtype=np.intp)
        split_bin = np.full(len(counts), len(self.values))
        split_nodes = node[best]
        left_is_larger = np.ones(len(counts), dtype=bool)
        feature[split_nodes], split_bin[split_nodes] = (
            features[best],
            BLOCK * block[best] + offset[best],
        )
        left_is_larger[split_nodes] = 2 * n_left[best] > counts[split_nodes]
        return feature, split_bin, left_is_larger

    def _per_block(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.reshape(-1, self.n_fits).repeat(self.n_blocks, axis=1)

    def _thresholds(
        self, child: np.ndarray, bins: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Return each node's threshold: the midpoint between its children, or infinity if unsplit."""
        min_bin = np.full(2 * n_nodes, len(self.values) - 1)
        max_bin = np.full(2 * n_nodes, -1)
        np.minimum.at(min_bin, child, bins)
        np.maximum.at(max_bin, child, bins)
        low = np.minimum(*max_bin.reshape(2, -1))
        high = np.maximum(*min_bin.reshape(2, -1))
        return np.where(low < 0, np.inf, midway(self.values[low], self.values[high]))
