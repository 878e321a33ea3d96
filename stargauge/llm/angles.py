"""Inner product bounds from angles to reference directions, and per-task top-k search.

Angles satisfy the triangle inequality. If two vectors have angles ``a`` and ``b`` to the same
direction, the angle between them is at least ``|a - b|`` and at most ``min(a + b, 2*pi - a - b)``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stargauge.operators.matrices import to_matrix

# Well above the rounding error of stored angles and single-precision cosines.
_ANGLE_TOLERANCE = 1e-4
_COSINE_TOLERANCE = 1e-6


class VectorBounds(NamedTuple):
    """Angle and norm ranges for sets of vectors. Angle arrays have shape (directions, sets)."""

    min_angles: np.ndarray
    max_angles: np.ndarray
    min_norms: np.ndarray
    max_norms: np.ndarray

    def score_bounds(
        self, angles: np.ndarray, norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer lower and upper bounds per set on a query's inner product with members."""
        query_angles = angles[:, None]
        min_angle = np.maximum(
            (query_angles - self.max_angles).max(0),
            (self.min_angles - query_angles).max(0),
        )
        direct_bound = (query_angles + self.max_angles).min(0)
        wraparound_bound = 2 * np.pi - (query_angles + self.min_angles).max(0)
        max_cos = (
            np.cos(np.maximum(min_angle - _ANGLE_TOLERANCE, 0)) + _COSINE_TOLERANCE
        )
        min_cos = (
            np.cos(
                np.minimum(
                    np.minimum(direct_bound, wraparound_bound) + _ANGLE_TOLERANCE, np.pi
                )
            )
            - _COSINE_TOLERANCE
        )
        return (
            np.ceil(
                norm * np.minimum(min_cos * self.min_norms, min_cos * self.max_norms)
            ),
            np.floor(
                norm * np.maximum(max_cos * self.min_norms, max_cos * self.max_norms)
            ),
        )


def compute_angles(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the matrix of angles, with shape (vectors, directions).

    Directions must have unit length. A zero vector is treated as orthogonal to all directions.
    """
    return np.arccos(np.clip(l2_normalize(vectors) @ directions.T, -1, 1)).astype(
        np.float32
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


class PagedVectorGroup:
    """Indexed rows in pages of similar angles. ``n_scored`` counts the inner products computed."""

    def __init__(self, rows: pa.Table, page_rows: int):
        rows = rows.sort_by("position")
        self.positions, self.ids, self._labels, self._norms = (
            rows[name].to_numpy() for name in ("position", "vec_id", "label", "norm")
        )
        self._vectors = to_matrix(rows["vector"])
        self._angles = to_matrix(rows["angles"]).T.copy()
        page_starts = np.arange(0, len(rows), page_rows)
        self._pages = [slice(start, start + page_rows) for start in page_starts]
        self._envelopes = VectorBounds(
            *(
                ufunc.reduceat(values, page_starts, axis=-1)
                for values in (self._angles, self._norms)
                for ufunc in (np.minimum, np.maximum)
            )
        )
        self.n_scored = 0

    def search(self, queries: pa.Table, same_label: bool, k: int) -> Iterator[tuple]:
        """Yield ``(query position, window, row, score)`` for the top ``k`` rows per score window.

        Each query is an indexed row with its window bounds in ``lows`` and ``highs``.
        Self-matches are excluded.
        """
        vectors = to_matrix(queries["vector"])
        angles = to_matrix(queries["angles"])
        query_records = queries.select(
            ["position", "label", "norm", "lows", "highs"]
        ).to_pylist()
        for query, vector, query_angles in zip(query_records, vectors, angles):
            for window, top_k in enumerate(
                self._best(query, vector, query_angles, same_label, k)
            ):
                yield from (
                    (query["position"], window, row, -neg_score)
                    for neg_score, _, row in top_k
                )

    def _best(
        self,
        query: dict,
        vector: np.ndarray,
        angles: np.ndarray,
        same_label: bool,
        k: int,
    ) -> list[list[tuple]]:
        """Find the top ``k`` rows per window, scanning pages in descending order of upper bound.

        Once a window has ``k`` matches, its lower bound is raised to the k-th best score.
        """
        lows, highs = (
            np.array(query[name], np.int64)[:, None] for name in ("lows", "highs")
        )
        top_k = [[] for _ in lows]

        def overlaps_any_window(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            return ((upper >= lows.astype(float)) & (lower <= highs.astype(float))).any(
                axis=0
            )

        # Partial sums are bounded by the product of the norms, so this dtype cannot overflow.
        score_dtype = (
            np.int32
            if query["norm"] * self._envelopes.max_norms.max() < 2**30
            else np.int64
        )
        page_lower, page_upper = self._envelopes.score_bounds(angles, query["norm"])
        for page_index in np.argsort(-page_upper):
            if not overlaps_any_window(page_lower[page_index], page_upper[page_index]):
                continue
            page = self._pages[page_index]
            row_bounds = VectorBounds(
                *[self._angles[:, page]] * 2, *[self._norms[page]] * 2
            )
            is_candidate = overlaps_any_window(
                *row_bounds.score_bounds(angles, query["norm"])
            )
            is_candidate &= (self._labels[page] == query["label"]) == same_label
            is_candidate &= self.positions[page] != query["position"]
            rows = page.start + np.flatnonzero(is_candidate)
            scores = np.einsum(
                "ij,j", self._vectors.take(rows, axis=0), vector, dtype=score_dtype
            )
            self.n_scored += len(rows)

            in_window = (scores >= lows) & (scores <= highs)
            for window in np.flatnonzero(in_window.any(axis=1)):
                hits = rows[in_window[window]]
                neg_scores = -scores[in_window[window]]
                top_indices = np.lexsort((self.ids[hits], neg_scores))[:k]
                entries = zip(
                    neg_scores[top_indices].tolist(),
                    self.ids[hits[top_indices]].tolist(),
                    hits[top_indices].tolist(),
                )
                top_k[window] = sorted([*top_k[window], *entries])[:k]
                if len(top_k[window]) == k:
                    lows[window] = -top_k[window][-1][0]
        return top_k
