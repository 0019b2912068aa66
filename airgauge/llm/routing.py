"""Query routing for a sharded vector index, based on multi-probe LSH (Lv et al.).

A vector's shard is the prefix of an additional hash: the sign bits of the normalized vector's
projections onto random hyperplanes. Given a query's projection ``z``, a vector at angle ``a`` falls
on the other side of that hyperplane with probability ``Phi(-|z| cot a)``, independently for each
hyperplane. This gives each shard's probability of containing such a vector, regardless of the data.
"""

import math

import numpy as np


def compute_prefix_bits(num_rows: int, rows_per_shard: int) -> int:
    """Return the prefix length at which shards average at most ``rows_per_shard`` rows."""
    return (max(1, math.ceil(num_rows / rows_per_shard)) - 1).bit_length()


def project_onto_hyperplanes(unit_vectors: np.ndarray, num_bits: int) -> np.ndarray:
    """Project unit vectors onto the random hyperplanes, returning one row per vector."""
    return (
        unit_vectors
        @ np.random.default_rng(1).normal(size=(num_bits, unit_vectors.shape[1])).T
    )


def compute_shard_prefix(projections: np.ndarray) -> np.ndarray:
    """Return the shard prefix of a single vector, or of each vector in a batch."""
    return (projections > 0) @ (1 << np.arange(projections.shape[-1]))


def select_probe_prefixes(
    projections: np.ndarray, cosine: float | None, recall: float, limit: int
) -> np.ndarray:
    """Return the shards to probe to find a vector at ``cosine`` with probability ``recall``.

    At most ``limit`` prefixes are returned, and the full limit is used if ``cosine`` is None. Probe
    order depends only on the projections, so a higher limit extends the same list.
    """
    masks = np.zeros(1, np.int64)
    costs = np.zeros(1)
    probs = np.ones(1)
    for bit, projection in enumerate(projections):
        flip_prob = _bit_flip_probability(projection, cosine or 0.0)
        masks = np.append(masks, masks | 1 << bit)
        costs = np.append(costs, costs + projection**2)
        probs = np.append(probs * (1 - flip_prob), probs * flip_prob)
        top_indices = np.lexsort((masks, costs))[:limit]
        masks = masks[top_indices]
        costs = costs[top_indices]
        probs = probs[top_indices]
    if cosine is not None and recall < 1:
        masks = masks[: np.searchsorted(probs.cumsum(), recall) + 1]
    return masks ^ compute_shard_prefix(projections)


def _bit_flip_probability(projection: float, cosine: float) -> float:
    sine = math.sqrt(max(1 - cosine**2, math.ulp(1.0)))
    return math.erfc(abs(projection) * cosine / sine / math.sqrt(2)) / 2
