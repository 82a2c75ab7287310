"""Vectorized Python kernels for matching. Each processes one bounded Arrow batch inside a Spark task."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def compute_masked_hashes(
    texts: list[str], masks: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Hash the seed, mask and retained characters for each equal-length text (rows) and each mask (columns).

    ``masks`` has one row per character class. A character's class is its code point modulo the number of classes.
    """
    hashes = seeds.view(np.uint64)[:, None] * _HASH_BASE + (
        2 ** np.arange(len(masks)) @ masks
    ).astype(np.uint64)
    for code_points in _to_code_points(texts).T:
        hashes = np.where(
            masks[code_points % len(masks)],
            hashes * _HASH_BASE + code_points[:, None],
            hashes,
        )
    return hashes.view(np.int64)


def hashes_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to uniformly distributed floats in [0, 1)."""
    mixed = hashes.view(np.uint64) * _HASH_BASE
    return ((mixed ^ (mixed >> 32)) * _HASH_BASE >> 11) * 2.0**-53


def compute_lcs_lengths(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    """Return the longest common subsequence length of each pair. Texts within each list must have equal length."""
    right_chars = _to_code_points(right_texts)
    lengths = np.zeros((len(right_texts), right_chars.shape[1] + 1), np.int32)
    for left_chars in _to_code_points(left_texts).T:
        candidate_lengths = np.maximum(
            lengths[:, 1:], lengths[:, :-1] + (right_chars == left_chars[:, None])
        )
        np.maximum.accumulate(candidate_lengths, axis=1, out=lengths[:, 1:])
    return lengths[:, -1]


def _to_code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).reshape(
        len(texts), len(texts[0])
    )


def to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Convert a batch of edges to star graphs, each rooted at the smallest node of a batch-local connected component."""
    codes, nodes = pd.factorize(pd.concat([edges["node"], edges["parent"]]), sort=True)
    endpoints = codes.reshape(2, -1)
    roots = np.arange(len(nodes))
    while not np.array_equal(*roots[endpoints]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pd.DataFrame({"node": nodes[children], "parent": nodes[roots[children]]})
