"""Column expressions: scatter gate, researcher list splitting and point geometry."""

from cytospark.functions.gate import gate_reason, is_valid_scatter, valid_scatter_filter
from cytospark.functions.geometry import (
    all_finite,
    euclidean_distance,
    is_finite,
    legacy_residual,
    nearest_centroid,
    squared_distance,
)
from cytospark.functions.researchers import split_researchers

__all__ = [
    "all_finite",
    "euclidean_distance",
    "gate_reason",
    "is_finite",
    "is_valid_scatter",
    "legacy_residual",
    "nearest_centroid",
    "split_researchers",
    "squared_distance",
    "valid_scatter_filter",
]
