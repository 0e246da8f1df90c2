"""Point geometry over marker columns: finiteness, distances, nearest centroid.

Centroids enter these expressions as literals. A fit has at most k centroids,
so the expressions stay small, need no join and no shuffle, and run inside
whole-stage code generation on every executor.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX = 1.7976931348623157e308

NOISE_ID = -1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a number that is neither null, NaN nor infinite; never null."""
    c = _col(c)
    return F.coalesce((c >= F.lit(-_MAX)) & (c <= F.lit(_MAX)), F.lit(False))


def all_finite(cols: Sequence) -> Column:
    out = None
    for c in cols:
        out = is_finite(c) if out is None else out & is_finite(c)
    return out


def squared_distance(point: Sequence, centre: Sequence) -> Column:
    """Sum of squared coordinate differences, added left to right."""
    out = None
    for p, c in zip(point, centre):
        if isinstance(c, str):
            c = F.col(c)
        d = _col(p) - (c if isinstance(c, Column) else F.lit(float(c)))
        out = d * d if out is None else out + d * d
    return out


def euclidean_distance(point: Sequence, centre: Sequence) -> Column:
    """Unscaled Euclidean distance between a point and a centre."""
    return F.sqrt(squared_distance(point, centre))


def legacy_residual(point: Sequence, centre: Sequence) -> Column:
    """The original outlier score, whose first term uses the centre's second axis.

    ``sqrt((p1 - c2)^2 + (p2 - c2)^2 + (p3 - c3)^2)``; ``c1`` is never read.
    """
    centre = list(centre)
    return euclidean_distance(point, [centre[1]] + centre[1:])


def nearest_centroid(features: Sequence, centroids: Sequence, checked: bool = True) -> Column:
    """Id of the centroid nearest to the point in ``features``.

    ``centroids`` is a sequence of ``(cluster_id, coordinates)``. Equal
    distances go to the lowest id, a NaN distance never wins, and a point with a
    null, NaN or infinite coordinate, or with no numeric distance, gets -1.
    ``checked=False`` drops those checks, for points already known to be
    finite and centroids with finite coordinates.
    """
    if not centroids:
        return F.lit(NOISE_ID)
    candidates = [
        F.struct(
            euclidean_distance(features, coords).alias("d"),
            F.lit(int(cid)).alias("id"),
        )
        for cid, coords in sorted(centroids, key=lambda c: int(c[0]))
    ]
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    if not checked:
        return best["id"]
    if all(math.isfinite(float(v)) for _, coords in centroids for v in coords):
        # Finite points and finite centroids always have a numeric distance.
        return F.when(all_finite(features), best["id"]).otherwise(F.lit(NOISE_ID))
    return F.when(
        all_finite(features) & ~F.isnan(best["d"]), best["id"]
    ).otherwise(F.lit(NOISE_ID))
