"""Brute-force reference implementations for verifying the library on small inputs."""

import math
from collections.abc import Iterable


def vincenty_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the WGS-84 geodesic distance in km using Vincenty's inverse formula (1975)."""
    a, f = 6378.137, 1 / 298.257223563
    u1, u2 = (math.atan((1 - f) * math.tan(math.radians(lat))) for lat in (lat1, lat2))
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lam = delta_lon = math.radians(lon2 - lon1)
    for _ in range(12):
        sin_s = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        if sin_s == 0:
            return 0.0
        cos_s = s1 * s2 + c1 * c2 * math.cos(lam)
        sigma = math.atan2(sin_s, cos_s)
        sin_a = c1 * c2 * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        cos_m = cos_s - 2 * s1 * s2 / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        lam = delta_lon + (1 - c) * f * sin_a * (
            sigma + c * sin_s * (cos_m + c * cos_s * (2 * cos_m**2 - 1))
        )
    u_sq = cos2_a * f * (2 - f) / (1 - f) ** 2
    coeff_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    coeff_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner_term = cos_s * (2 * cos_m**2 - 1) - coeff_b / 6 * cos_m * (
        4 * sin_s**2 - 3
    ) * (4 * cos_m**2 - 3)
    return (
        a
        * (1 - f)
        * coeff_a
        * (sigma - coeff_b * sin_s * (cos_m + coeff_b / 4 * inner_term))
    )


def planar_distance_m(p: tuple[float, float], q: tuple[float, float]) -> float:
    dx, dy = p[0] - q[0], p[1] - q[1]
    return math.sqrt(dx * dx + dy * dy)


def lowest_linked(nodes: Iterable[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
