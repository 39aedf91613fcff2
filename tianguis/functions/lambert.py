"""The Lambert conformal conic projection, based on Snyder, "Map Projections: A Working Manual" (1987)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NATIONAL_SRID = 6372
WGS84_SRID = 4326


class LambertConic:
    """Forward and inverse column expressions for a northern-hemisphere projection with two standard parallels."""

    def __init__(
        self,
        semi_major_m: float,
        flattening: float,
        parallels: tuple[float, float],
        origin: tuple[float, float],
        false_easting_m: float = 0.0,
    ):
        self._e = math.sqrt(flattening * (2 - flattening))
        self._origin_lon = origin[1]
        self._false_easting = false_easting_m
        south, north = map(math.radians, parallels)
        self._cone = math.log(
            self._parallel_radius(south) / self._parallel_radius(north)
        ) / (self._isometric(north) - self._isometric(south))
        south_radius = semi_major_m * self._parallel_radius(south) / self._cone
        self._equator_radius = south_radius * math.exp(
            self._cone * self._isometric(south)
        )
        self._apex_y = self._equator_radius * math.exp(
            -self._cone * self._isometric(math.radians(origin[0]))
        )

    def _parallel_radius(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self._e * math.sin(phi)) ** 2)

    def _isometric(self, phi: float) -> float:
        return math.atanh(math.sin(phi)) - self._e * math.atanh(self._e * math.sin(phi))

    def to_plane(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """Project latitude and longitude in degrees to (x, y) in metres."""
        sin_lat = F.sin(F.radians(lat))
        isometric_lat = F.atanh(sin_lat) - self._e * F.atanh(self._e * sin_lat)
        radius = self._equator_radius * F.exp(-self._cone * isometric_lat)
        angle = self._cone * F.radians(lon - self._origin_lon)
        return self._false_easting + radius * F.sin(
            angle
        ), self._apex_y - radius * F.cos(angle)

    def to_degrees(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Convert (x, y) in metres to (latitude, longitude), using a conformal latitude series to avoid iteration."""
        east = x - self._false_easting
        south = self._apex_y - y
        tangent = F.pow(F.hypot(east, south) / self._equator_radius, 1 / self._cone)
        conformal_lat = math.pi / 2 - 2 * F.atan(tangent)
        e2, e4, e6, e8 = (self._e**power for power in (2, 4, 6, 8))
        phi = (
            conformal_lat
            + (e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360)
            * F.sin(2 * conformal_lat)
            + (7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520)
            * F.sin(4 * conformal_lat)
            + (7 * e6 / 120 + 81 * e8 / 1120) * F.sin(6 * conformal_lat)
            + (4279 * e8 / 161280) * F.sin(8 * conformal_lat)
        )
        lon = self._origin_lon + F.degrees(F.atan2(east, south)) / self._cone
        return F.degrees(phi), lon - 360 * F.rint(lon / 360)


# EPSG:6372, the projected CRS of the directory's geometry, with its published parameters on the GRS 80 ellipsoid.
NATIONAL_PROJECTION = LambertConic(
    semi_major_m=6378137.0,
    flattening=1 / 298.257222101,
    parallels=(17.5, 29.5),
    origin=(12.0, -102.0),
    false_easting_m=2_500_000.0,
)

# Bounding box of the national projection's area of use. Coordinates outside it are data entry errors.
COUNTRY_LATITUDES = (12, 33)
COUNTRY_LONGITUDES = (-123, -84)


def project_in_country(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Project degrees to (x, y) in the national CRS; return nulls outside the country's bounding box."""
    in_bounds = lat.between(*COUNTRY_LATITUDES) & lon.between(*COUNTRY_LONGITUDES)
    x, y = NATIONAL_PROJECTION.to_plane(lat, lon)
    return F.when(in_bounds, x), F.when(in_bounds, y)
