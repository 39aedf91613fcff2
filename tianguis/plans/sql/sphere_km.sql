-- The distance from (lat1, lon1) to (lat2, lon2) on a sphere: within 1% of the geodesic.
12742 * asin(least(1, sqrt(
    sin(radians(lat2 - lat1) / 2) ^ 2 + abs(cos(radians(lat1)) * cos(radians(lat2))) * sin(radians(lon2 - lon1) / 2) ^ 2
)))
