"""Map data: geometry, marker and circle layers, GeoJSON, tiles and outlines."""
