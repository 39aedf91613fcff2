SELECT zoom::INT AS zoom, least(floor((longitud + 180) / 360 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS tile_x,
       floor((1 - asinh(tan(radians(latitud))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
       count(*) AS n_establishments, avg(latitud) AS lat, avg(longitud) AS lon
FROM $directory_once, range(13) AS zooms(zoom)
WHERE has_position AND abs(latitud) <= 85
GROUP BY ALL
