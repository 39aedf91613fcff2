"""Explicit schemas for the input tables. Column names match the published data."""

ESTABLISHMENTS = """
    estab_id bigint, clee string, nom_estab string, raz_social string, codigo_act string,
    nombre_act string, per_ocu string, cod_postal string, cve_ent int, cve_mun int,
    correoelec string, latitud double, longitud double, fecha_alta string, geometry binary
"""

POSTAL_CATALOG = """
    d_codigo string, d_asenta string, d_tipo_asenta string, d_mnpio string, d_estado string,
    c_estado string, c_mnpio string, d_zona string, latitud double, longitud double
"""

SEARCH_REQUESTS = (
    "request_id bigint, codigo_postal string, radio string, actividad_to_search string"
)

SEARCH_LOG = """
    log_id bigint, visitor_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz,
    url_path string
"""

DIRECTORY_UPDATES = """
    update_id bigint, estab_id bigint, change_type string, changed_at timestamp_ntz,
    received_at timestamp_ntz, clee string, nom_estab string, raz_social string, codigo_act string,
    nombre_act string, per_ocu string, cod_postal string, cve_ent int, cve_mun int,
    correoelec string, latitud double, longitud double, fecha_alta string, geometry_wkt string
"""

DIRECTORY_DOWNLOAD = "line_id bigint, file_name string, raw_line string"

# Establishment fields, in the column order of the bulk download's CSV files.
RECORD_FIELDS = (
    "estab_id",
    "clee",
    "nom_estab",
    "raz_social",
    "codigo_act",
    "nombre_act",
    "per_ocu",
    "cod_postal",
    "cve_ent",
    "cve_mun",
    "correoelec",
    "latitud",
    "longitud",
    "fecha_alta",
)
