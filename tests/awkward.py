"""Generate a small, spatially dense dataset of mostly edge cases. All values, even malformed text, are synthetic."""

import math
import random
from pathlib import Path
from urllib.parse import quote

from tests.builders import (
    LAT,
    LON,
    X,
    Y,
    timestamp_at,
    make_log_entry,
    request,
    make_settlement,
    update,
    make_wkb_point,
    write_tables,
)
from tianguis.functions.fields import STAFF_BANDS
from tianguis.sources.schemas import RECORD_FIELDS

NAMES = [
    *(
        "Cafe Luna",
        "CAFE LUNAS",
        "Café Luna",
        "Cafe\u0301 Lun",
        " cafe luna ",
        "CafÃ© Luna",
        "cafe cafe",
        "El Sol",
    ),
    *(
        "Tacos el Sol",
        "Taco\nSol",
        'La "Piña", S.A.: centro',
        "100% Natural",
        "a_b",
        "a\\b",
        "a.b",
        "(x)+[y]",
    ),
    *(
        "🌮 Tacos",
        "🌯 Tacos",
        "Ñandú",
        "Papelería y Regalos",
        "Electrodomesticosdelnorte",
        "ab" * 700 + " sol",
    ),
    *("x", "y", "", "  ", "\u0301", "\t", None),
]
TERMS = [
    *(
        "cafe",
        "CAFÉ",
        "cafe\u0301",
        "caf_",
        "taco%sol",
        "%",
        "_",
        " ",
        "100%",
        "a\\b",
        "a_b",
        "a.b",
        "x)+[_",
        "🌮",
    ),
    *(
        "_ tacos",
        "sol",
        "luna ",
        "abababababababababab",
        "lnua",
        "electrodomestcosdelnortte",
    ),
    *("\u0301", "zzz", "", None),
]
OWNERS = [
    "Grupo Uno",
    " GRUPO UNO ",
    "Grupo Uno.",
    "Dos, S.A.",
    "Tres",
    "Ñu",
    "",
    " ",
    None,
    None,
    None,
]
ACTIVITIES = [
    *["720515"] * 5,
    *["460110"] * 3,
    "710120",
    "7205150",
    "72051",
    " 720515",
    "720515720515",
    "7",
    "",
    None,
]
POSTAL_CODES = [f"{1000 + 37 * i:05d}" for i in range(25)]
RAW_POSTAL_CODES = [
    *POSTAL_CODES,
    *["01000"] * 8,
    "1000",
    " 01037 ",
    "0",
    "99999",
    "01000.0",
    "S/N",
    "１０００",
    "1000\n",
    "",
    None,
]
RADII = [
    "10",
    "10",
    "1",
    "2.5",
    "0",
    "-0",
    " 5",
    "20",
    "700",
    "-1",
    "7,5",
    "NaN",
    "1e1",
    ".5",
    "",
    " ",
    None,
]
MONTHS = [
    "2010-01",
    "2013-12",
    "2013-06",
    "2014-02",
    "2019-07",
    "2014-13",
    "2019 11",
    " 2019-07",
    "2019-07\n",
    None,
]
EMAILS = [
    "a@b.example",
    " A@B.EXAMPLE ",
    'c,"d"@e.example',
    "@e.example",
    "a@b@c",
    "a b@c.example",
    "",
    None,
]
INVALID_COORDINATES = [
    (None, LON),
    (math.nan, LON),
    (LAT, math.inf),
    (LON, LAT),
    (LAT, -LON),
    (0.0, 0.0),
    (86.0, 180.0),
]
INVALID_GEOMETRIES = [
    *(None, b"", make_wkb_point(X, Y)[:13], b"\x02" + make_wkb_point(X, Y)[1:]),
    *(
        make_wkb_point(math.nan, math.nan),
        make_wkb_point(2e8, Y),
        make_wkb_point(-1500.5, 0),
    ),
]
WKT_POINTS = [
    *(
        f"POINT ({X} {Y})",
        " point( 2.5E+06  8e5 ) ",
        "POINT (+1 -2)",
        "POINT EMPTY",
        "POINT (1, 2)",
        "POINT (1 2 3)",
    ),
    *(
        "POINT (1e9 2)",
        "POINT (1. 2)",
        "POINT (1 2)\n",
        "LINESTRING (1 2, 3 4)",
        "",
        None,
    ),
]
OTHER_PATHS = [
    *(
        "/",
        "/?a=1",
        "/dashboard",
        "/Dashboard",
        "/contacto",
        "/%63ontacto",
        "/contacto/",
        "",
        None,
    ),
    *(
        "/get_actividades/01000/10",
        "/get_actividades/01000/10/a%2Fb",
        "/get_actividades/01000%2F10/cafe?x=/",
    ),
    *(
        "/get_actividades/01000/10/100%",
        "/get_actividades/01000/10/a+b%2",
        "/get_actividades/01000/10/caf%E9",
    ),
    *(
        "/get_actividades/01000/10/%2541",
        "/get_actividades/01000/10/%ef%bf%bd",
        "/get_actividades/01000/10/sol%0A",
    ),
]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_establishment(rng: random.Random, estab_id: int | None) -> dict:
    grid_spacing_m = rng.choice([0, 7, 7, 33, 33, 400, 3100])
    east, north = (grid_spacing_m * rng.randint(-6, 6) for _ in "xy")
    lat = LAT + north / 110_700
    lon = LON + east / 105_000
    if grid_spacing_m:
        lat += rng.uniform(0, 1e-5)
    if rng.random() < 0.12:
        lat, lon = rng.choice(INVALID_COORDINATES)
    return {
        "estab_id": estab_id,
        "clee": rng.choice([f"K{estab_id}", None]),
        "nom_estab": rng.choice(NAMES + NAMES[:9]),
        "raz_social": rng.choice([*OWNERS, f"Dueño {estab_id}"]),
        "codigo_act": rng.choice(ACTIVITIES),
        "nombre_act": rng.choice(["Cafés", "CAFES", None]),
        "per_ocu": rng.choice([*STAFF_BANDS, "0 A 5 PERSONAS", "", None]),
        "cod_postal": rng.choice(RAW_POSTAL_CODES),
        "cve_ent": rng.choice([9, 9, 9, 15, 15, 14, 3]),
        "cve_mun": rng.choice([*range(1, 9), 63, 64, 570, -1, None]),
        "correoelec": rng.choice(EMAILS),
        "latitud": lat,
        "longitud": lon,
        "fecha_alta": rng.choice(MONTHS),
        "geometry": (
            rng.choice(INVALID_GEOMETRIES)
            if rng.random() < 0.12
            else make_wkb_point(X + east, Y + north, rng.random() < 0.7)
        ),
    }


def _random_settlement(rng: random.Random) -> dict:
    lat = LAT + rng.gauss(0, 0.06)
    lon = LON + rng.gauss(0, 0.06)
    state = rng.choice(
        ["09" if lat < LAT + 0.04 else "15"] * 6 + ["9 ", "14", "ND", None]
    )
    if rng.random() < 0.2:
        lat, lon = rng.choice([*INVALID_COORDINATES[:4], (LAT, LON)])
    name = rng.choice(NAMES)
    state_name = rng.choice(["Norte", "Sur", "", None])
    return make_settlement(
        rng.choice(RAW_POSTAL_CODES),
        lat,
        lon,
        state,
        d_asenta=name,
        d_estado=state_name,
        c_mnpio="003",
    )


def _random_log_entry(rng: random.Random, log_id: int) -> dict:
    segments = (
        quote(rng.choice(options) or "", safe="")
        for options in (RAW_POSTAL_CODES, RADII, TERMS)
    )
    path = (
        rng.choice(OTHER_PATHS)
        if rng.random() < 0.3
        else "/get_actividades/" + "/".join(segments)
    )
    minute = 10 * rng.randrange(40) + rng.choice([0, 4 * 1440 - 200, 20 * 1440])
    row = make_log_entry(
        log_id,
        minute,
        path,
        rng.choice([1, 1, 2, 3, 4, None]),
        rng.choice([0, 0, 0, 60, 61, 30_000]),
    )
    return {**row, "requested_at": None} if rng.random() < 0.05 else row


def _random_update(rng: random.Random, update_id: int) -> dict:
    estab_id = rng.choice(
        [7, rng.randrange(-5, 40), rng.randrange(700), rng.randrange(700)]
    )
    row = {
        **_random_establishment(rng, estab_id),
        **update(update_id, estab_id, "close", 1440 * 30 * rng.randrange(8)),
        "change_type": rng.choice(
            ["open", "open", "modify", "modify", "close", "close", "Close", None]
        ),
        "geometry_wkt": rng.choice(WKT_POINTS),
        "received_at": timestamp_at(rng.randrange(1000)),
    }
    return (
        {**row, rng.choice(["estab_id", "changed_at", "cve_ent"]): None}
        if rng.random() < 0.15
        else row
    )


def _random_csv_line(rng: random.Random, record: dict) -> str | None:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\n') or rng.random() < 0.2
            else text
        )

    if rng.random() < 0.4:
        changed_field = rng.choice(RECORD_FIELDS[1:])
        record = {**record, changed_field: _random_establishment(rng, 0)[changed_field]}
    record = {
        **record,
        "cve_ent": rng.choice([15] * 8 + ["03", " 15", "33", "0", "", "x"]),
    }
    line = ",".join(format_field(record[name]) for name in RECORD_FIELDS)
    header = ",".join(RECORD_FIELDS)
    malformed_lines = [None, "", "  ", header, "\ufeff" + header]
    malformed_lines += [line[:25], line + ",x", line + '"', " " + line, "9" * 18 + line]
    return (
        rng.choice([*malformed_lines, "00" + line, line.replace(",", ";")])
        if rng.random() < 0.25
        else line
    )


def write(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    records = [_random_establishment(rng, estab_id) for estab_id in range(-3, 600)]
    download_records = rng.choices(records, k=200) + [
        _random_establishment(rng, estab_id) for estab_id in range(900, 930)
    ]
    return write_tables(
        data_dir,
        establishments=_with_duplicates(rng, records),
        postal_catalog=_with_duplicates(
            rng, [_random_settlement(rng) for _ in range(70)]
        ),
        search_requests=[
            request(request_id, *map(rng.choice, (RAW_POSTAL_CODES, RADII, TERMS)))
            for request_id in range(150)
        ],
        search_log=_with_duplicates(
            rng, [_random_log_entry(rng, log_id) for log_id in range(400)]
        ),
        directory_updates=_with_duplicates(
            rng, [_random_update(rng, update_id) for update_id in range(400)]
        ),
        directory_download=[
            {
                "line_id": line_id,
                "file_name": rng.choice(["15_1.csv", "15_2.csv"]),
                "raw_line": _random_csv_line(rng, record),
            }
            for line_id, record in enumerate(download_records)
        ],
    )
