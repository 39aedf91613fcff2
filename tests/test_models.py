"""Test model and heuristic outputs using held-out accuracy and expected invariants."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    LAT,
    LON,
    make_log_entry,
    frame,
    make_settlement,
    make_establishment,
    collect_sorted_tuples,
)
from tianguis.plans.markets.territories import assign_sales_territories
from tianguis.plans.models import businesses
from tianguis.plans.vocabulary.words import find_related_words
from tianguis.sources.tables import Tables


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_classifier_ignores_held_out_labels_and_predicts_for_every_nonblank_name(spark):
    rows = [
        make_establishment(1, "Café Sol", "cafe"),
        make_establishment(2, "Pan Sol", "bread"),
        make_establishment(3, "Pan Luna", "bread"),
    ]
    rows += [
        make_establishment(5, "CAFE", "leak"),
        make_establishment(10, "cafe\u0301", "leak"),
        make_establishment(15, "???", "leak"),
    ]
    rows += [make_establishment(4, " ", "cafe"), make_establishment(6, "Nuevo", None)]
    predictions_df = businesses.classify_activities(
        frame(spark, "establishments", rows * 2)
    )
    expected = {
        1: "cafe",
        2: "bread",
        3: "bread",
        5: "cafe",
        6: "bread",
        10: "cafe",
        15: "bread",
    }
    assert collect_sorted_tuples(predictions_df, "estab_id", "predicted_act") == list(
        expected.items()
    )


def test_size_model_ignores_held_out_labels(spark):
    def predict_probabilities(held_out_band):
        size_bands = {
            key: "11 a 30 personas" if key % 3 == 0 else "0 a 5 personas"
            for key in range(60)
        }
        size_bands |= dict.fromkeys(range(0, 60, 5), held_out_band)
        rows = [
            make_establishment(key, activity=str(key % 6), per_ocu=band)
            for key, band in size_bands.items()
        ]
        directory_df = frame(
            spark, "establishments", [*rows, {"estab_id": 61, "cve_ent": 1}]
        )
        return [
            p
            for _, p in collect_sorted_tuples(
                businesses.predict_large_businesses(directory_df), "estab_id", "p_large"
            )
        ]

    assert predict_probabilities("0 a 5 personas") == pytest.approx(
        predict_probabilities("251 y más personas")
    )


def test_related_words_share_an_activity_code(spark):
    words_by_activity = {
        "460411": ["Farmacia", "Botica"],
        "720514": ["Tacos", "Taquería"],
        "810211": ["Estética"],
    }
    names = [
        (f"{word} Sol", code)
        for code, words in words_by_activity.items()
        for word in words
        for _ in range(24)
    ]
    names += [("Droguería", "460411")] * 20 + [
        ("Frmacia", "460411"),
        (None, "1"),
        ("Botica", None),
    ]
    rows = [
        make_establishment(key, *name, raz_social=f"Owner {key}")
        for key, name in enumerate(names)
    ]
    rows += [
        make_establishment(
            -key, f"Marcazul {'!' * key}", "460411", raz_social="One chain"
        )
        for key in range(1, 200)
    ]
    terms = [
        "farmacia",
        "FARMACIA%20sol",
        "taquer%C3%ADa",
        "estetica",
        "zzz",
        "frmacia",
    ]
    log = [
        make_log_entry(key, 0, f"/get_actividades/1/1/{term}")
        for key, term in enumerate(terms)
    ]
    result_df = find_related_words(
        frame(spark, "establishments", rows * 5),
        frame(spark, "search_log", log * 2),
        k=2,
    )
    assert collect_sorted_tuples(result_df.drop("similarity")) == [
        ("ESTETICA", 1, "no_other_word", None, None, "810211", None),
        ("FARMACIA", 2, "ok", 1, "BOTICA", "460411", 24),
        ("FARMACIA", 2, "ok", 2, "DROGUERIA", "460411", 20),
        ("FRMACIA", 1, "ok", 1, "BOTICA", "460411", 24),
        ("FRMACIA", 1, "ok", 2, "FARMACIA", "460411", 24),
        ("SOL", 1, "ambiguous", 1, "BOTICA", "460411", 24),
        ("SOL", 1, "ambiguous", 2, "FARMACIA", "460411", 24),
        ("TAQUERIA", 1, "ok", 1, "TACOS", "720514", 24),
        ("ZZZ", 1, "not_in_names", None, None, None, None),
    ]


def test_known_synonyms_rank_first(spark, large_tables):
    tables = Tables(spark, large_tables)
    top_matches = dict(
        collect_sorted_tuples(
            find_related_words(tables.directory, tables.log, k=1),
            "word",
            "related_word",
        )
    )
    assert (top_matches["CAFE"], top_matches["FARMACIA"]) == ("CAFETERIA", "BOTICA")
    assert top_matches["CAFFE"] in ("CAFE", "CAFETERIA") and top_matches["TCOS"] in (
        "TACOS",
        "TAQUERIA",
        "ANTOJITOS",
    )


@pytest.mark.parametrize("per_state", [3, 4])
def test_territories_are_balanced_and_linearly_separable(spark, per_state):
    rng = random.Random(0)
    centroids = {
        code: (LAT + rng.uniform(0, 0.3), LON + rng.uniform(0, 0.5))
        for code in range(1, 301)
    }
    catalog = [
        make_settlement(str(code), *centroid) for code, centroid in centroids.items()
    ] * 2
    catalog += [
        make_settlement("301", lat=None),
        make_settlement("S/C"),
        make_settlement("500", state="ND"),
    ]
    catalog += [
        make_settlement("900", state="15"),
        make_settlement("901", lat=0.0, state="15"),
    ]
    codes = [
        code
        for code, (lat, _) in centroids.items()
        for _ in range(9 if lat < LAT + 0.05 else 1)
    ]
    directory_df = frame(
        spark,
        "establishments",
        [make_establishment(key, postal=str(code)) for key, code in enumerate(codes)]
        * 2,
    )

    result_pdf = assign_sales_territories(
        directory_df, frame(spark, "postal_catalog", catalog), per_state
    ).toPandas()
    assert sorted(result_pdf.postal_code) == [*range(1, 302), 900, 901]
    assert sorted(result_pdf[result_pdf.state == 15].territory) == [1, 2]
    result_pdf = result_pdf[result_pdf.postal_code <= 300]
    territory_sizes = result_pdf.groupby("territory").n_establishments.sum()
    assert list(territory_sizes.index) == list(range(1, per_state + 1))
    assert territory_sizes.to_list() == pytest.approx(
        [len(codes) / per_state] * per_state, abs=9
    )

    angles = np.linspace(0, 2 * np.pi, 20_000)
    territories = [
        np.array([centroids[code] for code in codes])
        for _, codes in result_pdf.groupby("territory").postal_code
    ]
    projections = [points @ [np.cos(angles), np.sin(angles)] for points in territories]
    for a, b in itertools.combinations(projections, 2):
        assert (a.max(axis=0) < b.min(axis=0) + 1e-3).any()
