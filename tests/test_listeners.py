"""Tests for item co-occurrence and leave-one-out predictions against brute-force references."""

import random
from collections import Counter
from itertools import permutations
from math import sqrt

import numpy as np
import pytest
from pytest import approx

from soundshelf.operators import companions
from soundshelf.operators.companions import top_cooccurring_items
from soundshelf.operators.regression import predict_leave_one_out
from soundshelf.plans import listeners
from soundshelf.runtime import create_small_df
from soundshelf.schema import CORRELATED_FEATURES
from tests.brute_force import is_finite
from tests.compare import assert_same_rows, collect_rows
from tests.tables import read_rows, song, write_tables


def reference_cooccurrences(lists: list[set]) -> list[tuple]:
    item_counts = Counter(id_ for members in lists for id_ in members)
    candidates_by_seed = {}
    for (seed, id_), n in Counter(
        p for ids in lists for p in permutations(ids, 2)
    ).items():
        similarity = n / sqrt(item_counts[seed] * item_counts[id_])
        candidates_by_seed.setdefault(seed, []).append(
            (-round(similarity, 9), id_, n, similarity)
        )
    return [
        (seed, rank, *candidate[1:])
        for seed, candidates in candidates_by_seed.items()
        for rank, candidate in enumerate(sorted(candidates)[:5], start=1)
    ]


def reference_predictions(points: np.ndarray, targets: list) -> list[float | None]:
    design = np.column_stack(
        [np.ones(len(points)), points / np.abs(points).max(axis=0)]
    )
    predictions = []
    for test_index, point in enumerate(design):
        train_indices = [
            n
            for n, target in enumerate(targets)
            if target is not None and n != test_index
        ]
        x_train = design[train_indices]
        x_with_test = design[[*train_indices, test_index]]
        is_underdetermined = not train_indices or np.linalg.matrix_rank(
            x_with_test
        ) > np.linalg.matrix_rank(x_train)
        y_train = np.array([targets[n] for n in train_indices], float)
        predictions.append(
            None if is_underdetermined else point @ np.linalg.lstsq(x_train, y_train)[0]
        )
    return predictions


@pytest.mark.parametrize("long_list", [3, 100])
def test_long_list_cooccurrence_is_exact_without_generating_all_pairs(
    spark, monkeypatch, long_list
):
    rng = random.Random(0)
    ids = [f"s{n}" for n in range(900)]
    lists = [{"hit", *rng.sample(ids, rng.randrange(5))} for _ in range(300)]
    lists += [set(ids[:600]), set(ids[500:]), {"alone"}]
    top_n_inputs = []
    original_top_n = companions.top_n_per_group
    monkeypatch.setattr(
        companions,
        "top_n_per_group",
        lambda *args: top_n_inputs.append(args[0]) or original_top_n(*args),
    )
    rows = [(list_id, id_) for list_id, members in enumerate(lists) for id_ in members]
    members = create_small_df(spark, rows, "list_id long, id string")
    assert_same_rows(
        top_cooccurring_items(members, long_list=long_list),
        reference_cooccurrences(lists),
    )
    assert long_list < 100 or top_n_inputs[-1].count() < (600**2 + 400**2) / 6


def test_predict_popularity_matches_leave_one_out_refit(spark, little_dir, out):
    songs = {row["id"]: row for row in read_rows(little_dir, "songs") if row["year"]}
    songs = [row for _, row in sorted(songs.items())]
    valid_songs = [
        row for row in songs if all(is_finite(row[f]) for f in CORRELATED_FEATURES)
    ]
    points = np.array([[s[f] for f in CORRELATED_FEATURES] for s in valid_songs], float)
    targets = [s["popularity"] for s in valid_songs]
    actual = sorted(
        collect_rows(listeners.predict_popularity(spark, little_dir, output_dir=out))
    )
    assert [row[:2] for row in actual] == [
        (s["id"], s["popularity"]) for s in valid_songs
    ]
    expected = reference_predictions(points, targets)
    assert [row[2] for row in actual] == approx(expected, rel=1e-8)
    errors = np.array(expected) - np.array(targets, float)
    assert list({row[3] for row in actual}) == [approx(np.sqrt(np.nanmean(errors**2)))]

    train_mask = ~np.isnan(errors)
    design = np.column_stack([np.ones(len(points)), points])[train_mask]
    weights = np.linalg.lstsq(design, np.array(targets, float)[train_mask])[0]
    saved_weights = dict(collect_rows(spark.read.parquet(f"{out}/popularity_model")))
    assert saved_weights == approx(
        dict(zip(["intercept", *CORRELATED_FEATURES], weights)), rel=1e-6
    )


def test_leave_one_out_handles_collinear_and_near_constant_features_at_any_scale(spark):
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 50, (2, 40)).astype(float)
    # The last two features are constant except in one training row and one unlabelled row.
    points = np.column_stack([a, b, a - 3 * b, np.eye(40)[0], 0.1 + np.eye(40)[39]])
    points[38, 2] += 1
    points[1, :3] *= 1e4
    targets = [*rng.normal(size=36).tolist(), None, None, None, None]
    expected = reference_predictions(points, targets)
    assert [n for n, value in enumerate(expected) if value is None] == [0, 38, 39]
    for scale in (1, np.array([1e-9, 1e12, 1, 1e-20, 7])):
        rows = [
            (n, *point, targets[n]) for n, point in enumerate((points * scale).tolist())
        ]
        df = create_small_df(
            spark, rows, "id int, " + ", ".join(f"{c} double" for c in "abcdey")
        )
        predictions_df = predict_leave_one_out(df, list("abcde"), "y")[0]
        expected_approx = [value and approx(value, rel=1e-6) for value in expected]
        assert [
            row[2] for row in sorted(collect_rows(predictions_df))
        ] == expected_approx


@pytest.mark.parametrize(
    ("popularities", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([7, None], [None, 7.0]),
        ([2, 4, None], [4.0, 2.0, 3.0]),
    ],
)
def test_predict_popularity_handles_insufficient_training_data(
    spark, tmp_path, popularities, expected
):
    songs = [song(str(n), popularity=value) for n, value in enumerate(popularities)]
    predictions_df = listeners.predict_popularity(
        spark, write_tables(tmp_path, songs=songs)
    )
    rmse = 2.0 if len(songs) == 3 else None
    assert_same_rows(
        predictions_df,
        [(s["id"], s["popularity"], e, rmse) for s, e in zip(songs, expected)],
    )
