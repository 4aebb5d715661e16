"""Test recommendation and scoring on a catalog small enough to verify by hand."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pytest

from soundshelf.operators import recommend
from soundshelf.plans import evaluation
from soundshelf.sources.tables import read_table
from tests.brute_force import Catalog
from tests.compare import assert_same_rows, explain_plan
from tests.tables import make_pick_list, make_request, song, write_tables

# Synthetic songs with the same audio features except duration: id, name, cluster, duration, popularity.
SONGS = [
    ("a", "Alpha", 1, 0, 50),
    ("b", "Beta", 1, 1000, 55),
    ("c", "Gamma", 1, 3000, 45),
    ("d", "Delta", 1, 7000, 56),
    ("e", "Beta", 2, 2100, 10),
    ("f", "alpha", 2, 20000, 0),
    ("g", "Twin", 2, 20000, 0),
    ("h", "Loose", None, 90000, 1),
    ("i", "Broken", 1, None, None),
    ("j", "Alone", 3, 99000, 1),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    columns = ("name", "cluster_shelf", "duration_ms", "popularity")
    audio_features = {"valence": 0.25, "energy": 0.75}
    requests = [{"song_id": id_} for id_ in ("a", "a", "g", "h", "i", "A")]
    requests += [
        {"song_name": name, "comparison": "Valence vs Energy"}
        for name in ("Alpha", "None")
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        songs=[
            song(id_, **audio_features, **dict(zip(columns, values)))
            for id_, *values in SONGS
        ],
        song_requests=[make_request(n, **values) for n, values in enumerate(requests)],
        pick_lists=[
            make_pick_list(
                1, "a", [("b", "Beta"), ("b", None), ("c", None), ("d", None)]
            ),
            make_pick_list(2, "a", [("unknown", "None")]),
            make_pick_list(3, "unknown", [("b", "Beta")]),
            make_pick_list(4, "a", [("b", "Beta"), ("i", "Broken")]),
            make_pick_list(5, "g", [("f", "alpha"), ("h", "Loose")]),
        ],
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (evaluation.evaluate_random_song, "EqualTo(cluster_shelf,"),
    ],
)
def test_cluster_filter_is_pushed_down_for_few_seeds(spark, medium_dir, job, pushed):
    song_id_by_cluster = {
        row["cluster_shelf"]: row["id"] for row in Catalog.read(medium_dir).rows
    }
    options = (
        {"song_ids": [song_id_by_cluster[2], song_id_by_cluster[5]]}
        if "In(" in pushed
        else {}
    )
    plans = []
    original_search = recommend.nearest_neighbours

    def search_spy(seeds, candidates, *args, **kwargs):
        plans.append(explain_plan(candidates))
        return original_search(seeds, candidates, *args, **kwargs)

    with patch.object(recommend, "nearest_neighbours", search_spy):
        assert not job(spark, medium_dir, **options).isEmpty()
    (plan,) = plans
    assert pushed in plan.partition("PushedFilters")[2].splitlines()[0]
    assert "Exchange" not in plan and "year" not in plan


def test_details_joined_after_search_match_passthrough_columns(spark, tiny_dir):
    songs_df = read_table(spark, tiny_dir, "songs").filter("id != 'i'")
    detail_cols = ["name", "popularity"]
    expected = sorted(
        recommend.recommend_within_cluster(
            songs_df, songs_df, "cluster_shelf", show=detail_cols
        ).collect()
    )
    recommendations_df = recommend.recommend_within_cluster(
        songs_df, songs_df, "cluster_shelf"
    )
    actual = sorted(
        recommend.with_details(
            recommendations_df, songs_df.union(songs_df), detail_cols
        ).collect()
    )
    assert [row.neighbours for row in actual] == [row.neighbours for row in expected]
    assert (actual[-1].id, actual[-1].neighbours) == ("j", [])


def test_precision_at_k_by_id_and_by_name(spark, tiny_dir):
    expected_by_id = [
        (1, 3, 2 / 3),
        (2, 0, 0.0),
        (3, 1, None),
        (4, 2, None),
        (5, 2, 0.5),
    ]
    assert_same_rows(evaluation.precision_at_k(spark, tiny_dir), expected_by_id)
    expected_by_name = [
        (1, 2, 0.5),
        (2, 0, None),
        (3, 2, None),
        (4, 3, None),
        (5, 2, 0.5),
    ]
    assert_same_rows(
        evaluation.precision_at_k_by_name(spark, tiny_dir), expected_by_name
    )


def test_samples_only_songs_with_cluster_neighbours(spark, tiny_dir, out):
    scored_df = evaluation.evaluate_random_song(
        spark, tiny_dir, n_seeds=99, output_dir=out
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/drawn_songs").select("id"), zip("abcdefg")
    )
    assert_same_rows(
        scored_df.filter("seed_id = 'a'").select("precision_at_k"), [(2 / 3,)] * 3
    )
