"""Compare jobs with plain Python references that share no logic with the jobs or their SQL.

The inputs are the edge-case tables, which contain many ties, duplicates, nulls and boundary values.
"""

from collections import Counter, defaultdict
from itertools import product
from statistics import correlation, fmean

import numpy as np
import pytest

from soundshelf.jobs import JOBS
from soundshelf.schema import (
    AUDIO_FEATURES,
    GENRE_FEATURES,
    MODEL_FEATURES,
    TRACK_FEATURES,
)
from tests.brute_force import Catalog, apply_updates, finite_values, is_finite
from tests.compare import assert_same_rows
from tests.tables import SCHEMAS, read_rows

REFERENCE_JOBS = {}


def answer(function):
    REFERENCE_JOBS[function.__name__] = function
    return function


class InputTables:
    """The input tables as lists of rows. Complete songs also have the vectors ``raw`` and ``z``."""

    def __init__(self, input_dir: str):
        for name in SCHEMAS.keys() - {"song_files"}:
            setattr(self, name, read_rows(input_dir, name))
        self.by_id = {song["id"]: song for song in self.songs}
        self.complete = with_vectors(self.songs)
        self.shelves = grouped(self.complete, "cluster_shelf")
        requested_ids = {row["song_id"] for row in self.song_requests}
        self.seeds = [song for song in self.complete if song["id"] in requested_ids]


def with_vectors(songs: list[dict]) -> list[dict]:
    catalog = Catalog.of(songs)
    rows = zip(catalog.rows, catalog.raw, catalog.zscores())
    return [dict(row, raw=raw, z=z) for row, raw, z in rows]


def grouped(rows, key: str, keep_null: bool = False) -> dict:
    groups = defaultdict(list)
    for row in rows:
        if keep_null or row[key] is not None:
            groups[row[key]].append(row)
    return dict(groups)


def nearest(
    seed: dict, songs: list[dict], n: int | None = 5, vector=lambda s: s["raw"]
) -> list:
    scored = [
        dict(song, gap=np.linalg.norm(vector(song) - vector(seed))) for song in songs
    ]
    candidates = [song for song in scored if song["id"] != seed["id"]]
    return sorted(candidates, key=lambda song: (round(song["gap"], 9), song["id"]))[:n]


def precision(seed: dict, songs: list[dict], percent: int = 10) -> float:
    target = seed["popularity"]
    return fmean(
        [100 * abs(song["popularity"] - target) <= percent * target for song in songs]
        or [0]
    )


def to_recommendation_rows(seed: dict, songs: list[dict]) -> list[tuple]:
    ranked = enumerate(songs, start=1)
    return [
        (seed["id"], rank, s["id"], s["name"], s["artists"], s["gap"])
        for rank, s in ranked
    ]


def decade(song: dict) -> str | None:
    return None if song["year"] is None else f"{song['year'] // 10 * 10}s"


@answer
def ambiguous_names(t):
    for name, songs in grouped(t.by_id.values(), "name").items():
        popularities = [
            song["popularity"] for song in songs if song["popularity"] is not None
        ]
        min_max = min(popularities, default=None), max(popularities, default=None)
        request_ids = {
            row["request_id"] for row in t.song_requests if row["song_name"] == name
        }
        if len(songs) > 1:
            yield name, len(songs), len(grouped(songs, "artists")), *min_max, len(
                request_ids
            )


@answer
def chance_precision(t):
    rated_songs = [song for song in t.by_id.values() if song["popularity"] is not None]
    for cluster in grouped(rated_songs, "cluster_shelf").values():
        for song in cluster:
            baseline = precision(
                song, [other for other in cluster if other is not song]
            )
            yield song["id"], len(cluster) - 1, round(
                baseline * (len(cluster) - 1)
            ), baseline


@answer
def cluster_exemplars(t):
    for label, cluster in t.shelves.items():
        centroid = {"id": label, "z": np.mean([song["z"] for song in cluster], axis=0)}
        yield from to_recommendation_rows(
            centroid, nearest(centroid, cluster, vector=lambda song: song["z"])
        )


@answer
def cluster_search_recall(t):
    for label, cluster in t.shelves.items():
        relevant, retrieved = (
            {
                (seed["id"], song["id"])
                for seed in cluster
                for song in nearest(seed, candidates)
            }
            for candidates in (t.complete, cluster)
        )
        yield label, len(cluster), len(relevant), len(relevant & retrieved), len(
            relevant & retrieved
        ) / len(relevant)


@answer
def count_by_decade(t):
    return Counter(map(decade, t.songs)).items()


@answer
def evaluate_against_picks(t):
    complete_by_id = {song["id"]: song for song in t.complete}
    for list_id, (row, *_) in grouped(t.pick_lists, "list_id").items():
        seed = complete_by_id.get(row["input_song_id"])
        if seed and seed["cluster_shelf"] is not None:
            picked_ids = {pick["id"] for pick in row["picks"] or [] if pick}
            target_ids = picked_ids & complete_by_id.keys() - {seed["id"]}
            ranked = to_recommendation_rows(
                seed, nearest(seed, t.shelves[seed["cluster_shelf"]], None)
            )
            ranks = [rank for _, rank, id_, *_ in ranked if id_ in target_ids]
            hits = sum(rank <= 5 for rank in ranks)
            recall = hits / len(target_ids) if target_ids else None
            yield list_id, len(target_ids), len(ranks), hits, min(
                ranks, default=None
            ), recall


@answer
def evaluate_random_seeds(t):
    for label, cluster in t.shelves.items():
        for seed in cluster:
            neighbours = nearest(seed, cluster)
            ids = [song["id"] for song in neighbours]
            yield seed["id"], label, seed["popularity"], ids, precision(
                seed, neighbours
            )


@answer
def lookup_requested_songs(t):
    for request_id, song_id in {
        (row["request_id"], row["song_id"]) for row in t.song_requests
    }:
        song = t.by_id.get(song_id, {})
        details = map(song.get, ("name", "artists", "popularity", "cluster_shelf"))
        if song_id is not None:
            yield request_id, song_id, bool(song), *details


@answer
def nearest_genre(t):
    def get_audio_vectors(rows, key):
        valid_rows = (
            row for row in rows if all(is_finite(row[name]) for name in AUDIO_FEATURES)
        )
        return {
            row[key]: np.array([row[name] for name in AUDIO_FEATURES])
            for row in valid_rows
        }

    songs = get_audio_vectors(t.songs, "id")
    genres = get_audio_vectors(t.genre_profiles, "genres")
    ranges = np.ptp(list(songs.values()), axis=0)
    for id_, vector in songs.items():
        distances = {
            label: np.linalg.norm((vector - other) / ranges)
            for label, other in genres.items()
        }
        label = min(distances, key=lambda label: (round(distances[label], 9), label))
        yield id_, label, distances[label]


@answer
def neighbours_of_new_songs(t):
    for seed in with_vectors(apply_updates([], t.song_updates)):
        if seed["id"] not in t.by_id:
            yield from to_recommendation_rows(seed, nearest(seed, t.complete))


@answer
def picked_songs(t):
    picks = [pick for row in t.pick_lists for pick in row["picks"] or [] if pick]
    picks_by_id = grouped(picks, "id")
    picks_by_name = grouped(picks, "name")
    for song in t.songs:
        if any(
            match_flags := (song["id"] in picks_by_id, song["name"] in picks_by_name)
        ):
            yield song["id"], song["name"], song["popularity"], *match_flags


@answer
def popularity_correlations_by_decade(t):
    songs_by_decade = grouped(
        (dict(song, decade=decade(song)) for song in t.songs), "decade"
    )
    for (label, songs), feature in product(songs_by_decade.items(), TRACK_FEATURES):
        pairs = [(song[feature], song["popularity"]) for song in songs]
        pairs = [pair for pair in pairs if all(map(is_finite, pair))]
        has_variance = pairs and all(len(set(column)) > 1 for column in zip(*pairs))
        yield label, feature, len(pairs), (
            correlation(*zip(*pairs)) if has_variance else None
        )


@answer
def precision_by_cluster(t):
    for label, cluster in t.shelves.items():
        precisions = [precision(seed, nearest(seed, cluster)) for seed in cluster]
        yield label, len(precisions), fmean(precisions), precisions.count(
            0
        ), precisions.count(1)


@answer
def precision_by_feature_set(t):
    for scaling, with_popularity in product(("raw", "z"), (False, True)):
        mask = [with_popularity or name != "popularity" for name in MODEL_FEATURES]
        rankings = [
            nearest(seed, t.complete, vector=lambda s: s[scaling][mask])
            for seed in t.seeds
        ]
        yield scaling == "z", with_popularity, len(rankings), fmean(
            map(precision, t.seeds, rankings)
        )


@answer
def precision_grid(t):
    rankings = [
        (seed, nearest(seed, cluster, 20))
        for cluster in t.shelves.values()
        for seed in cluster
    ]
    for k, percent in product((1, 5, 10, 20), (5, 10, 20)):
        precisions = [
            precision(seed, neighbours[:k], percent) for seed, neighbours in rankings
        ]
        yield k, percent, len(rankings), fmean(precisions)


@answer
def recommend_by_cosine(t):
    for seed in t.seeds:
        candidates = [
            song
            for song in t.shelves.get(seed["cluster_shelf"], [])
            if song is not seed
        ]
        unit_vector = seed["z"] / np.linalg.norm(seed["z"])
        scored = [
            dict(song, gap=unit_vector @ song["z"] / np.linalg.norm(song["z"]))
            for song in candidates
        ]
        yield from to_recommendation_rows(
            seed, sorted(scored, key=lambda s: (-round(s["gap"], 9), s["id"]))[:5]
        )


@answer
def recommend_standardized(t):
    for seed in t.seeds:
        yield from to_recommendation_rows(
            seed, nearest(seed, t.complete, vector=lambda song: song["z"])
        )


@answer
def recommendation_exposure(t):
    exposure = Counter(
        song["id"] for seed in t.complete for song in nearest(seed, t.complete)
    )
    for artists, songs in grouped(t.complete, "artists", keep_null=True).items():
        counts = [exposure[song["id"]] for song in songs]
        yield artists, len(counts), counts.count(0), sum(counts), max(counts)


@answer
def top_genre_features(t):
    def popularity_sort_key(row):
        return (-row["popularity"] if is_finite(row["popularity"]) else np.inf), row[
            "genres"
        ]

    top_genres = enumerate(
        sorted(t.genre_profiles, key=popularity_sort_key)[:10], start=1
    )
    for (rank, row), feature in product(top_genres, GENRE_FEATURES):
        values = finite_values(t.genre_profiles, feature)
        value = row[feature]
        p05, q1, q3, p95 = np.quantile(values, [0.05, 0.25, 0.75, 0.95])
        if is_finite(value):
            iqr_margin = 1.5 * (q3 - q1)
            value = (
                p05
                if value < q1 - iqr_margin
                else p95 if value > q3 + iqr_margin else value
            )
        scaled = (value - values.min()) / np.ptp(values) if is_finite(value) else None
        yield rank, row["genres"], row["popularity"], feature, scaled


@answer
def yearly_means_against_profiles(t):
    songs = grouped(t.songs, "year")
    profiles = grouped(t.year_profiles, "year")
    for year, feature in product(songs.keys() | profiles.keys(), AUDIO_FEATURES):
        song_values, profile_values = (
            finite_values(rows.get(year, []), feature) for rows in (songs, profiles)
        )
        song_mean, profile_mean = (
            values.mean() if len(values) else None
            for values in (song_values, profile_values)
        )
        difference = (
            None if None in (song_mean, profile_mean) else song_mean - profile_mean
        )
        yield year, feature, len(song_values), song_mean, profile_mean, difference


@pytest.mark.parametrize("name", REFERENCE_JOBS)
def test_job_matches_python_reference(spark, awkward_dir, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), REFERENCE_JOBS[name](InputTables(awkward_dir))
    )
