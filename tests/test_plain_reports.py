"""Compare profiling, cleaning and monitoring jobs with independent plain Python references.

The inputs are the edge-case tables, which contain nulls, NaN, infinities and duplicates, with one
feature set to a constant.
"""

from math import isnan
from statistics import correlation, fmean, quantiles, stdev

import pytest

from soundshelf.jobs import JOBS
from soundshelf.schema import (
    AUDIO_FEATURES,
    CORRELATED_FEATURES,
    MODEL_FEATURES,
    TREND_FEATURES,
)
from tests.brute_force import is_finite
from tests.compare import assert_same_rows
from tests.tables import SCHEMAS, read_rows, write_tables
from tests.test_plain_answers import grouped

TABLE_KEYS = {"songs": "id", "year_profiles": "year", "genre_profiles": "genres"}
TYPES = {"string": "string", "int32": "int", "int64": "bigint", "double": "double"}
REFERENCE_REPORTS = {}


def report(function):
    REFERENCE_REPORTS[function.__name__] = function
    return function


def finite_floats(rows: list[dict], name: str) -> list[float]:
    return [float(row[name]) for row in rows if is_finite(row[name])]


def deduplicate_by_key(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def percentiles(values: list[float], *percents: int) -> list[float]:
    cut_points = (
        quantiles(values, n=100, method="inclusive") if len(values) > 1 else values * 99
    )
    return [cut_points[percent - 1] for percent in percents]


def iqr_bounds(values: list[float]) -> tuple[float, float]:
    q1, q3 = percentiles(values, 25, 75)
    return q1 - 1.5 * (q3 - q1) - 1e-9, q3 + 1.5 * (q3 - q1) + 1e-9


def scaled(rows: list[dict], name: str) -> list[float | None]:
    low = min(finite_floats(rows, name))
    high = max(finite_floats(rows, name))
    values = (row[name] for row in rows)
    return [
        (x - low) / (high - low) if is_finite(x) and low < high else None
        for x in values
    ]


def prepared(rows: list[dict], name: str) -> list[float | None]:
    column = scaled(rows, name)
    if not (values := [x for x in column if x is not None]):
        return column
    (low, high), (p05, p95) = iqr_bounds(values), percentiles(values, 5, 95)
    return [
        x if x is None or low <= x <= high else p05 if x < low else p95 for x in column
    ]


@report
def table_profile(tables):
    for source in TABLE_KEYS:
        for position, (name, dtype) in enumerate(SCHEMAS[source].items(), start=1):
            column = [row[name] for row in tables[source]]
            n_missing = sum(
                x is None or isinstance(x, float) and isnan(x) for x in column
            )
            yield source, name, position, TYPES[str(dtype)], len(column), n_missing


@report
def summary_stats(tables):
    for source in TABLE_KEYS:
        for name in (
            name for name, dtype in SCHEMAS[source].items() if str(dtype) != "string"
        ):
            values = finite_floats(tables[source], name)
            q1, median, q3 = percentiles(values, 25, 50, 75)
            counts = len(values), len(tables[source]) - len(values)
            yield source, name, *counts, min(values), q1, median, fmean(
                values
            ), q3, max(values)


@report
def prepare_catalog(tables):
    for source, key in TABLE_KEYS.items():
        rows = tables[source]
        for row, *features in zip(
            rows, *(prepared(rows, name) for name in AUDIO_FEATURES)
        ):
            has_decade = source == "songs" and row["year"] is not None
            yield source, str(row[key]), *features, (
                f"{row['year'] // 10 * 10}s" if has_decade else None
            )


@report
def zscore_features(tables):
    columns = {name: finite_floats(tables["songs"], name) for name in MODEL_FEATURES}
    stats = [(name, fmean(values), stdev(values)) for name, values in columns.items()]
    for row in tables["songs"]:
        zscores = (
            (row[f] - m) / sd if sd and is_finite(row[f]) else None
            for f, m, sd in stats
        )
        yield row["id"], *zscores


@report
def tempo_before_after(tables):
    for label, transform in (("Original", scaled), ("Capped", prepared)):
        for row, value in zip(tables["songs"], transform(tables["songs"], "tempo")):
            yield row["id"], label, value


@report
def feature_trends(tables):
    for name in TREND_FEATURES:
        for row, value in zip(
            tables["year_profiles"], prepared(tables["year_profiles"], name)
        ):
            yield row["year"], name, value


@report
def explore_catalog(tables):
    songs, correlations = tables["songs"], {}
    for name in CORRELATED_FEATURES:
        column = (
            prepared(songs, name)
            if name in AUDIO_FEATURES
            else [row[name] for row in songs]
        )
        pairs = [
            pair
            for pair in zip(column, (s["popularity"] for s in songs))
            if None not in pair
        ]
        correlations[name] = correlation(*zip(*pairs)) if pairs else None
    ranked = sorted(
        correlations,
        key=lambda name: (
            correlations[name] is None,
            -abs(correlations[name] or 0),
            name,
        ),
    )
    return [
        (name, correlations[name], rank) for rank, name in enumerate(ranked, start=1)
    ]


@report
def cluster_feature_boxplots(tables):
    for cluster_id, songs in grouped(
        deduplicate_by_key(tables["songs"], "id"), "cluster_shelf"
    ).items():
        for name in MODEL_FEATURES:
            values = finite_floats(songs, name)
            low, high = iqr_bounds(values)
            inliers = [x for x in values if low <= x <= high]
            box_stats = min(inliers), *percentiles(values, 25, 50, 75), max(inliers)
            yield cluster_id, name, len(values), fmean(values), *box_stats, len(
                values
            ) - len(inliers)


@report
def stream_feature_drift(tables):
    updates = [
        dict(row, day=row["changed_at"].date()) for row in tables["song_updates"]
    ]
    updates_by_day = grouped(
        [
            row
            for row in deduplicate_by_key(updates, "update_id")
            if not row["withdrawn"]
        ],
        "day",
    )
    for name in MODEL_FEATURES:
        baseline = finite_floats(deduplicate_by_key(tables["songs"], "id"), name)
        for day, rows in updates_by_day.items():
            values = finite_floats(rows, name)
            drift = (
                (fmean(values) - fmean(baseline)) / stdev(baseline)
                if stdev(baseline)
                else None
            )
            yield day, name, len(values), fmean(values), min(values), max(values), drift


@report
def stream_daily_precision(tables):
    popularity = {song["id"]: song["popularity"] for song in tables["songs"]}
    groups = {}

    def compute_precision(seed_id: str | None, picks: list | None) -> float | None:
        ids = {pick["id"] for pick in picks or [] if pick}
        matched = [popularity[id_] for id_ in ids & popularity.keys()]
        target = popularity.get(seed_id)
        if seed_id not in popularity or matched and None in [target, *matched]:
            return None
        return fmean([10 * abs(value - target) <= target for value in matched] or [0])

    for row in deduplicate_by_key(tables["pick_lists"], "list_id"):
        scores = groups.setdefault((row["listed_at"].date(), row["origin"]), [])
        scores.append(compute_precision(row["input_song_id"], row["picks"]))
    for key, scores in groups.items():
        valid_scores = [score for score in scores if score is not None]
        yield *key, len(scores), len(valid_scores), (
            fmean(valid_scores) if valid_scores else None
        )


@pytest.fixture(scope="module")
def tables(awkward_dir) -> dict[str, list[dict]]:
    rows_by_table = {
        name: read_rows(awkward_dir, name)
        for name in (*TABLE_KEYS, "song_updates", "pick_lists")
    }
    for row in rows_by_table["songs"] + rows_by_table["year_profiles"]:
        if is_finite(row["liveness"]):
            row["liveness"] = 0.1
    return rows_by_table


@pytest.mark.parametrize("name", REFERENCE_REPORTS)
def test_report_matches_python_reference(spark, tables, tmp_path, name):
    assert_same_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables)),
        REFERENCE_REPORTS[name](tables),
    )
