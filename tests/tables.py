"""Builders for small input tables. All songs, titles and credits are synthetic test data."""

import os
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from soundshelf.schema import AUDIO_FEATURES, COMPARISONS, MODEL_FEATURES, SONG_TYPES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}
_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")
_SONG_FIELDS = {
    name: _ARROW_TYPES[dtype]
    for name, dtype in {**SONG_TYPES, "cluster_shelf": "int"}.items()
}
_AUDIO_FIELDS = dict.fromkeys(AUDIO_FEATURES, pa.float64())
_PICKS_TYPE = pa.list_(pa.struct({"id": _TEXT, "name": _TEXT}))

SCHEMAS = {
    "songs": _SONG_FIELDS,
    "genre_profiles": {"genres": _TEXT, "popularity": pa.float64(), **_AUDIO_FIELDS},
    "year_profiles": {"year": _NUMBER, **_AUDIO_FIELDS},
    "song_files": {
        "file_id": _NUMBER,
        "file_name": _TEXT,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "song_updates": {"update_id": _NUMBER, "changed_at": _TIME, "received_at": _TIME}
    | {"withdrawn": pa.bool_(), **_SONG_FIELDS},
    "song_requests": {
        "request_id": _NUMBER,
        "requested_at": _TIME,
        "received_at": _TIME,
    }
    | {"song_id": _TEXT, "song_name": _TEXT, "comparison": _TEXT},
    "pick_lists": {"list_id": _NUMBER, "listed_at": _TIME, "received_at": _TIME}
    | {"origin": _TEXT, "input_song_id": _TEXT, "picks": _PICKS_TYPE},
    "embeddings": {
        "vec_id": _NUMBER,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Synthetic titles covering null, quoting, whitespace and Unicode edge cases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        " NA",
        "NaN",
        "null",
        "alpha",
        "Alpha",
        "Alpha ",
        "#hash",
        "\ttab\t",
    ),
    *('"', '""', '"quoted"', 'say "hi", then', "back\\slash\\", '\\"', "a,b", ","),
    *("two\nlines", "crlf\r\nlines", "lone\rreturn", "\n", "ends\r", "\r\n"),
    *("Éclair", "Éclair", "\U0001f3bb strings", "Ｚ wide", "﻿marked"),
]

START_TIME = datetime(2021, 1, 1)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write each input table to Parquet, filling missing columns with nulls."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def song(song_id: str, **overrides) -> dict:
    """Build a complete song row with every model feature set to 1 unless overridden."""
    defaults = {
        "name": song_id,
        "artists": "['Someone']",
        "year": 2000,
        "cluster_shelf": 1,
    }
    return {
        "id": song_id,
        **defaults,
        "explicit": 0,
        **dict.fromkeys(MODEL_FEATURES, 1),
        **overrides,
    }


def random_song(rng: random.Random, song_id: str, **overrides) -> dict:
    """Build a random song row, using coarse, exactly representable values to cause distance ties."""
    audio = {name: rng.randrange(9) / 8 for name in AUDIO_FEATURES}
    audio |= {
        "tempo": rng.choice([0, 240, *range(100, 140)]),
        "loudness": -rng.randrange(60) / 2,
    }
    track = {
        "duration_ms": 1000 * rng.randrange(180, 190),
        "popularity": rng.randrange(0, 30),
    }
    track |= {
        "key": rng.randrange(12),
        "mode": rng.randrange(2),
        "explicit": rng.randrange(2),
    }
    return song(song_id, **(audio | track | overrides))


def iter_same_metadata_exports(directory: Path) -> Iterator[str]:
    """Yield two successive catalogs with different features but the same path, ids and mtime."""
    for rng in (random.Random(1), random.Random(2)):
        songs = [random_song(rng, f"s{n}") for n in range(20)]
        write_tables(directory, songs=songs, song_requests=[], song_updates=[])
        os.utime(directory / "songs.parquet", (0, 0))
        yield str(directory)


def update(update_id: int, hour: int, row: dict, withdrawn: bool = False) -> dict:
    ts = START_TIME + timedelta(hours=hour)
    return dict(
        row, update_id=update_id, changed_at=ts, received_at=ts, withdrawn=withdrawn
    )


def make_request(request_id: int, **overrides) -> dict:
    return {
        "request_id": request_id,
        "requested_at": START_TIME,
        "received_at": START_TIME,
        **overrides,
    }


def make_pick_list(
    list_id: int, input_id: str | None, picks: list | None, hour=0, origin=None
) -> dict:
    ts = START_TIME + timedelta(hours=hour)
    return {
        **{"list_id": list_id, "listed_at": ts, "received_at": ts, "origin": origin},
        "input_song_id": input_id,
        "picks": picks
        and [pick and {"id": pick[0], "name": pick[1]} for pick in picks],
    }


def write_edge_case_tables(directory: Path) -> str:
    """Write skewed input tables: about a third of songs share features, and a third share a title."""
    rng = random.Random(7)
    shared_features = {name: random_song(rng, "")[name] for name in MODEL_FEATURES}
    titles = EDGE_CASE_TEXTS + [f"Title {n}" for n in range(60)] + ["Hit"] * 45

    def make_edge_case_song(song_id: str) -> dict:
        row = random_song(
            rng,
            song_id,
            name=rng.choice(titles),
            artists=rng.choice(EDGE_CASE_TEXTS),
            year=rng.choice([None, -5, 0, 1900, 1929, 1930, *range(1995, 2005)]),
            cluster_shelf=rng.choice([None, 1, 1, 1, 1, 2, 2, 3, 3, 99]),
        )
        if rng.random() < 1 / 3:
            row |= shared_features
        if rng.random() < 0.08:
            row[rng.choice(AUDIO_FEATURES)] = rng.choice([None, nan, inf, -inf])
        if rng.random() < 0.04:
            row["popularity"] = None
        return row

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_profile() -> dict:
        edge_values = [None, nan, inf, 50.0]
        return {
            name: rng.choice(edge_values + [rng.randrange(9) / 8] * 80)
            for name in AUDIO_FEATURES
        }

    # The last two prefixes sort in opposite orders by code point and by UTF-16 code unit.
    prefixes = ["a", "A", "z", "Ｚ", "\U0001f3bb"]
    ids = [f"{rng.choice(prefixes)}{n}" for n in range(400)]
    songs = [make_edge_case_song(song_id) for song_id in ids]
    songs += [random_song(rng, f"few{n}", cluster_shelf=13 + n // 3) for n in range(4)]
    referenced_ids = [
        *ids[:120],
        *ids[:2] * 20,
        "few0",
        "few3",
        "unknown",
        ids[0].swapcase(),
        None,
    ]
    updated_ids = [*ids[:40], "few3", *(f"new{n}" for n in range(40))]
    vectors = [
        [rng.randrange(4) / 4 for _ in range(rng.choice([3, 3, 5]))] for _ in range(90)
    ]
    vectors += [
        None,
        [],
        [nan, 0, 0],
        [None, 0, 0],
        [inf, 0, 0],
        [1.0],
        [2.0] * 200,
        [3.0] * 200,
    ]

    def make_picks() -> list | None:
        picks = [
            (rng.choice(referenced_ids), rng.choice(titles))
            for _ in range(rng.randrange(6))
        ]
        return rng.choice([None, [None], picks * 2, *[picks] * 9])

    return write_tables(
        directory,
        songs=add_duplicates(songs),
        year_profiles=[{"year": year, **make_profile()} for year in range(1985, 2000)],
        genre_profiles=[
            {
                "genres": name,
                "popularity": rng.choice([None, nan, 10.0, 20.0]),
                **make_profile(),
            }
            for name in [*EDGE_CASE_TEXTS[1:], *ids[:20]]
        ],
        song_updates=add_duplicates(
            [
                update(
                    n,
                    rng.randrange(0, 96, 12),
                    make_edge_case_song(rng.choice(updated_ids)),
                    n % 6 == 5,
                )
                for n in range(160)
            ]
        ),
        song_requests=add_duplicates(
            [
                make_request(
                    n,
                    song_id=song_id,
                    song_name=rng.choice([*titles, "No such title"]),
                    comparison=rng.choice(
                        [*COMPARISONS, None, "energy vs danceability"]
                    ),
                )
                for n, song_id in enumerate(referenced_ids)
            ]
        ),
        pick_lists=add_duplicates(
            [
                make_pick_list(
                    n,
                    song_id,
                    make_picks(),
                    rng.randrange(72),
                    rng.choice([None, "", "radio"]),
                )
                for n, song_id in enumerate(referenced_ids)
            ]
        ),
        embeddings=[
            {"vec_id": 50 - n, "embedding": vector} for n, vector in enumerate(vectors)
        ],
    )
