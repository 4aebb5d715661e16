"""Tests for CSV directories, per-cluster output directories and snapshot tables."""

from pathlib import Path

import pytest

from soundshelf.plans import lookup, lookup_sql, storage, storage_sql
from soundshelf.runtime import create_small_df
from soundshelf.sources import files
from soundshelf.sources.csv_files import read_csv
from soundshelf.sources.snapshots import SnapshotTable
from soundshelf.sources.tables import fingerprint, read_table
from tests import brute_force
from tests.compare import assert_matches_sql, collect_rows
from tests.tables import read_rows, song, update, write_tables


def test_exported_csv_is_readable_by_other_tools(spark, awkward_dir, out):
    for _ in range(2):
        storage.export_songs_csv(spark, awkward_dir, output_dir=out)
    names = []
    for path in Path(out, "exported/songs.csv").glob("*.csv"):
        header, records = brute_force.parse_csv(path.read_bytes().decode())
        names += [record[header.index("name")] for record in records]
    source_names = [row["name"] for row in read_rows(awkward_dir, "songs")]
    assert sorted(names) == sorted(
        "NA" if name is None else name for name in source_names
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_types_are_inferred_without_a_schema(spark, tmp_path, line_end):
    lines = ["name,n,x", '"say ""hi"",\nthen",1,NA', '"",,2.5', ""]
    (tmp_path / "songs.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("name", "string"), ("n", "int"), ("x", "double")]
    assert collect_rows(df) == [('say "hi",\nthen', 1, None), ("", None, 2.5)]


def test_input_table_can_be_read_from_csv(spark, small_dir, tmp_path):
    input_dir = write_tables(
        tmp_path / "exported", pick_lists=read_rows(small_dir, "pick_lists")
    )
    with pytest.raises(FileNotFoundError, match="songs.csv"):
        lookup.picked_songs(spark, input_dir)
    storage.export_songs_csv(spark, small_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        lookup.picked_songs(spark, input_dir), lookup_sql.PICKED_SONGS, small_dir
    )


def test_write_cluster_folders_requires_label_column(spark, small_dir):
    with pytest.raises(ValueError, match="cluster_kmeans"):
        storage.write_cluster_folders(spark, small_dir, cluster_type="kmeans")


def test_fingerprint_depends_on_content_and_settings_but_not_row_order(spark):
    def hash_rows(rows: list[tuple], setting: int = 10) -> str:
        return fingerprint(create_small_df(spark, rows, "a int, b int"), setting)

    rows = [(1, None), (2, 3)]
    assert hash_rows(rows) == hash_rows(rows[::-1])
    assert (
        len(
            {
                hash_rows(rows),
                hash_rows(rows, 11),
                hash_rows([(None, 1), (2, 3)]),
                hash_rows(rows * 3),
                hash_rows([]),
            }
        )
        == 5
    )


def test_interrupted_merge_preserves_previous_snapshot(
    spark, awkward_dir, out, stop_at
):
    stop_at(files, "mark", call=2)
    with pytest.raises(RuntimeError, match="stopped"):
        storage.merge_song_updates(spark, awkward_dir, output_dir=out)
    snapshot = SnapshotTable(spark, f"{out}/catalog").current()
    assert_matches_sql(snapshot, "SELECT DISTINCT * FROM songs", awkward_dir)
    for _ in range(2):
        merged = storage.merge_song_updates(spark, awkward_dir, output_dir=out)
        assert_matches_sql(merged, storage_sql.MERGE_SONG_UPDATES, awkward_dir)


def test_merge_ignores_stale_updates(spark, tmp_path, out):
    newer = [
        update(3, 9, {"id": "a"}, withdrawn=True),
        update(4, 9, song("b", name="new")),
    ]
    older = [update(1, 1, song("a")), update(2, 1, song("b", name="old"))]
    for updates in (newer, older):
        input_dir = write_tables(
            tmp_path, songs=[song("a"), song("b")], song_updates=updates
        )
        merged = storage.merge_song_updates(spark, input_dir, output_dir=out)
        assert collect_rows(merged.select("id", "name")) == [("b", "new")]
