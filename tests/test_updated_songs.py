"""Tests for loading the song catalog with updates applied."""

from soundshelf.operators.catalog import get_complete_songs
from soundshelf.plans.inputs import load_updated_songs


def test_songs_are_shuffled_once(spark, spark_settings, awkward_dir):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    songs = load_updated_songs(spark, awkward_dir)
    plan = (
        get_complete_songs(songs, *songs.columns)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # Two of the three shuffles are on the updates: one for their IDs and one for the new rows.
    assert plan.count("Exchange ") == 3
