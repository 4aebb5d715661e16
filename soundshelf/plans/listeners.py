"""Jobs based on listener behaviour: song co-occurrence in pick lists and popularity prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators.catalog import get_complete_songs
from soundshelf.operators.companions import top_cooccurring_items
from soundshelf.operators.joins import filter_by_keys, measured_join
from soundshelf.operators.recommend import TOP_N
from soundshelf.operators.regression import predict_leave_one_out
from soundshelf.runtime import materialize, output_folder, create_small_df
from soundshelf.schema import CORRELATED_FEATURES, DISPLAY_COLUMNS, require_columns
from soundshelf.sources.tables import read_table, write_table


def songs_listed_together(
    spark: SparkSession,
    input_dir: str,
    *,
    top_n: int = TOP_N,
    output_dir: str | None = None
) -> DataFrame:
    """Find each song's top co-occurring songs in ``pick_lists`` and write them to ``companions``.

    A list's members are its input song and its picks, excluding ids missing from the catalog. Audio
    features are not used: two songs are similar if they appear in the same lists and in few others.
    """
    songs = read_table(spark, input_dir, "songs")
    require_columns(songs, DISPLAY_COLUMNS, "songs")
    song_ids = F.array_union(
        F.array("input_song_id"), F.coalesce("picks.id", F.array())
    )
    list_items = read_table(spark, input_dir, "pick_lists").select(
        "list_id", F.explode(song_ids)
    )
    list_items = materialize(list_items.toDF("list_id", "id").dropna().distinct())
    listed_songs = filter_by_keys(
        songs.select(*DISPLAY_COLUMNS), list_items.select("id")
    )
    members = measured_join(
        list_items, listed_songs.select("id"), "id", "list_id", "left_semi"
    )
    top_pairs = materialize(top_cooccurring_items(members, top_n))
    companions = measured_join(
        top_pairs, listed_songs, "id", spread_by="seed_id"
    ).select("seed_id", "rank", *DISPLAY_COLUMNS, "n_together", "similarity")
    output_dir = output_folder(spark, output_dir, "songs_listed_together")
    return write_table(companions, output_dir, "companions")


def predict_popularity(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model of popularity on track features and year, and write ``popularity_model``.

    Predictions are leave-one-out, so ``rmse`` is an out-of-sample error. Songs with a missing
    popularity also get a prediction. Year 0 means unknown and is excluded. The saved coefficients
    are in the features' original units, and null if there were no training rows.
    """
    songs = read_table(spark, input_dir, "songs")
    valid = get_complete_songs(
        songs, "popularity", features=CORRELATED_FEATURES
    ).filter("year != 0")
    predictions, fit = predict_leave_one_out(
        materialize(valid), CORRELATED_FEATURES, "popularity"
    )
    terms = zip(
        ["intercept", *CORRELATED_FEATURES], [fit.intercept, *fit.weights.tolist()]
    )
    weights = [(term, weight if fit.scatter.rows else None) for term, weight in terms]
    model = create_small_df(spark, weights, "term string, weight double").coalesce(1)
    write_table(
        model,
        output_folder(spark, output_dir, "predict_popularity"),
        "popularity_model",
    )
    (rmse,) = predictions.selectExpr(
        "sqrt(avg(pow(predicted - popularity, 2)))"
    ).first()
    return predictions.withColumn("rmse", F.lit(rmse).cast("double"))
