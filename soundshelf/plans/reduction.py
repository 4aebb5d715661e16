"""Jobs that reduce the standardized features of complete songs to principal components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators.catalog import get_complete_songs
from soundshelf.operators.pca import VARIANCE_TO_KEEP, PrincipalComponents
from soundshelf.plans.inputs import load_model_songs
from soundshelf.runtime import output_folder
from soundshelf.schema import MODEL_FEATURES
from soundshelf.sources.tables import read_table, write_table


def pca_explained_variance(
    spark: SparkSession, input_dir: str, *, variance_to_keep: float = VARIANCE_TO_KEEP
) -> DataFrame:
    """Report each component's explained variance and flag those needed for ``variance_to_keep``."""
    return _fit(spark, input_dir).variance_table(spark, variance_to_keep)


def pca_loadings(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit the standardizer and PCA model, and save them so that new songs can be projected.

    ``PrincipalComponents.from_table`` restores the model from the ``components`` table.
    """
    model = _fit(spark, input_dir).table(spark).coalesce(1)
    saved = write_table(
        model, output_folder(spark, output_dir, "pca_loadings"), "components"
    )
    return saved.select("component", "feature", "loading", "feature_mean", "feature_sd")


def pca_scores(
    spark: SparkSession, input_dir: str, *, variance_to_keep: float = VARIANCE_TO_KEEP
) -> DataFrame:
    """Return each song's scores on the components needed for ``variance_to_keep`` (default 95%)."""
    songs = load_model_songs(spark, input_dir)
    components = PrincipalComponents.fit(songs, MODEL_FEATURES)
    scores = components.scores(components.n_kept(variance_to_keep))
    return (
        songs.select("id", scores.alias("scores"))
        .select("id", F.posexplode_outer("scores").alias("place", "score"))
        .select("id", (F.col("place") + 1).alias("component"), "score")
    )


def _fit(spark: SparkSession, input_dir: str) -> PrincipalComponents:
    songs = get_complete_songs(read_table(spark, input_dir, "songs"))
    return PrincipalComponents.fit(songs, MODEL_FEATURES)
