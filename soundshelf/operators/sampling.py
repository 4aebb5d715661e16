"""Deterministic, exact-size random samples that depend only on the ids and the seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.operators.ordering import top_n_per_group

DEFAULT_SEED = 42


def sample_rows(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, n_rows: int | None = None
) -> DataFrame:
    """Sample ``size`` rows (or all rows, if there are fewer) uniformly without replacement.

    Selects the rows with the smallest hexadecimal MD5 of ``<seed>:<id>``, so other tools can
    reproduce the sample. ``id`` must be unique. Pass ``n_rows`` if known to avoid counting ``df``.
    """
    hashed = df.withColumn(
        "_lot", F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    )
    fraction = _oversampling_fraction(size, df.count() if n_rows is None else n_rows)
    if fraction < 1:
        hashed = hashed.filter(F.col("_lot") < f"{int(fraction * 2**128):032x}")
    return hashed.orderBy("_lot", "id").limit(size).drop("_lot")


def draw_independent_samples(
    df: DataFrame,
    size: int,
    draw_ids: Sequence[int],
    n_rows: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` rows for each of ``draw_ids`` in one pass, tagging them with ``draw``."""
    return draw_ordered_samples(df, size, draw_ids, n_rows, seed).drop("rank")


def draw_ordered_samples(
    df: DataFrame,
    size: int,
    draw_ids: Sequence[int],
    n_rows: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like :func:`draw_independent_samples`, but include the 1-based draw order as ``rank``."""
    hashed = df.withColumn("draw", F.explode(F.lit(list(draw_ids)))).withColumn(
        "_lot",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "draw", "id"), 1) / float(2**63),
    )
    candidates = hashed.filter(F.col("_lot") <= _oversampling_fraction(size, n_rows))
    return top_n_per_group(candidates, ["draw"], ["_lot", "id"], size).drop("_lot")


def _oversampling_fraction(size: int, n_rows: int) -> float:
    """Return the fraction of rows to keep before sorting.

    The probability of keeping too few rows is below 1e-20.
    """
    return (2 * size + 100) / max(n_rows, 1)
