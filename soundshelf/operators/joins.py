"""Equi-joins that handle data skew, where a few hot keys account for much of one side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundshelf.functions.numeric import quoted
from soundshelf.runtime import (
    materialize,
    materialize_with_count,
    create_small_df,
    task_count,
)

HOT_KEY_ROWS = 20_000
# Any key outside the top MAX_HOT_KEYS by frequency accounts for under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 * 2**20
# Maximum number of keys to push down to the scan as a filter.
MAX_PUSHDOWN_KEYS = 1000
# Maximum Bloom filter size in 64-bit words. The false positive rate is 5% at ten million keys.
BLOOM_FILTER_WORDS = 2**20
_BYTES_PER_KEY = 48
_ROWS_PER_SALT = 1_000_000
_BUNDLE_ROWS = 32


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, salting the keys that are frequent in ``left``.

    Spark's adaptive skew handling does not apply when a side is aggregated on the join key, as a
    deduplicated catalog is, so the keys of ``left`` are counted first. With no hot keys this is a
    plain join. Otherwise each hot key's left rows, including null keys, are salted by the hash of
    ``spread_by``, and its right rows are replicated for each salt.

    Args:
        spread_by: A deterministic value of ``left`` that varies within a key, such as a row's id.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    left, right, salt_cols = _salt_hot_keys(left, right, keys, spread_by, hot_rows)
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner :func:`skew_join` for keys that are frequent on both sides and so fan out.

    Each key's right rows are collected into small batches, and each batch is joined to all of the
    key's left rows. This keeps equal values close together, so the output compresses far better.
    """
    value_cols = [quoted(name) for name in right.columns if name not in on]
    row_index = F.row_number().over(Window.partitionBy(*on).orderBy(*value_cols)) - 1
    batches = (
        right.withColumn("_bundle", F.floor(row_index / _BUNDLE_ROWS))
        .groupBy(*on, "_bundle")
        .agg(F.collect_list(F.struct(*value_cols)).alias("_rows"))
    )
    salted_left, batches, salt_cols = _salt_hot_keys(
        left, batches, on, spread_by, hot_rows
    )
    joined = batches.hint("merge").join(salted_left, [*on, *salt_cols])
    return joined.select(*on, *map(quoted, left.drop(*on).columns), F.inline("_rows"))


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    hot_rows: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides, salted if ``left`` has hot keys, and any salt columns to join on."""
    spark = left.sparkSession
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(left.schema[key].dataType) for key in keys)
    )
    counts = left.groupBy(key_hash).count().filter(F.col("count") >= hot_rows)
    hot_key_counts = counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    if not hot_key_counts:
        return left, right, []

    salt_counts = [
        (hashed, task_count(spark, count, _ROWS_PER_SALT))
        for hashed, count in hot_key_counts
    ]
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hot_keys = F.broadcast(
            create_small_df(spark, salt_counts, "_hash bigint, _salts int")
        )
        joined = df.withColumn("_hash", key_hash).join(hot_keys, "_hash", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_left = add_salt(left, F.pmod(F.hash(spread_by), n_salts))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left, replicated_right, ["_salt"]


def join_figures(
    rows: DataFrame,
    figures: DataFrame,
    on: str | Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join per-group aggregates back onto each group's rows.

    The number of groups is usually small but is not bounded, so ``figures`` is materialized and
    counted, then broadcast if it is small, and joined with salting otherwise.
    """
    figures, count = materialize_with_count(figures)
    if count <= broadcast_rows:
        return rows.join(F.broadcast(figures), on, how)
    return skew_join(rows, figures, on, spread_by, how)


def measured_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: Column | str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join like :func:`skew_join`, for an often small right side of string and numeric columns.

    The right side is materialized and its size estimated. If it is small it is broadcast, and
    ``left`` is neither counted nor shuffled.
    """
    string_cols = (name for name, data_type in right.dtypes if data_type == "string")
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols)
    right, size_bytes = materialize_with_count(
        right, sum(lengths, _BYTES_PER_KEY + 8 * len(right.columns))
    )
    if size_bytes <= broadcast_bytes:
        return left.join(F.broadcast(right), on, how)
    return skew_join(left, right, on, spread_by, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    ``keys`` is a single-column DataFrame of any size. It is broadcast as a Bloom filter of bounded
    size, so the first result contains every match plus some false positives.
    """
    (key,) = keys.columns
    if rows.schema[key].dataType != keys.schema[key].dataType:
        return rows, rows.limit(0)
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 24), {BLOOM_FILTER_WORDS})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    candidates, unmatched = (
        joined.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )
    return candidates, unmatched


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to single-column ``keys``, using a Bloom filter to reduce the shuffle."""
    return split_by_bloom_filter(rows, keys)[0].join(keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to single-column ``keys``, shuffling only the rows that may match."""
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return unmatched.unionByName(candidates.join(keys, keys.columns, "left_anti"))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the distinct ``rows`` that match ``keys``, a DataFrame with one string column.

    The strategy depends on the size of ``keys``. A few keys are pushed down to the scan. A small
    set is broadcast, so only matching rows are shuffled. Otherwise the rows are prefiltered with
    :func:`split_by_bloom_filter` before the join. ``rows`` must have an ``id`` column. The result
    is materialized.
    """
    (key,) = keys.columns
    keys, size_bytes = materialize_with_count(
        keys.distinct(), _BYTES_PER_KEY + F.octet_length(key)
    )
    pushdown_keys = (
        collect_pushdown_keys(keys)
        if size_bytes <= MAX_PUSHDOWN_KEYS * _BYTES_PER_KEY
        else None
    )
    if size_bytes > broadcast_bytes:
        candidates = materialize(split_by_bloom_filter(rows, keys)[0].distinct())
        matching = skew_join(candidates, keys, key, "id", "left_semi")
    elif pushdown_keys is None:
        matching = rows.join(F.broadcast(keys), key, "left_semi").distinct()
    else:
        matching = rows.filter(build_in_filter(key, pushdown_keys)).distinct()
    return materialize(matching.select(key, *map(quoted, rows.drop(key).columns)))


def collect_pushdown_keys(keys: DataFrame) -> list[str] | None:
    """Collect the non-null values of a single-column DataFrame.

    Return ``None`` if they are not strings or there are more than ``MAX_PUSHDOWN_KEYS``.
    """
    if keys.dtypes[0][1] != "string":
        return None
    values = [value for (value,) in keys.dropna().take(MAX_PUSHDOWN_KEYS + 1)]
    return values if len(values) <= MAX_PUSHDOWN_KEYS else None


def build_in_filter(key: str, values: Sequence[str]) -> Column:
    """Build an ``IN`` predicate that can be pushed down to Parquet statistics and Bloom filters.

    It is a single SQL expression, since ``isin`` would make one JVM call per value.
    """
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{quoted(key)} IN ({literals})") if values else F.lit(False)
