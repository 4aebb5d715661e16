"""Table profiling: schema, missing value counts and six-number summaries."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from soundshelf.functions.numeric import quoted
from soundshelf.operators.selection import describe_columns
from soundshelf.runtime import run_concurrently

SUMMARY_STAT_COLUMNS = ("min_value", "q1", "median", "mean", "q3", "max_value")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, tagging each row with its table name in ``source``."""
    tagged = (
        df.select(F.lit(name).alias("source"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, ``n_rows`` and ``n_missing`` (null or NaN)."""

    def build_profile(position: int, name: str, data_type: str) -> Column:
        value = F.col(quoted(name))
        is_missing = value.isNull()
        if data_type in ("float", "double"):
            is_missing |= F.isnan(value)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_number"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_missing"),
        )

    profiles = [
        build_profile(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*profiles).alias("entries")).select(F.inline("entries"))


def compute_numeric_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact quantiles and moments of numeric columns, by ``source`` and ``feature``."""
    spark = next(iter(tables.values())).sparkSession
    jobs = (
        partial(describe_columns, df, numeric_columns(df)) for df in tables.values()
    )
    return union_with_source(dict(zip(tables, run_concurrently(spark, *jobs))))


def summarize(tables: Mapping[str, DataFrame], stats: DataFrame) -> DataFrame:
    """Summarize every numeric column using ``stats`` from :func:`compute_numeric_stats`.

    Null and non-finite values count as missing and are excluded from the other statistics.
    """
    row_counts = union_with_source(
        {
            name: df.agg(F.count("*").alias("n_rows")).withColumn(
                "feature", F.explode(F.lit(numeric_columns(df)))
            )
            for name, df in tables.items()
        }
    )
    n_values = F.coalesce("n_values", F.lit(0))
    return row_counts.join(stats, ["source", "feature"], "left").select(
        "source",
        F.col("feature").alias("column_name"),
        n_values.alias("n_values"),
        (F.col("n_rows") - n_values).alias("n_missing"),
        *SUMMARY_STAT_COLUMNS,
    )
