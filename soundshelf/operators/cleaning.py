"""Min-max scaling and outlier capping, with statistics that can be saved and applied elsewhere."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import finite
from soundshelf.operators.distributions import outlier_flags
from soundshelf.operators.selection import describe_columns
from soundshelf.runtime import create_small_df
from soundshelf.schema import present_columns, require_columns


def _null_double() -> Column:
    return F.lit(None).cast("double")


class ColumnStats(NamedTuple):
    """Statistics used to scale a column and cap its outliers."""

    min_value: float
    max_value: float
    lower_fence: float
    upper_fence: float
    p05: float
    p95: float

    @property
    def span(self) -> float:
        """The range of the column (max - min); 0 for a constant column."""
        return self.max_value - self.min_value

    def scale(self, value: Column) -> Column:
        """Min-max scale ``value`` to [0, 1], or return null if the column is constant."""
        return (value - self.min_value) / self.span if self.span else _null_double()

    def cap(self, value: Column) -> Column:
        """Replace outliers with the 5th or 95th percentile.

        This is not clipping: a percentile can itself lie beyond its fence.
        """
        is_low, is_high = outlier_flags(value, self.lower_fence, self.upper_fence)
        return F.when(is_low, self.p05).when(is_high, self.p95).otherwise(value)

    def prepare(self, value: Column) -> Column:
        """Scale ``value``, then cap outliers on the new scale.

        Quantiles scale the same way as values, so no extra pass over the data is needed.
        """
        if not self.span:
            return _null_double()
        scaled_stats = ColumnStats(
            *((stat - self.min_value) / self.span for stat in self)
        )
        return scaled_stats.cap(self.scale(value))


@dataclass(frozen=True)
class Cleaner:
    """Scales columns and caps their outliers using fitted statistics.

    Each transformation is a plain projection, so it works on batch and streaming DataFrames.
    Null and non-finite values are excluded from the statistics and become null in the output.
    """

    columns: Sequence[str]
    spreads: Mapping[str, ColumnStats]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], table_name: str = "input"
    ) -> "Cleaner":
        """Fit a cleaner by computing exact statistics over all rows of ``df``."""
        require_columns(df, columns, table_name)
        return cls.from_figures(describe_columns(df, columns), columns)

    @classmethod
    def from_figures(cls, stats_df: DataFrame, columns: Sequence[str]) -> "Cleaner":
        """Build a cleaner from the per-``feature`` output of ``describe`` or :meth:`figures`."""
        selected_stats = stats_df.filter(F.col("feature").isin(list(columns)))
        rows = selected_stats.select("feature", *ColumnStats._fields).collect()
        return cls(
            tuple(columns), {feature: ColumnStats(*values) for feature, *values in rows}
        )

    def figures(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame so they can be saved."""
        schema = ", ".join(
            ["feature string", *(f"{name} double" for name in ColumnStats._fields)]
        )
        return create_small_df(
            spark, [(name, *row) for name, row in self.spreads.items()], schema
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Min-max scale the columns to [0, 1]."""
        return self._apply(df, ColumnStats.scale)

    def cap(self, df: DataFrame) -> DataFrame:
        """Cap outliers in the columns, keeping their original units."""
        return self._apply(df, ColumnStats.cap)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Scale the columns, then cap outliers. Values are not rescaled after capping."""
        return self._apply(df, ColumnStats.prepare)

    def count_outliers(self, df: DataFrame) -> DataFrame:
        """Count the values below the lower fence and above the upper fence per ``feature``."""

        def build_counts_struct(name: str) -> Column:
            stats = self.spreads.get(name)
            fences = (stats.lower_fence, stats.upper_fence) if stats else (0.0, 0.0)
            low, high = map(F.count_if, outlier_flags(finite(name), *fences))
            return F.struct(
                F.lit(name).alias("feature"), low.alias("n_low"), high.alias("n_high")
            )

        outlier_counts = F.array(*map(build_counts_struct, self.columns)).alias(
            "entries"
        )
        return df.agg(outlier_counts).select(F.inline("entries"))

    def verify_unit_range(self, df: DataFrame) -> None:
        """Raise ``ValueError`` unless each non-constant column has min 0 and max 1 once scaled."""
        non_constant_cols = [name for name, stats in self.spreads.items() if stats.span]
        ranges = compute_column_ranges(self.scale(df), non_constant_cols)
        invalid_cols = [
            name for name in non_constant_cols if ranges[name] != (0.0, 1.0)
        ]
        if invalid_cols:
            raise ValueError(
                f"scaled columns do not span 0 to 1: {', '.join(invalid_cols)}"
            )

    def _apply(
        self, df: DataFrame, func: Callable[[ColumnStats, Column], Column]
    ) -> DataFrame:
        cleaned_cols = {
            name: func(stats, finite(name)) for name, stats in self.spreads.items()
        }
        null_cols = {
            name: _null_double() for name in self.columns if name not in cleaned_cols
        }
        return df.withColumns(cleaned_cols | null_cols)


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Return each column's min and max finite value, or ``(None, None)`` if it has none."""
    if not columns:
        return {}
    row = df.agg(
        *(F.array(F.min(value), F.max(value)) for value in map(finite, columns))
    ).first()
    return dict(zip(columns, map(tuple, row)))


def minmax_scale(
    df: DataFrame, columns: Sequence[str], ranges: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Min-max scale columns to [0, 1] using ``ranges``, or their own ranges by default.

    Missing columns are skipped and constant columns become null. Unlike :class:`Cleaner`, this
    does not compute quantiles.
    """
    columns = present_columns(df, columns)
    ranges = ranges or compute_column_ranges(df, columns)

    def scale_column(name: str) -> Column:
        low, high = ranges[name]
        return (finite(name) - low) / (high - low) if low != high else _null_double()

    return df.withColumns({name: scale_column(name) for name in columns})


def stack_original_and_capped(
    df: DataFrame, column: str, stats: ColumnStats | None
) -> DataFrame:
    """Unpivot ``column`` into two rows per input row, with the result in ``value``.

    ``type`` is Original for the scaled value and Capped for the scaled and capped value.
    ``stats`` is ``None`` for a column with no finite values.
    """
    variants = {
        "Original": stats.scale(finite(column)) if stats else _null_double(),
        "Capped": stats.prepare(finite(column)) if stats else _null_double(),
    }
    id_cols = [name for name in df.columns if name != column]
    return (
        df.withColumns(variants)
        .drop(column)
        .unpivot(id_cols, list(variants), "type", "value")
    )
