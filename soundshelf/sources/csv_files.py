"""CSV I/O with a header row, quotes escaped by doubling, and ``NA`` for missing values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from soundshelf.functions.csv_text import MISSING
from soundshelf.functions.numeric import quoted
from soundshelf.runtime import core_count, input_bytes
from soundshelf.sources import csv_splits

LINE_END = "\n"
DIALECT = {
    "header": True,
    "escape": '"',
    "nullValue": MISSING,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "lineSep": LINE_END,
}
_FIELD_DIALECT = {
    key: DIALECT[key] for key in DIALECT.keys() - {"header", "multiLine", "lineSep"}
}
# A file is split if it exceeds the total input size per core, clamped to this (min, max) range.
SPLIT_FILE_BYTES = 32 * 2**20, 2**30
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that both are written as ``NA``."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {c: F.when(~F.isnan(quoted(c)), F.col(quoted(c))) for c in float_cols}
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` to the CSV directory ``name`` in overwrite mode and return its path."""
    path = f"{output_dir}/{name}"
    nan_to_null(df).write.mode("overwrite").options(**DIALECT).csv(path)
    return path


def resolve_csv_schema(
    spark: SparkSession, path: str | list[str], known_type: Callable[[str], str | None]
) -> StructType:
    """Return the CSV schema in header order, scanning the data only if a type is unknown."""
    schema = _csv_reader(spark).csv(path).schema
    if not all(map(known_type, schema.names)):
        schema = read_csv(spark, path).schema
    types = (
        known_type(field.name) or field.dataType.simpleString() for field in schema
    )
    return StructType(
        [StructField(n, DataType.fromDDL(t)) for n, t in zip(schema.names, types)]
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that share one header. Without a ``schema``, an extra pass infers the types.

    Multiline fields are supported. Large uncompressed files are still read in parallel, after a
    pass that finds record boundaries; see :mod:`.csv_splits`. A malformed record fails the read;
    use ``deliveries`` to quarantine bad records instead.

    Args:
        line_end: Line separator. By default it is detected per file, which may convert CRLF inside
            quoted fields to LF. Set it explicitly to prevent this, using ``LINE_END`` for files
            from :func:`write_csv`. It must also be set for large files with CR-only line endings.
    """
    is_large = _large_file_filter(spark.read.text(path, lineSep=line_end))
    if is_large is None:
        reader = _csv_reader(spark).option("inferSchema", schema is None)
        return reader.csv(path, schema, mode="FAILFAST", lineSep=line_end)
    read = _build_split_reader(spark, path, line_end, is_large)
    return read(
        schema
        or _infer_schema(read(_csv_reader(spark).csv(path, lineSep=line_end).schema))
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(header=True, multiLine=True, **_FIELD_DIALECT)


def _large_file_filter(lines: DataFrame) -> Column | None:
    """Return a filter for uncompressed files large enough to split, or None if there are none."""
    total_bytes, (min_bytes, max_bytes) = input_bytes(lines), SPLIT_FILE_BYTES
    threshold = min(
        max(total_bytes // core_count(lines.sparkSession), min_bytes), max_bytes
    )
    metadata = F.col("_metadata")
    is_large = (metadata.file_size > threshold) & ~metadata.file_name.rlike(_COMPRESSED)
    return (
        None
        if total_bytes <= threshold or lines.filter(is_large).isEmpty()
        else is_large
    )


def _build_split_reader(
    spark: SparkSession, path: str | list[str], line_end: str | None, is_large: Column
) -> Callable[[StructType], DataFrame]:
    """Profile the large files once and return a function that reads all files with a schema."""

    def read_files(
        schema: StructType, file_filter: Column, single_line: bool = False
    ) -> DataFrame:
        options = {
            "mode": "FAILFAST",
            "lineSep": line_end,
            "multiLine": not single_line,
        }
        return _csv_reader(spark).csv(path, schema, **options).filter(file_filter)

    lines = spark.read.text(path, lineSep=line_end).filter(is_large)
    if csv_splits.has_single_line_records(lines):
        return lambda schema: read_files(schema, is_large, True).union(
            read_files(schema, ~is_large)
        )
    if line_end not in (None, LINE_END) or lines.columns != ["value"]:
        return lambda schema: read_files(schema, F.lit(True))

    lines = spark.read.text(path, lineSep=LINE_END).filter(is_large)
    records, skipped_files = csv_splits.assemble_records(
        lines, drop_cr=line_end is None
    )

    def read(schema: StructType) -> DataFrame:
        fields = F.from_csv(
            "record", schema.toDDL(), _FIELD_DIALECT | {"mode": "FAILFAST"}
        )
        unsplit_df = read_files(
            schema, ~is_large | csv_splits.file_key().isin(skipped_files)
        )
        return (
            records.select(fields.alias("fields")).select("fields.*").union(unsplit_df)
        )

    return read


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer a schema from string columns using Spark's CSV type inference."""
    spark = raw_df.sparkSession
    records = raw_df.select(F.to_csv(F.struct("*"), _FIELD_DIALECT))._jdf
    # Only the JVM reader accepts a Dataset; PySpark's would send each row through a Python worker.
    dataset = getattr(records, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    inferred_jdf = spark.read.options(inferSchema=True, **_FIELD_DIALECT)._jreader.csv(
        dataset
    )
    return DataFrame(inferred_jdf, spark).toDF(*raw_df.columns).schema
