"""Parse and validate delivered song files: rows with a ``file_id`` and the full CSV as ``body``.

Column order and data quality vary by file, so each header is mapped to the song schema separately.
Invalid files and records are quarantined with a rejection reason.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.functions import csv_text
from soundshelf.runtime import shuffle_tasks
from soundshelf.schema import SONG_TYPES

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_INFERRED_TYPES = ("unknown", "integer", "double", "string")


def missing_columns(header: Column, names: Iterable[str]) -> Column:
    """Return the ``names`` missing from ``header``, preserving their order."""
    return F.array_except(F.lit(list(names)), header)


def split_records(deliveries: DataFrame) -> DataFrame:
    """Explode files into rows of ``file_id``, ``header``, ``record_number`` and ``record``.

    Records are numbered from 1. Every file also gets a row 0 with a null record, so files without
    data are retained. Records are repartitioned evenly before the expensive field parsing to avoid
    skew from large files.
    """
    body = F.col("body")
    lines = deliveries.select(
        "file_id", "body", csv_text.header(body).alias("header")
    ).select(
        "file_id",
        "header",
        F.posexplode_outer(csv_text.records(body)).alias("number", "text"),
    )
    records = lines.select(
        "file_id",
        "header",
        F.coalesce("number", F.lit(0)).alias("record_number"),
        F.when(F.col("number") > 0, F.col("text")).alias("record"),
    )
    return records.repartition(
        shuffle_tasks(deliveries.sparkSession), "file_id", "record_number"
    )


def validate_records(
    deliveries: DataFrame, types: Mapping[str, str] = SONG_TYPES
) -> DataFrame:
    """Parse each record into a typed ``song`` struct, with a rejection ``reason`` if invalid.

    A file with missing columns is rejected entirely and reported on its row 0. Pass the result to
    :func:`accepted`, :func:`get_rejected_records` and :func:`build_ingest_report`.
    """
    indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in types)
    )
    parsed_df = (
        split_records(deliveries)
        .withColumns(
            {"absent": missing_columns(F.col("header"), types), "places": indices}
        )
        .filter((F.size("absent") == 0) | (F.col("record_number") == 0))
        .withColumn("fields", csv_text.fields(F.col("record")))
        .withColumn(
            "texts", F.transform("places", lambda index: F.get("fields", index))
        )
    )
    raw = {name: F.get("texts", index) for index, name in enumerate(types)}
    song = F.struct(
        *(
            csv_text.cast_field(raw[name], dtype).alias(name)
            for name, dtype in types.items()
        )
    )
    invalid_cols = F.concat_ws(
        ", ",
        *(
            F.when(
                ~csv_text.is_missing_number(raw[name]) & F.col("song")[name].isNull(),
                name,
            )
            for name, dtype in types.items()
            if dtype != "string"
        ),
    )
    header_error = F.concat(F.lit("header lacks "), F.array_join("absent", ", "))
    reason = (
        F.when(F.size("header") == 0, "empty file")
        .when(F.size("absent") > 0, header_error)
        .when(F.col("record_number") == 0, None)
        .when(csv_text.has_unclosed_quote(F.col("record")), "quote never closes")
        .when(F.size("fields") != F.size("header"), "wrong number of fields")
        .when(csv_text.is_missing_number(raw["id"]), "no id")
        .when(invalid_cols != "", F.concat(F.lit("bad number in "), invalid_cols))
    )
    return (
        parsed_df.withColumn("song", song)
        .withColumn("reason", reason)
        .withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
        .select("file_id", "record_number", "reason", "record", "song")
    )


def accepted(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return the valid records as typed song columns, along with ``file_id`` and ``columns``."""
    accepted_df = validated_df.filter("record_number > 0 AND reason IS NULL")
    return accepted_df.select("file_id", *columns, "song.*")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return rejected files (``record_number`` 0) and records, with ``reason`` and raw text."""
    return validated_df.filter("reason IS NOT NULL").drop("song")


def build_ingest_report(validated_df: DataFrame) -> DataFrame:
    """Return each file's ``accepted`` flag and ``n_loaded`` and ``n_rejected`` record counts."""
    is_record = F.col("record_number") > 0
    is_valid = F.col("reason").isNull()
    return validated_df.groupBy("file_id").agg(
        F.bool_and(is_record | is_valid).alias("accepted"),
        F.count_if(is_record & is_valid).alias("n_loaded"),
        F.count_if(is_record & ~is_valid).alias("n_rejected"),
    )


def infer_types(deliveries: DataFrame) -> DataFrame:
    """Infer the ``data_type`` of each column in each file from its well-formed records."""
    well_formed = (F.size("fields") == F.size("header")) & ~csv_text.has_unclosed_quote(
        F.col("record")
    )
    cells = (
        split_records(deliveries)
        .withColumn("fields", csv_text.fields(F.col("record")))
        .withColumn("fields", F.when(well_formed, F.col("fields")))
        .select(
            "file_id",
            "fields",
            F.posexplode_outer("header").alias("place", "column_name"),
        )
        .filter(F.col("place").isNotNull())
        .withColumn("value", F.get("fields", "place"))
    )
    value = F.col("value")
    type_rank = (
        F.when(value.isNull() | csv_text.is_missing_number(value), 0)
        .when(csv_text.is_integer(value), 1)
        .when(csv_text.is_decimal(value), 2)
        .otherwise(3)
    )
    return cells.groupBy(
        "file_id", (F.col("place") + 1).alias("column_number"), "column_name"
    ).agg(
        F.get(F.lit(list(_INFERRED_TYPES)), F.max(type_rank)).alias("data_type"),
        F.count(value).alias("n_records"),
    )
