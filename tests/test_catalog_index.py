"""Test that selective lookups on an indexed catalog avoid a full table scan."""

import random

import pytest
from pyspark.sql import functions as F
from soundshelf.operators.joins import build_in_filter
from tests.compare import count_scanned_rows
from tests.test_neighbours import pairs


def test_key_filter_is_pushed_down_to_sorted_table_scan(spark, out):
    ids_df = spark.range(5000, numPartitions=10).select(
        F.format_string("%04d", "id").alias("id")
    )
    ids_df.write.parquet(out)
    assert (
        count_scanned_rows(
            spark.read.parquet(out).filter(build_in_filter("id", ["0007", "4321"]))
        )
        == 1000
    )
