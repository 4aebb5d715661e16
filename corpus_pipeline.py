"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Its result
is checkpointed to Parquet, so losing an executor does not recompute earlier stages.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.cli import main
from soundshelf.llm.bin_completion import EXTRA_SEARCH_STEPS
from soundshelf.llm.exact_dedup import drop_exact_duplicates
from soundshelf.llm.near_dedup import NearDuplicateDetector
from soundshelf.llm.packing import (
    POOL_PIECES,
    split_into_pieces,
    pack_pieces,
    compute_packing_gap,
)
from soundshelf.llm.pii import redact_pii
from soundshelf.llm.quality import QualityModel
from soundshelf.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from soundshelf.llm.scratch import tidying_up
from soundshelf.llm.tokenizing import tokenizer_path
from soundshelf.runtime import output_folder
from soundshelf.sources.tables import repartition_if_small, read_table, write_table

log = logging.getLogger("soundshelf.corpus_pipeline")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and the ``labels`` table.

    Null and blank texts are dropped. If either class is missing from the labels, all other rows
    are kept. Duplicate rows are kept or dropped together, and all columns are preserved. Texts are
    scored without truncation. Empty input returns an empty DataFrame.
    """
    docs = repartition_if_small(docs)
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null texts are treated as empty, null ids rank lowest, and all columns are preserved. Identical
    rows collapse to one. Texts are compared in full. Empty input returns an empty DataFrame.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each group of linked documents.

    Documents are linked if they share 80% of their five-word shingles. Rows with no words or a null
    id are kept, as are duplicates of a kept row. All columns are preserved. Texts are shingled
    without truncation. Empty input returns an empty DataFrame.
    """
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).drop_copies(
        repartition_if_small(docs)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with a placeholder for their type, and recompute ``n_chars``.

    All rows and other columns are preserved, and null texts stay null. Duplicate rows are redacted
    identically. Texts are scanned without truncation. Empty input returns an empty DataFrame.
    """
    redacted_df = repartition_if_small(docs).withColumn("text", redact_pii("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    pool_pieces: int | None = POOL_PIECES,
    spare_steps: int | None = EXTRA_SEARCH_STEPS,
) -> DataFrame:
    """Tokenize documents and return each piece's token ids and position in a training sequence.

    A null or empty text yields one piece containing the end token id, and long texts are split
    into as many pieces as needed. Duplicate rows are packed separately. Other columns are dropped,
    and empty input yields no pieces. ``pool_pieces`` and ``spare_steps`` are passed to
    ``pack_pieces``; None disables either limit.
    """
    pieces = split_into_pieces(
        repartition_if_small(docs), tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack_pieces(pieces, pool_pieces=pool_pieces, spare_steps=spare_steps)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    pool_pieces: int | None = POOL_PIECES,
    spare_steps: int | None = EXTRA_SEARCH_STEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing one output table named after each stage.

    ``pool_pieces`` and ``spare_steps`` limit the packing search; None disables either limit. The
    number of packed sequences is logged along with its theoretical lower bound.
    """
    output_path = output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is pack_sequences:
            stage = partial(stage, pool_pieces=pool_pieces, spare_steps=spare_steps)
        with tidying_up():
            docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    log.info(
        "packed into %d sequences; no packing has fewer than %d",
        *compute_packing_gap(docs),
    )
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
