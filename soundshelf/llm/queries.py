"""Jobs that each apply one corpus operator to a full input table and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.llm.bin_completion import EXTRA_SEARCH_STEPS
from soundshelf.llm.exact_dedup import find_duplicate_groups
from soundshelf.llm.html_text import extract_main_text
from soundshelf.llm.language_model import InterpolatedModel
from soundshelf.llm.merkle import Manifest
from soundshelf.llm.near_dedup import NearDuplicateDetector
from soundshelf.llm.packing import (
    POOL_PIECES,
    split_into_pieces,
    pack_pieces,
    compute_packing_gap,
)
from soundshelf.llm.pii import detect_pii_spans
from soundshelf.llm.quality import THRESHOLD, QualityModel
from soundshelf.llm.scratch import tidying_up
from soundshelf.llm.sentence_pieces import encode_pieces
from soundshelf.llm.spelling import extract_words, find_spelling_variants, count_words
from soundshelf.llm.token_files import read_token_files, write_token_files
from soundshelf.llm.tokenizing import TOKEN_ID_DTYPE, tokenize, tokenizer_path
from soundshelf.llm.web_archives import read_archive_index, read_records, write_archives
from soundshelf.runtime import materialize, output_folder
from soundshelf.sources.tables import repartition_if_small, read_table, write_table

# Tokenizer files used by the jobs, and their end-of-document token IDs.
PIECE_MODEL = "piece_bpe_32k.model"
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
# PII kinds that are detected regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = repartition_if_small(read_table(spark, input_dir, "pages"))
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sentence_piece_ids(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, then verify and decode the token IDs."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(_load_documents(spark, input_dir), model_file, verify=True)
    return encoded.select("doc_id", *_id_digests(), "parity", "round_trip", "ids")


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every document to the canonical document of its exact-duplicate group."""
    groups = find_duplicate_groups(_load_documents(spark, input_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Co-train a quality classifier on the corpus and its labels, and score every document."""
    docs = _load_documents(spark, input_dir)
    model = QualityModel.fit(docs, read_table(spark, input_dir, "labels"))
    scored = docs.select("doc_id", model.scores(docs).alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored.withColumn("kept", F.col("score") >= THRESHOLD)


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read them back to return a document index."""
    output_path = output_folder(spark, output_dir, "token_files")
    tokenizer_file = tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        tokenize(_load_documents(spark, input_dir), tokenizer_file, FILE_END_ID),
        output_path,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", *_id_digests()
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with an interpolated n-gram model trained on a 90% split."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return InterpolatedModel.fit(_load_documents(spark, input_dir), is_train).scores()


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicates (word bigram Jaccard >= 0.8) and mark each cluster's first as kept."""
    return NearDuplicateDetector(shingle_words=2).components(
        _load_documents(spark, input_dir)
    )


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    *,
    pool_pieces: int | None = POOL_PIECES,
    spare_steps: int | None = EXTRA_SEARCH_STEPS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Compute a plan for packing all documents into training sequences of 1,024 tokens.

    Every row also includes the ``n_sequences`` used and a ``lower_bound`` on the optimal count.
    Larger pools and more search steps may narrow that gap; None disables either limit.
    """
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(
        _load_documents(spark, input_dir), tokenizer_file, PACKING_END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    with tidying_up():
        assignments = pack_pieces(
            checksummed, pool_pieces=pool_pieces, spare_steps=spare_steps
        )
        packed = materialize(assignments)
    gap = compute_packing_gap(packed)._asdict()
    return packed.withColumns(
        {name: F.lit(count).cast("long") for name, count in gap.items()}
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the PII spans in every document as comma-separated ``kind:start:end`` entries."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    spans_df = _load_documents(spark, input_dir).select(
        "doc_id", detect_pii_spans("text").alias("found")
    )
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the web pages to WARC archives, then read them back to return record metadata."""
    output_path = output_folder(spark, output_dir, "web_archives")
    archives = write_archives(
        repartition_if_small(read_table(spark, input_dir, "pages")), output_path
    )
    records = read_records(read_archive_index(archives), payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def word_spellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each sufficiently long word to a much more frequent spelling at edit distance 1."""
    return find_spelling_variants(
        count_words(extract_words(_load_documents(spark, input_dir)))
    )


def document_proofs(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus's Merkle trees to ``nodes`` and return each document's inclusion proof."""
    manifest = Manifest.build(read_table(spark, input_dir, "documents"))
    write_table(manifest.nodes(), output_folder(spark, output_dir, "manifest"), "nodes")
    return manifest.proofs()


def _load_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has only a few files."""
    return repartition_if_small(read_table(spark, input_dir, "documents"))


def _id_digests() -> tuple[Column, Column]:
    n_tokens = (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
