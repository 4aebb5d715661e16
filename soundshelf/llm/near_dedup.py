"""Near-duplicate detection with SetSketch registers, verified against the full shingle sets.

1. Sketch each document's set of word shingles, and deduplicate documents with identical sets.
2. Split the registers into LSH bands. Documents that match on a whole band share a bucket.
3. Within each bucket, link candidate pairs whose estimated similarity could meet the threshold.
4. Re-read only the candidates and verify links by exact Jaccard similarity. A small cluster is
   compared as a single group. A larger one, which may be a long chain of revisions, is compared
   only within its buckets. The result is the connected components of the verified links.

Step 4 removes all false positives. False negatives occur only by chance: with the defaults, less
than once in a million pairs at a similarity of exactly 0.8, and far more rarely above it. Bucket
sizes are not capped; see :mod:`.linking` for how large buckets are split.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundshelf.llm.linking import CELL_ROWS, PairPredicate, find_linked_components
from soundshelf.llm.set_sketch import REGISTER, estimate_jaccard, sketch_sets
from soundshelf.llm.texts import (
    Ragged,
    rows_to_binary,
    sha256_digests,
    shingle_sets,
    slices_by_size,
)
from soundshelf.operators.joins import join_figures
from soundshelf.runtime import materialize, materialize_with_count

# Number of shingles that count as one extra row when sizing a cell.
_SHINGLES_PER_ROW = 1024
# Number of standard errors by which an estimate may fall below the threshold.
_MARGIN = 6
# Clusters of up to this many documents are cheaper to compare as one group than per bucket.
_SMALL_CLUSTER = 32


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the 64-bit hashes of a text's distinct n-grams of ``shingle_words`` words. A
    shorter text is a single shingle. A null, empty or blank text has an empty set and is never
    linked. For a lower threshold, use more or narrower bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_registers: int = 6
    cell_rows: int = CELL_ROWS

    @property
    def n_registers(self) -> int:
        return self.bands * self.band_registers

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

        A component's id is its smallest ``doc_id``, and that document is kept. Duplicate rows get
        the same result. A row with a null id joins the component of an identical shingle set if one
        has an id, and is otherwise kept with a null ``component_id``. Other columns are ignored,
        and empty input returns no rows.
        """
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        sketches = materialize(self._sketches(texts))
        distinct_sketches = materialize(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        registers = distinct_sketches.drop("digest")
        buckets = materialize(self._buckets(registers))
        candidates = find_linked_components(
            buckets, registers, self._may_be_linked, self.cell_rows
        )
        sets = materialize(
            self._sets(join_figures(texts, candidates, "doc_id", spread_by="doc_id"))
        )
        groups = _build_verification_groups(sets, buckets)
        verified = find_linked_components(
            groups, sets, self._are_linked, self.cell_rows
        )

        set_components = distinct_sketches.join(verified, "doc_id", "left").select(
            "digest", F.coalesce("component", "doc_id").alias("component")
        )
        rows = sketches.drop("registers")
        component = F.coalesce("component", "doc_id")
        return join_figures(
            rows, set_components, "digest", spread_by="doc_id", how="left"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one document per component with all of its columns.

        Rows are dropped by id, so rows with a null id and duplicates of a kept row are retained.
        """
        duplicate_ids = self.components(docs).filter("NOT kept").select("doc_id")
        aliases = [f"column_{i}" for i in range(len(docs.columns))]
        aliases[docs.columns.index("doc_id")] = "doc_id"
        deduped = join_figures(
            docs.toDF(*aliases), duplicate_ids, "doc_id", "doc_id", how="left_anti"
        )
        return deduped.select(*aliases).toDF(*docs.columns)

    def _described(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (rows, shingle sets) per batch slice, replacing text with set size and sketch."""
        for batch in batches:
            for part in slices_by_size(batch["text"], most_rows=1024):
                sets = shingle_sets(batch["text"][part], self.shingle_words)
                registers = rows_to_binary(sketch_sets(sets, self.n_registers))
                rows = batch[part].append_column("n_shingles", pa.array(sets.sizes))
                yield rows.append_column("registers", registers).drop_columns(
                    "text"
                ), sets

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, sets in self._described(batches):
                yield rows.append_column("digest", sha256_digests(sets))

        schema = "doc_id long, n_shingles long, registers binary, digest binary"
        return texts.mapInArrow(sketch_batches, schema)

    def _sets(self, texts: DataFrame) -> DataFrame:
        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, sets in self._described(batches):
                yield rows.append_column("shingles", sets.to_binary())

        schema = "doc_id long, component long, n_shingles long, registers binary, shingles binary"
        return (
            texts.distinct()
            .mapInArrow(shingle_batches, schema)
            .filter("n_shingles > 0")
        )

    def _buckets(self, sketches: DataFrame) -> DataFrame:
        """Return the members of LSH buckets with at least two documents, keyed by smallest id.

        Buckets with the same smallest id are merged. This preserves every candidate pair, and
        near-duplicates are compared once rather than in every band.
        """
        band_bytes = self.band_registers * REGISTER.itemsize
        band = F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
        entries = sketches.withColumn(
            "band", F.explode(F.lit(list(range(self.bands))))
        ).select(F.xxhash64("band", band).alias("bucket"), "doc_id")
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(F.min("doc_id").alias("group"), F.count("*").alias("size"))
            .filter("size > 1")
        )
        # Materialize first so that adaptive execution can split skewed buckets in the join.
        members = entries.join(materialize(shared_buckets.drop("size")), "bucket")
        return members.select("group", "doc_id", F.lit(1).alias("weight")).distinct()

    def _may_be_linked(self, rows: pa.Table) -> PairPredicate:
        """Build a predicate that filters pairs by set size and estimated Jaccard similarity."""
        sizes = rows["n_shingles"].to_numpy()
        registers = Ragged.from_binary(rows["registers"], REGISTER).values.reshape(
            len(rows), -1
        )
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.n_registers)
        cutoff = self.threshold - _MARGIN * (std_error + 1 / self.n_registers)

        def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
            mask = self._reaches_threshold(smaller, larger)
            left_regs = registers[left[mask]]
            right_regs = registers[right[mask]]
            # Skip maximum-likelihood estimation for pairs with too few matching registers.
            similar = (
                np.count_nonzero(left_regs == right_regs, axis=1)
                >= cutoff**2 * self.n_registers
            )
            mask[mask] = similar
            if similar.any():
                pair_sizes = sizes[left[mask]], sizes[right[mask]]
                mask[mask] = (
                    estimate_jaccard(
                        left_regs[similar], right_regs[similar], *pair_sizes
                    )
                    >= cutoff
                )
            return mask

        return is_candidate_pair

    def _are_linked(self, rows: pa.Table) -> PairPredicate:
        """Build a predicate that verifies candidate pairs by exact Jaccard similarity."""
        is_candidate_pair = self._may_be_linked(rows)
        sets = Ragged.from_binary(rows["shingles"], np.uint64)
        sizes = sets.sizes
        # Salt shingles by cell so that the pivots of all cells can share one membership array.
        salted = sets.values + np.repeat(rows["cell"].to_numpy().view(np.uint64), sizes)
        encoded = pa.array(salted).dictionary_encode()
        shingle_ids = Ragged(encoded.indices.to_numpy(), sets.offsets).to_binary()
        in_pivot = np.zeros(len(encoded.dictionary), np.int32)

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate_pair(left, right)
            if mask.any():
                left, right = left[mask], right[mask]
                left_ids = Ragged.from_binary(
                    shingle_ids.take(np.unique(left)), np.int32
                ).values
                right_ids = Ragged.from_binary(shingle_ids.take(right), np.int32)
                in_pivot[left_ids] = 1
                intersection = np.add.reduceat(
                    in_pivot.take(right_ids.values), right_ids.offsets[:-1]
                )
                in_pivot[left_ids] = 0
                union = sizes[left] + sizes[right] - intersection
                mask[mask] = self._reaches_threshold(intersection, union)
            return mask

        return is_near_duplicate

    def _reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        """Compare using integer arithmetic, so that a pair exactly at the threshold is linked."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def _build_verification_groups(candidates: DataFrame, buckets: DataFrame) -> DataFrame:
    """Group candidates for exact verification, deferring all but each document's first group."""
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    members = candidates.select("component", "doc_id", weight)
    sizes = members.groupBy("component").count().filter(F.col("count") > _SMALL_CLUSTER)
    large_clusters, n_large = materialize_with_count(sizes.select("component"))

    def join_large_clusters(how: str) -> DataFrame:
        return (
            join_figures(members, large_clusters, "component", "doc_id", how)
            if n_large
            else members
        )

    small_groups = join_large_clusters("left_anti").selectExpr(
        "component AS group", "doc_id", "weight"
    )
    if n_large == 0:
        return small_groups
    is_deferred = F.col("group") > F.min("group").over(Window.partitionBy("doc_id"))
    bucket_members = join_large_clusters("left_semi").join(
        buckets.drop("weight"), "doc_id"
    )
    return small_groups.withColumn("deferred", F.lit(False)).union(
        bucket_members.select(
            F.xxhash64("component", "group"), "doc_id", "weight", is_deferred
        )
    )
