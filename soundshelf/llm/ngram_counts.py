"""Corpus-wide counts for every n-gram of every document, without exploding to one row per token.

Documents are batched into *blocks* of about a million tokens. A block pre-aggregates its n-grams
and sends each distinct one to the *shard* that owns its 64-bit key. The shard sums the counts from
all blocks and replies with the totals in request order. A frequent n-gram therefore costs one entry
per block, no count is pruned, and no count table is broadcast. Keys and counts are shuffled as
packed lists, one n-gram length at a time, so that only one such shuffle is on disk at once.

A larger corpus has more shards, which shortens the list that a block sends to each. To avoid
per-list overhead, all lists of a block or shard are encoded together. Beyond a few thousand shards,
blocks send their lists to *relays*, an intermediate aggregation stage. A relay merges many blocks'
requests for one key range, queries that range's shards as if it were a block, and routes the
replies back. This keeps lists long, and a frequent n-gram then costs its shard one entry per relay.

A document's tokens are its words followed by one end token.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import coalesce_batches
from soundshelf.llm.texts import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    sizes_to_offsets,
    run_starts,
    slices_by_size,
    slices_by_weight,
    word_hashes,
)
from soundshelf.llm.varints import delta_decode, from_varints, delta_encode, to_varints
from soundshelf.runtime import (
    eager_shuffle_cleanup,
    materialize_with_count,
    shuffle_tasks,
    task_count,
)

BLOCK_BYTES = 8 * 2**20
TOKENS_PER_SHARD = 1_500_000
# Maximum number of request lists that a block sends.
MAX_FAN_OUT = 4096
_SHARDS_PER_TASK = 32
_TOKENS_PER_TASK = 30_000_000
_TOKENS_AT_ONCE = 2**17
_END = 0
_REQUESTS = "block long, role int, shard int, gaps binary, lows binary, counts binary"
_REPLIES = (
    "block long, role int, shard int, total binary, retained binary, n_distinct long"
)


class TrainingRole(IntEnum):
    """A document's role in training. Deleted documents count in ``total`` but not ``retained``."""

    UNSEEN = 0
    RETAINED = 1
    DELETED = 2


class TokenCounts(NamedTuple):
    """Counts for a batch of documents. Matrix row ``n - 1`` is for the n-gram ending at each token.

    Attributes:
        offsets: The start offset of each document's tokens.
        counts: How often the n-gram occurs in the training data.
        contexts: How often its first ``n - 1`` tokens occur there followed by any token.
    """

    doc_ids: pa.Array
    role: int
    offsets: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class NgramCounts:
    """The materialized blocks of a corpus, and the n-gram counts that the shards returned for them.

    Attributes:
        sizes: The document and token counts for each role.
        n_words: The number of distinct tokens in the training data.
    """

    order: int
    blocks: DataFrame
    replies: DataFrame
    sizes: np.ndarray
    n_words: int

    @classmethod
    def gather(
        cls, docs: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
    ) -> "NgramCounts":
        """Count n-grams up to ``order`` in rows of ``doc_id``, ``text`` and ``role``."""
        spark = docs.sparkSession
        blocks, n_tokens = materialize_with_count(
            _blocks(docs, block_bytes), F.col("n_tokens")
        )
        sizes = np.zeros((len(TrainingRole), 2), np.int64)
        totals = blocks.groupBy("role").agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
        for role, *role_totals in totals.collect():
            sizes[role] = role_totals
        n_shards = max(
            shuffle_tasks(spark), task_count(spark, n_tokens, TOKENS_PER_SHARD)
        )
        replies, n_distinct = zip(
            *(_exchange_counts(blocks, n, n_shards) for n in range(1, order + 1))
        )
        return cls(
            order, blocks, reduce(DataFrame.union, replies), sizes, n_distinct[0]
        )

    @property
    def n_training_tokens(self) -> int:
        return int(self.sizes[TrainingRole.RETAINED :, 1].sum())

    def map_all(
        self, step: Callable[[TokenCounts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``step`` to all documents, using counts from all training documents."""
        return self._map(
            step,
            schema,
            list(TrainingRole),
            "total",
            self.sizes[TrainingRole.RETAINED :].sum(axis=0),
        )

    def map_deleted(
        self, step: Callable[[TokenCounts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``step`` to the deleted documents, using counts from the retained documents."""
        return self._map(
            step,
            schema,
            [TrainingRole.DELETED],
            "retained",
            self.sizes[TrainingRole.RETAINED],
        )

    def _map(
        self,
        step: Callable,
        schema: str,
        roles: list[TrainingRole],
        count_col: str,
        training_sizes: np.ndarray,
    ) -> DataFrame:
        order, (n_docs, n_tokens) = self.order, training_sizes

        def iter_counts(
            block: pa.StructScalar, replies: pa.Table
        ) -> Iterator[TokenCounts]:
            role = block["role"].as_py()
            offsets = _offsets(block)
            role_replies = replies.filter(pc.field("role") == role).sort_by("shard")
            totals = np.empty((order, offsets[-1]))
            for n, keys in zip(range(1, order + 1), _ngram_keys(block)):
                key_counts = from_varints(
                    role_replies.filter(pc.field("n") == n)[count_col]
                )
                totals[n - 1] = key_counts.values[_dense_ranks(keys)]
            for part in slices_by_weight(np.diff(offsets), _TOKENS_AT_ONCE):
                bounds = offsets[part.start : part.stop + 1]
                counts = totals[:, bounds[0] : bounds[-1]]
                contexts = np.roll(counts, (1, 1), axis=(0, 1))
                contexts[:, bounds[:-1] - bounds[0]] = n_docs
                contexts[0] = n_tokens
                doc_ids = block["doc_ids"].values[part]
                yield TokenCounts(doc_ids, role, bounds - bounds[0], counts, contexts)

        def apply_step(blocks: pa.Table, replies: pa.Table) -> pa.Table:
            parts = (
                part
                for block in blocks.to_struct_array()
                for part in iter_counts(block, replies)
            )
            return pa.concat_tables(map(step, parts))

        spark = self.blocks.sparkSession
        n_tokens_read = self.sizes[roles, 1].sum()
        n_tasks = max(
            shuffle_tasks(spark), task_count(spark, n_tokens_read, _TOKENS_PER_TASK)
        )

        def group_by_block(df: DataFrame) -> GroupedData:
            filtered = df.filter(F.col("role").isin([int(role) for role in roles]))
            return filtered.repartition(n_tasks, "block").groupBy("block")

        replies = group_by_block(
            self.replies.select("block", "role", "n", "shard", count_col)
        )
        return (
            group_by_block(self.blocks)
            .cogroup(replies)
            .applyInArrow(apply_step, schema)
        )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block and role, holding its documents' dictionary-encoded tokens."""

    def tokenize(rows: pa.Table) -> dict:
        words = [
            word_hashes(rows["text"][part]) for part in slices_by_size(rows["text"])
        ]
        tokens = [np.insert(hashes, offsets[1:], _END) for hashes, offsets in words]
        encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
        return {
            "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "n_tokens": [len(encoded)],
            "sizes": [_pack(np.concatenate([part.sizes + 1 for part in words]))],
            "vocabulary": [_pack(encoded.dictionary.to_numpy())],
            "codes": [_pack(encoded.indices.to_numpy())],
        }

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            b[part]
            for b in batches
            for part in slices_by_size(b["text"], block_bytes // 8)
        )
        for chunk in coalesce_batches(parts, rows=block_bytes, size=block_bytes):
            for role in chunk["role"].unique():
                rows = chunk.filter(pc.equal(chunk["role"], role))
                key_columns = {
                    "block": pa.array([chunk["row"][0]]),
                    "role": pa.array([role]),
                }
                yield pa.record_batch(key_columns | tokenize(rows))

    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        build_blocks,
        "block long, role int, doc_ids array<long>, n_tokens long, "
        "sizes binary, vocabulary binary, codes binary",
    )


def _offsets(block: pa.StructScalar) -> np.ndarray:
    return sizes_to_offsets(_unpack(block["sizes"]).view(np.int64))


def _ngram_keys(block: pa.StructScalar) -> Iterator[np.ndarray]:
    """Yield the hash keys of the n-grams ending at each token of a block, for n = 1, 2, ..."""
    starts = _offsets(block)[:-1]
    keys = tokens = _unpack(block["vocabulary"])[_unpack(block["codes"]).view(np.int64)]
    for padding in count(1):
        yield keys
        context = np.roll(keys, 1)
        context[starts] = padding
        keys = mix64(context * GOLDEN_GAMMA + tokens)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's index among the sorted distinct keys, which matches request order."""
    return np.unique(keys, return_inverse=True)[1]


def _exchange_counts(blocks: DataFrame, n: int, n_shards: int) -> tuple[DataFrame, int]:
    """Return the materialized replies and the distinct training n-gram count for length ``n``."""

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_requests in coalesce_batches(batches, rows=np.inf):
            yield from _reply(shard_requests).to_batches()

    requests = _build_requests(blocks, n, min(n_shards, MAX_FAN_OUT))
    if n_shards <= MAX_FAN_OUT:
        replies = requests.repartitionById(n_shards, "shard").mapInArrow(
            aggregate_shard, _REPLIES
        )
    else:
        replies = _relay_requests(
            requests, MAX_FAN_OUT, math.ceil(n_shards / MAX_FAN_OUT)
        )
    with eager_shuffle_cleanup(blocks.sparkSession):
        return materialize_with_count(
            replies.withColumn("n", F.lit(n)), F.col("n_distinct")
        )


def _relay_requests(
    requests: DataFrame, n_ranges: int, shards_per_range: int
) -> DataFrame:
    """Resolve key-range requests through ``shards_per_range`` relays and shards for each range."""
    n_shards = n_ranges * shards_per_range
    n_tasks = task_count(requests.sparkSession, n_shards, _SHARDS_PER_TASK)

    def merge_requests(incoming: pa.Table) -> pa.Table:
        all_keys = delta_decode(incoming["gaps"], incoming["lows"]).values
        keys, key_indices = np.unique(all_keys, return_inverse=True)
        counts = np.bincount(key_indices, from_varints(incoming["counts"]).values)
        return pa.table(
            _split_by_shard(
                incoming["relay"][0], incoming["role"][0], keys, counts, n_shards
            )
        )

    def route_replies(incoming: pa.Table, shard_replies: pa.Table) -> pa.Table:
        keys, offsets = delta_decode(incoming["gaps"], incoming["lows"])
        key_indices = _dense_ranks(keys)
        shard_replies = shard_replies.sort_by("shard")
        replies = {name: incoming[name] for name in ("block", "role", "shard")}
        for name in ("total", "retained"):
            counts = from_varints(shard_replies[name]).values
            lists = (
                Ragged(counts[key_indices], offsets)
                if len(counts)
                else Ragged(counts, 0 * offsets)
            )
            replies[name] = to_varints(lists)
        n_distinct = np.zeros(len(incoming), np.int64)
        n_distinct[0] = shard_replies["n_distinct"].to_numpy().sum()
        return pa.table(replies | {"n_distinct": n_distinct})

    def group_by_keys(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(n_tasks, *keys).groupBy(*keys)

    relay = F.col("shard") * shards_per_range + F.pmod(
        F.xxhash64("block"), F.lit(shards_per_range)
    )
    by_relay = group_by_keys(requests.withColumn("relay", relay), "relay", "role")
    by_shard = group_by_keys(by_relay.applyInArrow(merge_requests, _REQUESTS), "shard")
    replies_df = by_shard.applyInArrow(_reply, _REPLIES).withColumnRenamed(
        "block", "relay"
    )
    return by_relay.cogroup(group_by_keys(replies_df, "relay", "role")).applyInArrow(
        route_replies, _REPLIES
    )


def _build_requests(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Build one request per block and shard, holding sorted n-gram keys and their local counts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            (all_keys,) = islice(_ngram_keys(block), n - 1, n)
            keys, counts = np.unique(all_keys, return_counts=True)
            counts *= block["role"].as_py() != TrainingRole.UNSEEN
            yield _split_by_shard(block["block"], block["role"], keys, counts, n_shards)

    return blocks.mapInArrow(count_ngrams, _REQUESTS)


def _split_by_shard(
    block: pa.Scalar,
    role: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
) -> pa.RecordBatch:
    """Range-partition sorted keys and their counts into one request per shard that owns a key."""
    shard_ids = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    starts = np.flatnonzero(run_starts(shard_ids))
    bounds = np.append(starts, len(keys))
    gaps, lows = delta_encode(Ragged(keys, bounds))
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(starts)),
            "role": pa.repeat(role, len(starts)),
            "shard": shard_ids[starts],
            "gaps": gaps,
            "lows": lows,
            "counts": to_varints(Ragged(counts, bounds)),
        }
    )


def _reply(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by key and return one reply per request.

    The first reply also holds the shard's number of distinct keys seen in training.
    """
    keys = delta_decode(requests["gaps"], requests["lows"])
    roles = requests["role"].to_numpy()
    key_indices = pa.array(keys.values).dictionary_encode().indices.to_numpy()
    counts = from_varints(requests["counts"]).values
    key_roles = np.repeat(roles, keys.sizes)
    total = np.bincount(key_indices, counts)
    retained = np.bincount(key_indices, counts * (key_roles == TrainingRole.RETAINED))
    deleted_offsets = sizes_to_offsets(keys.sizes * (roles == TrainingRole.DELETED))
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[0] = np.count_nonzero(total)
    count_columns = {
        "total": to_varints(Ragged(total[key_indices], keys.offsets)),
        "retained": to_varints(
            Ragged(
                retained[key_indices[key_roles == TrainingRole.DELETED]],
                deleted_offsets,
            )
        ),
        "n_distinct": n_distinct,
    }
    return pa.table(
        {name: requests[name] for name in ("block", "role", "shard")} | count_columns
    )


def _pack(numbers: np.ndarray) -> bytes:
    """Compress integers with zstd after a byte shuffle, which groups bytes by significance."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    header = np.array([len(numbers), width], "<u4").tobytes()
    return header + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    size, width = np.frombuffer(buffer, "<u4", 2).tolist()
    planes = np.frombuffer(pa.decompress(buffer[8:], size * width, "zstd"), np.uint8)
    byte_matrix = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(width, size)):
        byte_matrix[:, byte_index] = plane
    return byte_matrix.view("<u8").ravel()
