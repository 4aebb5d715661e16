"""Group spelling variants at edit distance 1, using an inverted index of variable-length grams.

For each word and position, we know which grams an edit would affect. A neighbour must appear in the
posting list of every unaffected gram, so the lists are merged shortest first:

1. If a rare gram is unaffected, its short posting list provides the candidates.
2. If only frequent grams are unaffected, their long lists are never built. Shuffling on a composite
   key of those grams intersects them. The resulting list has about one word per letter.
3. The remaining lists are applied as a count filter on gram bitmaps: a candidate is pruned if it is
   missing more of a word's grams than that word's bound allows.
4. The remaining candidates are verified character by character.

A pair is counted only in the list covering the first position where the words differ. Each pair is
therefore found exactly once, tasks pre-aggregate their pairs by word, and pairs are never shuffled.

Long words are indexed by zones (ranges of positions). If many words differ only within one zone,
their oversized list is split into lists for narrower zones, so it is never merged as a whole.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import coalesce_batches
from soundshelf.llm.texts import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    positions_within_lists,
    run_starts,
    slices_by_weight,
)
from soundshelf.llm.variable_grams import (
    GramDictionary,
    Grams,
    to_code_points,
    rebatch_words,
)
from soundshelf.operators.joins import join_figures
from soundshelf.runtime import materialize, materialize_with_count, task_count

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT, FORM_RATIO = 7, 2, 10
# Positions in longer words are bucketed into at most this many zones, to bound postings per word.
ZONES = 32
# A zone whose list has more postings than this is split into up to ZONES narrower zones.
CROWD = 256
_WORDS_PER_TASK = 40_000
_CHUNK_POSTINGS = 2**17
_CHUNK_BYTES = 2**24
_PAIRS_AT_ONCE = 2**20
_POSTINGS = "list long, word string, n long, grams long, bound short, shorter boolean, lo int, hi int"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters.

    Only A-Z is lower-cased. Null and empty texts produce no words, duplicate rows are not
    deduplicated, and other columns are ignored.
    """
    pattern = f"(?<![{letters}])[{letters}]{{{max(min_length, 1)},}}+"
    matches = docs.select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    )
    # translate() is slow, so use lower() for all-ASCII words, where the two are equivalent.
    lowered = F.when(F.octet_length("col") == F.length("col"), F.lower("col"))
    word = lowered.otherwise(F.translate("col", ascii_uppercase, ascii_lowercase))
    return matches.select("doc_id", word.alias("word"))


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by minimum length and count."""
    counts = words.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return counts.filter(F.col("n") >= max(min_count, 1))


def find_spelling_variants(
    counts: DataFrame,
    ratio: float = FORM_RATIO,
    dictionary: GramDictionary | None = None,
) -> DataFrame:
    """Map every word in a vocabulary to its canonical spelling.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    Null and empty words are dropped, null counts are treated as 0, and counts of duplicate words
    are summed. Words may be of any length. Other columns are ignored. Empty input returns no rows.

    Args:
        counts: Each ``word`` with its occurrence count ``n``.
        ratio: Minimum ratio of a form's count to the word's count. Must be greater than 1.
        dictionary: Gram dictionary, fitted on these words by default. Does not affect the result.

    Returns:
        ``word``, ``n``, and ``n_near``, the number of neighbours. ``form`` is the most frequent
        neighbour, with ties broken by code-point order, and ``form_n`` is its count; both are null
        unless it meets ``ratio``. ``root`` is the end of the chain of ``form`` links, or the word
        itself if it has no form.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    total_count = F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")
    words, n_words = materialize_with_count(
        counts.groupBy("word").agg(total_count).filter("word != ''")
    )
    n_tasks = task_count(counts.sparkSession, n_words, _WORDS_PER_TASK)
    partitioned = words.repartition(n_tasks, "word")
    neighbours = _find_word_neighbours(
        partitioned, dictionary or GramDictionary.fit(partitioned), n_tasks
    )
    is_form = (F.col("best_n") >= F.col("n") * ratio) & (F.col("best_n") > F.abs("n"))
    linked = words.join(neighbours, "word", "left").select(
        "word",
        F.when(is_form, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n"),
    )
    return _with_roots(materialize(linked)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def build_postings(words: pa.Table, dictionary: GramDictionary) -> pa.Table:
    """Build the postings for each ``word``. Each covers edits at positions ``lo`` to ``hi - 1``.

    Positions refer to the longer word of a pair, so each word is indexed again as the ``shorter``.
    """
    code_points = to_code_points(words["word"])
    grams = dictionary.decompose(code_points)
    lengths = code_points.sizes
    bits = np.uint64(1) << (grams.hash >> 58)
    bitmaps = np.bitwise_or.reduceat(
        bits, np.flatnonzero(run_starts(grams.owner))
    ).view(np.int64)
    bounds = grams.most_affected(lengths).astype(np.int16)
    tables = []
    for shorter in (False, True):
        word_idx, keys, lo, hi = _build_posting_keys(
            grams, lengths, shorter, dictionary.longest
        )
        columns = {"list": keys.view(np.int64)} | {
            c: words[c].take(word_idx) for c in ("word", "n")
        }
        columns |= {"grams": bitmaps[word_idx], "bound": bounds[word_idx]}
        columns |= {"shorter": np.full(len(keys), shorter)}
        tables.append(
            pa.table(columns | {"lo": lo.astype(np.int32), "hi": hi.astype(np.int32)})
        )
    return pa.concat_tables(tables)


def split_crowded(filed: DataFrame) -> DataFrame:
    """Recursively split lists of over ``CROWD`` postings into narrower zones, down to one position.

    Words stay in the same list only if they match outside the narrower zone, which holds for any
    pair that differs by one edit inside it. ``filed`` must contain the postings of all words with
    at least ``ZONES`` characters.
    """
    filed = materialize(filed)
    zoned = filed.filter(f"length(word) + int(shorter) > {ZONES}")
    list_stats = zoned.groupBy("list").agg(
        F.expr("count(*) AS size"), F.expr("max(hi - lo) AS widest")
    )
    oversized = list_stats.filter(f"size > {CROWD} AND widest > 1")
    widths = oversized.selectExpr("list", f"int(ceil(widest / {ZONES})) AS width")
    widths, n_oversized = materialize_with_count(widths)
    if not n_oversized:
        return filed
    with_widths = join_figures(filed, widths, "list", spread_by="word", how="left")
    starts = F.expr("explode(sequence(lo - lo % width, hi - 1, width))")
    outside_zone_sql = (
        "left(word, start), substring(word, start + width - int(shorter) + 1)"
    )
    subzone_columns = {
        "list": F.expr(f"xxhash64(list, start, {outside_zone_sql})"),
        "lo": F.expr("greatest(lo, start)"),
        "hi": F.expr("least(hi, start + width)"),
    }
    split = (
        with_widths.filter("width IS NOT NULL")
        .withColumn("start", starts)
        .withColumns(subzone_columns)
    )
    unsplit = with_widths.filter("width IS NULL").select(filed.columns)
    return unsplit.union(split_crowded(split.select(filed.columns)))


def candidates(postings: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a posting list and pass both words' count filters.

    The postings must be sorted by ``list`` and ``shorter``. A pair's first is never ``shorter``.
    """
    keys, shorter, bounds = (
        postings[name].to_numpy() for name in ("list", "shorter", "bound")
    )
    bitmaps = postings["grams"].to_numpy().view(np.uint64)
    row_idx = np.arange(len(keys))
    pair_counts = np.where(
        shorter, 0, np.searchsorted(keys, keys, "right") - row_idx - 1
    )
    for chunk in slices_by_weight(pair_counts, _PAIRS_AT_ONCE):
        left = np.repeat(row_idx[chunk], pair_counts[chunk])
        right = left + 1 + positions_within_lists(pair_counts[chunk])
        left_bits = bitmaps[left]
        right_bits = bitmaps[right]
        within_bounds = np.bitwise_count(left_bits & ~right_bits) <= bounds[left]
        within_bounds &= np.bitwise_count(right_bits & ~left_bits) <= bounds[right]
        yield left[within_bounds], right[within_bounds]


def _build_posting_keys(
    grams: Grams, lengths: np.ndarray, shorter: bool, pad: int
) -> tuple[np.ndarray, ...]:
    """Return each posting's word index, key and range. Equal unaffected grams give equal keys."""
    n_positions = lengths + shorter
    zone_width = -(-n_positions // ZONES)
    n_zones = -(-n_positions // zone_width)
    word_idx = np.repeat(np.arange(len(lengths)), n_zones)
    lo = positions_within_lists(n_zones) * zone_width[word_idx]
    hi = np.minimum(lo + zone_width[word_idx], n_positions[word_idx])

    # Offset all words onto one axis. The unaffected grams form two runs: a prefix and a suffix.
    stride = lengths.max() + 2 * pad
    first, last = (
        np.searchsorted(grams.owner, word_idx, side) for side in ("left", "right")
    )
    prefix_end = np.searchsorted(
        grams.owner * stride + grams.end, word_idx * stride + lo, "right"
    )
    suffix_start = np.searchsorted(
        grams.owner * stride + grams.start, word_idx * stride + hi - shorter
    )
    prefix_hashes = mix64(grams.hash + grams.start.view(np.uint64) * GOLDEN_GAMMA)
    suffix_hashes = mix64(
        ~grams.hash
        + (lengths[grams.owner] - grams.start).view(np.uint64) * GOLDEN_GAMMA
    )
    prefix_sums, suffix_sums = (
        np.cumulative_sum(h, include_initial=True)
        for h in (prefix_hashes, suffix_hashes)
    )
    keys = (
        prefix_sums[prefix_end]
        - prefix_sums[first]
        + suffix_sums[last]
        - suffix_sums[suffix_start]
    )

    # Key on a single rare gram if there is one: the prefix's first, otherwise the suffix's last.
    rare_idx = np.concatenate([[-1], np.flatnonzero(grams.rare), [len(grams.rare)]])
    first_rare = rare_idx[np.searchsorted(rare_idx, first)]
    last_rare = rare_idx[np.searchsorted(rare_idx, last) - 1]
    keys = np.where(last_rare >= suffix_start, suffix_hashes[last_rare], keys)
    keys = np.where(
        first_rare < prefix_end, prefix_hashes.take(first_rare, mode="clip"), keys
    )
    keys = mix64(keys + n_positions[word_idx].view(np.uint64))

    group_starts = np.flatnonzero(run_starts(keys) | run_starts(word_idx))
    return (
        word_idx[group_starts],
        keys[group_starts],
        lo[group_starts],
        np.maximum.reduceat(hi, group_starts),
    )


def _find_word_neighbours(
    words: DataFrame, dictionary: GramDictionary, n_tasks: int
) -> DataFrame:
    """For words with neighbours, return ``n_near`` and the most frequent (``best``, ``best_n``)."""
    dictionary_bc = words.sparkSession.sparkContext.broadcast(tuple(dictionary))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_words(batches):
            yield from build_postings(
                batch, GramDictionary(*dictionary_bc.value)
            ).to_batches(_CHUNK_POSTINGS)

    def merge_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for posting_lists in _rebatch_by_posting_list(batches):
            yield from _aggregate_neighbours(posting_lists).to_batches()

    is_long = F.length("word") >= ZONES
    if words.filter(is_long).count() > CROWD:
        long_df, short_df = (
            words.filter(c).mapInArrow(emit_postings, _POSTINGS)
            for c in (is_long, ~is_long)
        )
        postings = short_df.union(split_crowded(long_df))
    else:
        postings = words.mapInArrow(emit_postings, _POSTINGS)
    best_neighbour = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best"))
    return (
        postings.repartition(n_tasks, "list")
        .sortWithinPartitions("list", "shorter")
        .mapInArrow(
            merge_postings, "word string, n_near long, best string, best_n long"
        )
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbour.alias("top"))
        .selectExpr("word", "n_near", "top.best", "-top.rarity AS best_n")
    )


def _rebatch_by_posting_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted postings so that no posting list is split across tables."""
    pending = []
    for table in coalesce_batches(batches, _CHUNK_POSTINGS, _CHUNK_BYTES):
        table = pa.concat_tables([*pending, table])
        keys = table["list"].to_numpy()
        if last_list_start := int(np.searchsorted(keys, keys[-1])):
            yield table[:last_list_start]
        pending = [table[last_list_start:]]
    yield from pending


def _aggregate_neighbours(postings: pa.Table) -> pa.Table:
    """Verify candidates and return each posting's neighbour count and most frequent neighbour."""
    code_points = to_code_points(postings["word"])
    lo = postings["lo"].to_numpy()
    hi = postings["hi"].to_numpy()
    sort_keys = [("list", "ascending"), ("n", "descending"), ("word", "ascending")]
    sorted_idx = pc.sort_indices(postings, sort_keys).to_numpy()
    ranks = np.argsort(sorted_idx)
    n_near = np.zeros(len(postings), np.int64)
    best_rank = np.full(len(postings), len(postings))
    for left, right in candidates(postings):
        edit_pos = _find_edit_position(code_points, left, right)
        in_range = np.maximum(lo[left], lo[right]) <= edit_pos
        in_range &= edit_pos < np.minimum(hi[left], hi[right])
        for src, dst in (
            (left[in_range], right[in_range]),
            (right[in_range], left[in_range]),
        ):
            np.add.at(n_near, src, 1)
            np.minimum.at(best_rank, src, ranks[dst])
    matched_idx = np.flatnonzero(n_near)
    best_neighbours = postings.select(["word", "n"]).take(
        sorted_idx[best_rank[matched_idx]]
    )
    columns = [
        postings["word"].take(matched_idx),
        pa.array(n_near[matched_idx]),
        *best_neighbours.columns,
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _find_edit_position(
    words: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return where one substitution or deletion turns the left word into the right, or -1."""
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    lengths = words.sizes
    left_len = lengths[left]
    right_len = lengths[right]
    prefix_len = _match_length(
        words.values, starts[left], starts[right], np.minimum(left_len, right_len), 1
    )
    max_suffix_len = np.minimum(left_len - 1, right_len) - prefix_len
    suffix_len = _match_length(
        words.values, ends[left] - 1, ends[right] - 1, max_suffix_len, -1
    )
    return np.where(
        (prefix_len + suffix_len == left_len - 1) & (right_len <= left_len),
        prefix_len,
        -1,
    )


def _match_length(
    code_points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    most: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching characters from two offsets, stepping 1 or -1, up to ``most``."""
    n_matched = np.zeros(len(left), np.int64)
    active = np.flatnonzero(most > 0)
    while len(active):
        # Widen the lookahead as fewer pairs remain active, so long words need few iterations.
        lookahead = np.arange(
            min(max(1, 2**16 // len(active)), (most - n_matched)[active].max())
        )
        offsets = (
            np.minimum(n_matched[active, None] + lookahead, most[active, None] - 1)
            * step
        )
        is_equal = (
            code_points[left[active, None] + offsets]
            == code_points[right[active, None] + offsets]
        )
        run_length = np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
        n_matched[active] = np.minimum(n_matched[active] + run_length, most[active])
        active = active[
            (run_length == len(lookahead)) & (n_matched[active] < most[active])
        ]
    return n_matched


def _with_roots(linked: DataFrame) -> DataFrame:
    """Add ``root`` by following ``form`` links. Counts grow geometrically, so chains are short.

    Roots are propagated one link per iteration to avoid skew. The join key is always a word's own
    form, which only its neighbours can share, rather than a root, which a third of all words might.
    """
    edges = linked.filter("form IS NOT NULL").select("word", "form")
    internal_edges = materialize(
        edges.join(edges.selectExpr("form AS word").distinct(), "word")
    )
    roots = internal_edges.selectExpr("word AS form", "form AS root", "1 AS moved")
    changed = True
    while changed:
        next_roots = internal_edges.join(roots, "form", "left").selectExpr(
            "word AS form",
            "coalesce(root, form) AS root",
            "coalesce(moved, 0) AS moved",
        )
        roots, changed = materialize_with_count(next_roots, F.col("moved"))
    variants = linked.filter("form IS NOT NULL").join(
        roots.drop("moved"), "form", "left"
    )
    all_words = variants.unionByName(
        linked.filter("form IS NULL"), allowMissingColumns=True
    )
    return all_words.withColumn("root", F.coalesce("root", "form", "word"))
