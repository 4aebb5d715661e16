"""A Merkle manifest of a corpus: a root hash over all rows, and an inclusion proof for each row.

Each language's documents, sorted by id, are the leaves of a tree. The roots of those trees, the
*subroots*, are the leaves of a top-level tree. Every node is labelled with the interval
``[lo, hi)`` of the leaf ranks that it covers, which avoids traversing parent pointers:

* A node's ancestors are the nodes whose intervals contain its own. On each level, only one bucket
  of ranks can hold such a node, which turns the containment join into an equi-join.
* Its siblings under an ancestor are the children that cover the rest of that ancestor's interval.

Levels are processed in bands whose subtrees are at most 64 nodes wide. A leaf joins only the
ancestors in its band, and inherits the rest of its path from the band above. This bounds the rows
per join or grouping key by that width, regardless of a language's size. Everything uses built-in
SQL functions, and only the root is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.operators.joins import skew_join
from soundshelf.operators.ordering import with_row_numbers
from soundshelf.runtime import materialize, materialize_with_count

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BAND_NODES = 64
PATH_TYPE = "array<struct<before: string, after: string>>"
_COPIES_AT_ONCE = 100_000
_IS_ROOT = "hi - lo = size"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, each serialized as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    parts = []
    for value in (F.col(name).cast("string") for name in fields):
        length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        parts += [F.coalesce(length_prefix, F.lit("-")), value]
    return _hash(F.concat_ws("", *parts))


def compute_root_from_proof(leaf: Column | str, path: Column | str) -> Column:
    """Compute the root hash from only a leaf digest and its proof path."""
    return F.aggregate(
        path, leaf, lambda acc, step: _hash(F.concat(step.before, acc, step.after))
    )


def proof_digest(path: Column | str) -> Column:
    """Hash all sibling digests in a proof path, ordered from leaf to root and left to right."""
    siblings = F.transform(path, lambda step: F.concat(step.before, step.after))
    return _hash(F.array_join(siblings, ""))


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. ``root`` is the hex SHA-256 root, or None if it is empty."""

    documents: "_Forest"
    groups: "_Forest"
    fields: Sequence[str]
    root: str | None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        group: str = "lang",
        fields: Sequence[str] = FIELDS,
        fan_out: int = 2,
    ) -> "Manifest":
        """Hash every row of ``docs`` and build one tree for each value of ``group``.

        Each parent hashes the hex digests of ``fan_out`` consecutive nodes (possibly fewer at the
        end of a level), until one node remains. Null groups and ids sort first, and a null field
        hashes differently from an empty one. Rows with the same id are ordered by digest, and each
        duplicate row gets its own leaf. Columns outside ``fields`` are not hashed.
        """
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        if not {"doc_id", group} <= set(fields):
            raise ValueError(
                f"fields must include doc_id and {group}, which place a leaf"
            )
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        leaves = docs.select(
            tree.alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
        )
        documents = _Forest.grow(materialize(leaves), ["doc_id", "digest"], fan_out)
        subroots = documents.roots().selectExpr(
            "'*' AS tree", "tree AS below", "digest"
        )
        groups = _Forest.grow(materialize(subroots), ["below"], fan_out)
        root_rows = groups.roots().select("digest").collect()
        return cls(
            documents, groups, tuple(fields), root_rows[0].digest if root_rows else None
        )

    def nodes(self) -> DataFrame:
        """Return every node's ``tree``, ``level`` (0 for leaves), ``lo``, ``hi`` and ``digest``.

        ``tree`` is ``=<group>`` for a group, ``*`` for the top-level tree, and an empty string for
        the null group.
        """
        return self.documents.nodes().union(self.groups.nodes()).drop("size")

    def proofs(self) -> DataFrame:
        """Return each leaf's ``doc_id``, ``leaf``, ``subroot``, ``root`` and proof ``path``.

        A path has one step for each level up to the root, with the digests of the siblings
        ``before`` and ``after`` the leaf's own branch.
        """
        leaves = self.documents.bands[0].selectExpr(
            "tree", "lo", "doc_id", "digest AS leaf"
        )
        return self._with_paths(leaves).select(
            "doc_id", "leaf", "subroot", "root", "path"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning their :meth:`proofs` and the results.

        ``folded_root`` is computed from the row's current digest and the stored sibling digests,
        and the row is ``verified`` if it equals the root. If several leaves share an id, a row is
        matched to one with the same digest, falling back to the first. Duplicate rows are matched
        to duplicate leaves in order, and any extras reuse the last one. An unknown id has no proof
        and fails verification.
        """
        claims = materialize(self._placed(docs))
        unmatched = claims.filter("tree IS NULL").withColumn(
            "root", F.lit(self.root).cast("string")
        )
        matched = self._with_paths(claims.filter("tree IS NOT NULL"))
        return (
            matched.unionByName(unmatched, allowMissingColumns=True)
            .withColumn("folded_root", compute_root_from_proof("claimed", "path"))
            .select("doc_id", "leaf", "subroot", "root", "path", "folded_root")
            .withColumn("verified", F.expr("(folded_root = root) IS TRUE"))
        )

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``claimed`` digest and its matching ``tree``, ``lo`` and ``leaf``."""
        key = F.struct("doc_id").alias("key")
        claimed = leaf_digest(self.fields).alias("claimed")
        claims = docs.groupBy(key, claimed).agg(F.count("*").alias("copies"))
        claims, n_hot_keys = materialize_with_count(
            claims, (F.col("copies") > _COPIES_AT_ONCE).cast("int")
        )
        run = F.struct(
            "tree", F.min("lo").alias("lo"), F.max("lo").alias("last"), "digest"
        )
        runs = (
            self.documents.bands[0]
            .groupBy("doc_id", "tree", "digest")
            .agg(run.alias("run"))
        )
        first_run_by_id = runs.groupBy(key).agg(F.min("run").alias("namesake"))
        matched = (
            skew_join(claims, first_run_by_id, "key", spread_by="claimed", how="left")
            .join(runs.selectExpr("digest AS claimed", "run"), "claimed", "left")
            .select(
                "key.doc_id",
                "claimed",
                "copies",
                F.coalesce("run", "namesake").alias("run"),
            )
            .selectExpr(
                "*", f"explode(sequence(0, copies - 1, {_COPIES_AT_ONCE})) AS first"
            )
        )
        exploded = (
            matched.repartition("claimed", "first") if n_hot_keys else matched
        ).selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_COPIES_AT_ONCE}, copies) - 1)) AS copy",
        )
        leaf_exprs = (
            "run.tree",
            "least(run.lo + copy, run.last) AS lo",
            "run.digest AS leaf",
        )
        return exploded.selectExpr("doc_id", "claimed", *leaf_exprs)

    def _with_paths(self, leaves: DataFrame) -> DataFrame:
        root = self.groups.roots().select(
            "tree", "level", F.array().cast(PATH_TYPE).alias("path")
        )
        subroots = self.groups.bands[0].select("tree", "lo", "below")
        subroot_paths = self.groups.with_paths(subroots, root).selectExpr(
            "below AS tree", "path"
        )
        roots = self.documents.roots().selectExpr("tree", "level", "digest AS subroot")
        proofs = self.documents.with_paths(
            leaves, materialize(roots.join(subroot_paths, "tree"))
        )
        return proofs.withColumn("root", F.lit(self.root).cast("string"))


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored as rows of ``tree``, ``size`` (leaf count), ``level``, ``lo`` and ``hi``.

    ``bands[0]`` holds the leaves. Each later band holds the next ``depth`` levels, whose nodes also
    list their ``children``.
    """

    bands: list[DataFrame]
    fan_out: int
    depth: int

    @classmethod
    def grow(cls, leaves: DataFrame, order: Sequence[str], fan_out: int) -> "_Forest":
        depth = max(
            d for d in range(1, BAND_NODES) if d == 1 or fan_out**d <= BAND_NODES
        )
        ranked = with_row_numbers(leaves, ["tree"], order).selectExpr(
            *leaves.columns,
            "total AS size",
            "0 AS level",
            "before AS lo",
            "before + 1 AS hi",
        )
        forest = cls([], fan_out, depth)
        while True:
            needs_parent = F.expr(
                f"level = {len(forest.bands) * depth} AND NOT {_IS_ROOT}"
            )
            band = forest._next_band() if forest.bands else ranked
            band, n_pending = materialize_with_count(band, needs_parent.cast("int"))
            forest.bands.append(band)
            if not n_pending:
                return forest

    def nodes(self) -> DataFrame:
        dfs = (
            band.select("tree", "size", "level", "lo", "hi", "digest")
            for band in self.bands
        )
        return reduce(DataFrame.union, dfs)

    def roots(self) -> DataFrame:
        return self.nodes().filter(_IS_ROOT)

    def with_paths(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Add a proof ``path`` to rows that identify a leaf by ``tree`` and ``lo``.

        Args:
            roots: Each root's ``tree`` and ``level``, the remaining ``path`` above it, and any
                other columns to propagate to its leaves.
        """

        def get_roots_between(min_level: int, max_level: int) -> DataFrame:
            in_range = roots.filter(F.col("level").between(min_level, max_level))
            return in_range.drop("level").withColumn("lo", F.lit(0).cast("long"))

        single_leaf_paths = leaves.join(get_roots_between(0, 0), ["tree", "lo"])
        paths = []
        for band in reversed(range(len(self.bands) - 1)):
            base_level = band * self.depth
            base_nodes = self._feet(band).select("tree", "lo") if band else leaves
            bucket = self._bucket(base_level + self.depth)
            upper_paths = reduce(
                DataFrame.unionByName,
                paths,
                get_roots_between(base_level + 1, base_level + self.depth),
            )
            with_steps = base_nodes.join(self._steps(base_nodes, band), ["tree", "lo"])
            joined = with_steps.withColumn("bucket", bucket).join(
                upper_paths.withColumn("bucket", bucket).drop("lo"), ["tree", "bucket"]
            )
            paths = [
                joined.withColumn("path", F.concat("steps", "path")).drop(
                    "steps", "bucket"
                )
            ]
        return reduce(DataFrame.unionByName, paths, single_leaf_paths)

    def _steps(self, base_nodes: DataFrame, band: int) -> DataFrame:
        """Return the proof ``steps`` through the next band for each node at the top of ``band``."""
        levels = range(band * self.depth + 1, (band + 1) * self.depth + 1)
        ancestor_keys = F.array(
            *(
                F.struct(F.lit(n).alias("level"), self._bucket(n).alias("bucket"))
                for n in levels
            )
        )
        probes = (
            base_nodes.select("tree", "lo")
            .distinct()
            .select("*", F.inline(ancestor_keys))
        )
        bucket = F.get(ancestor_keys, F.col("level") - levels[0]).bucket.alias("bucket")
        ancestors = self.bands[band + 1].select(
            "tree", "level", bucket, F.struct("lo", "hi").alias("covered"), "children"
        )
        rank = F.col("lo")
        before = F.array_join(
            F.filter("children", lambda child: child.hi <= rank).digest, ""
        )
        after = F.array_join(
            F.filter("children", lambda child: child.lo > rank).digest, ""
        )
        step = F.struct(before.alias("before"), after.alias("after")).alias("step")
        return (
            probes.join(ancestors, ["tree", "level", "bucket"])
            .filter("covered.lo <= lo AND lo < covered.hi")
            .groupBy("tree", "lo")
            .agg(
                F.sort_array(F.collect_list(F.struct("level", step))).step.alias(
                    "steps"
                )
            )
        )

    def _next_band(self) -> DataFrame:
        """Build the next ``depth`` levels in one shuffle by hashing each subtree within one row."""
        base_level = (len(self.bands) - 1) * self.depth
        subtrees = (
            self._feet(len(self.bands) - 1)
            .groupBy("tree", "size", self._bucket(base_level + self.depth))
            .agg(
                F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias(
                    "row"
                )
            )
        )
        levels = []
        for level in range(base_level + 1, base_level + self.depth + 1):
            level_col = f"level_{level}"
            subtrees = subtrees.withColumn(
                level_col, self._parents(F.col("row"), level)
            )
            level_nodes = F.transform(
                level_col, lambda node: node.dropFields("level", "children")
            )
            subtrees = subtrees.withColumn("row", level_nodes)
            has_level = F.col("size") > self.fan_out ** (level - 1)
            levels.append(F.when(has_level, F.col(level_col)).otherwise(F.array()))
        return subtrees.select("tree", "size", F.inline(F.concat(*levels)))

    def _parents(self, nodes: Column, level: int) -> Column:
        def build_parent(children: Column) -> Column:
            return F.struct(
                F.lit(level).alias("level"),
                F.element_at(children, 1).lo.alias("lo"),
                F.element_at(children, -1).hi.alias("hi"),
                _hash(F.array_join(children.digest, "")).alias("digest"),
                children.alias("children"),
            )

        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(self.fan_out))
        return F.transform(
            F.transform(starts, lambda i: F.slice(nodes, i, self.fan_out)), build_parent
        )

    def _feet(self, band: int) -> DataFrame:
        """Return the non-root nodes at the top of a band, from which the next band is built."""
        return self.bands[band].filter(
            f"level = {band * self.depth} AND NOT {_IS_ROOT}"
        )

    def _bucket(self, level: int) -> Column:
        return F.expr(f"lo div {self.fan_out**level}")


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)
