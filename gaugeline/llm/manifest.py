"""A Merkle tree manifest for a dataset, with a single root hash and an inclusion proof for each row.

Each group of rows has its own tree, and a top-level tree combines the groups' subroots. Trees are split into *tiles*,
subtrees of a fixed height, and the roots of one tier of tiles are the input nodes of the next. Tiers are hashed
bottom-up, then each tile's path to the root is propagated top-down, so a task only needs to hold one tile and one path
regardless of group size.

Each parent node caches the SHA-256 state before each of its children. To recompute its digest with one child replaced,
it resumes from that slot's state and hashes the new value and the right siblings; left siblings are never rehashed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    first,
    forall,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    when,
)

from gaugeline.llm.arrays import to_list_array
from gaugeline.llm.frames import stored
from gaugeline.operators.ranking import get_max_count, with_rank
from gaugeline.operators.skew import aggregate_for_skew_join

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TILE_KEY = ["tree", "tile"]
_PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.list_(pa.string())})


class ParentNode:
    """An internal Merkle node that hashes its children's hex digests and caches the hash state before each child."""

    def __init__(self, children: Sequence[bytes]):
        self.children = children
        self._states = []
        state = sha256()
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest recomputed with the child at ``slot`` replaced."""
        state = self._states[slot].copy()
        state.update(replacement)
        for sibling in self.children[slot + 1 :]:
            state.update(sibling)
        return state.hexdigest().encode()


class _Tile:
    """The ancestors of a range of consecutive nodes, both within the tile and along its path to the root.

    A *step* is a (parent, slot) pair. Row i of ``routes`` holds the indices of the steps from node i upwards.
    """

    def __init__(
        self, digests: Sequence[str], levels: int, arity: int, path: Sequence[dict] = ()
    ):
        nodes, positions = [digest.encode() for digest in digests], np.arange(
            len(digests)
        )
        self.steps: list[tuple[ParentNode, int]] = []
        self.routes = np.empty((len(nodes), levels + len(path)), np.int64)
        for level in range(levels):
            self.routes[:, level] = len(self.steps) + positions // arity**level
            parents = [ParentNode(children) for children in batched(nodes, arity)]
            self.steps += [
                (parent, slot)
                for parent in parents
                for slot in range(len(parent.children))
            ]
            nodes = [parent.digest for parent in parents]
        [self.top] = nodes
        for level, step in enumerate(path, start=levels):
            children = [sibling.encode() for sibling in step["siblings"]]
            children.insert(step["slot"], self.top)
            parent, self.routes[:, level] = ParentNode(children), len(self.steps)
            self.steps.append((parent, step["slot"]))
            self.top = parent.digest

    def proofs(self) -> pa.Array:
        """Return each node's inclusion proof: its slot and siblings at every level."""
        steps = [
            (slot, [*parent.children[:slot], *parent.children[slot + 1 :]])
            for parent, slot in self.steps
        ]
        num_nodes, depth = self.routes.shape
        return to_list_array(
            pa.array(steps, _PROOF_STEP_TYPE).take(self.routes.ravel()),
            np.full(num_nodes, depth),
        )

    def fold(self, position: int, replacement: str) -> bytes:
        """Return the root digest recomputed with only the node at ``position`` replaced."""
        digest = replacement.encode()
        for step_index in self.routes[position].tolist():
            parent, slot = self.steps[step_index]
            digest = parent.fold(slot, digest)
        return digest


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    encoded = (coalesce(text, lit("-")) for text in length_prefixed)
    return sha2(concat(*encoded), 256)


def verify_proof(
    root: str, proof: Column | str = "proof", fields: Sequence[str] = DOCUMENT_FIELDS
) -> Column:
    """Check a row's fields against a published ``root``, using the ``proof`` returned by ``Manifest.verify``.

    This needs no manifest and no shuffle, so any subset of a dataset can be shared with its proofs and verified
    independently. The result is never null: a null or malformed proof returns false. Siblings must be hex digests,
    since arbitrary text would allow a forged proof that presents a real row as the parent of a digest it contains.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        left = array_join(
            F.filter(step.siblings, lambda _, index: index < step.slot), ""
        )
        right = array_join(
            F.filter(step.siblings, lambda _, index: index >= step.slot), ""
        )
        are_digests = forall(
            step.siblings, lambda sibling: sibling.rlike(r"^[0-9a-f]{64}\z")
        )
        is_valid = are_digests & step.slot.between(0, size(step.siblings))
        return when(is_valid, sha2(concat(left, node, right), 256))

    return coalesce(
        aggregate(proof, leaf_digest(fields), hash_parent) == root, lit(False)
    )


def _add_node_positions(nodes_df: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's zero-based position in its ``tree`` (``place``) and the tree's node count (``width``)."""
    return with_rank(nodes_df, ["tree"], order_by).selectExpr(
        *nodes_df.columns, "rank - 1 AS place", "group_size AS width"
    )


def _build_tiers(
    nodes_df: DataFrame, arity: int, tile_height: int
) -> Iterator[DataFrame]:
    """Hash positioned nodes into successive tiers of tiles until each tree fits in a single tile.

    Each node's ``below`` column identifies the tile or document it was computed from.
    """
    tile_size = arity**tile_height
    max_width = get_max_count(nodes_df, "width")
    # Hashing stops once a tree is down to one node. A partial last tile has as many levels as the others in its tree.
    levels = sum(
        (col("width") > arity**level).cast("int") for level in range(tile_height)
    )

    @arrow_udf("string")
    def compute_tile_root(digests: pa.Array, heights: pa.Array) -> pa.Array:
        tiles = (
            _Tile(tile_digests.as_py(), height.as_py(), arity)
            for tile_digests, height in zip(digests, heights)
        )
        return pa.array([tile.top for tile in tiles], pa.string())

    while True:
        grouped = nodes_df.groupBy(
            "tree", expr(f"place DIV {tile_size} AS tile"), "width"
        )
        tiles_df = grouped.agg(
            expr("sort_array(collect_list(struct(place, digest, below))) AS nodes")
        )
        tiles_df = tiles_df.select(
            *_TILE_KEY, "width", levels.alias("levels"), "nodes.digest", "nodes.below"
        )
        yield (
            tiles_df := stored(
                tiles_df.withColumn("top", compute_tile_root("digest", "levels")),
                "tiles",
            )
        )
        if max_width <= tile_size:
            return
        max_width = -(-max_width // tile_size)
        width_expr = f"(width + {tile_size - 1}) DIV {tile_size} AS width"
        nodes_df = tiles_df.selectExpr(
            "tree",
            "tile AS place",
            width_expr,
            "top AS digest",
            "struct(tree, tile) AS below",
        )


def _expand_tile_batches(
    batches: Iterator[pa.RecordBatch], arity: int
) -> Iterator[pa.RecordBatch]:
    """Expand tiles and their paths into one row per node, with its proof and the root recomputed from any replacement."""
    for row in (
        batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
    ):
        digests = row["digest"].flatten()
        tile = _Tile(
            digests.to_pylist(), row["levels"][0].as_py(), arity, row["path"][0].as_py()
        )
        columns = {
            "below": row["below"].flatten(),
            "digest": digests,
            "path": tile.proofs(),
        }
        columns |= {
            name: pa.repeat(row[name][0], len(digests)) for name in ("subroot", "root")
        }
        replacements = row["replacement"][0].as_py() or [None] * len(digests)
        recomputed_roots = [
            digest and tile.fold(position, digest)
            for position, digest in enumerate(replacements)
        ]
        yield pa.record_batch(
            columns | {"folded_root": pa.array(recomputed_roots, pa.string())}
        )


def _explode_tiles(tiles_df: DataFrame, arity: int) -> DataFrame:
    below_type = tiles_df.schema["below"].dataType.elementType.simpleString()
    schema = f"below {below_type}, digest string, path {_PROOF_SCHEMA}, subroot string, root string, folded_root string"
    projected_df = tiles_df.select(
        "below", "digest", "levels", "path", "subroot", "root", "replacement"
    )
    return projected_df.mapInArrow(partial(_expand_tile_batches, arity=arity), schema)


def _propagate_paths_down(
    tiers: Sequence[DataFrame], paths_df: DataFrame, arity: int
) -> DataFrame:
    """Propagate Merkle paths from the highest tier's tiles down to the tiles below the lowest tier."""
    for tier_df in reversed(tiers):
        tiles_df = tier_df.join(paths_df, _TILE_KEY).withColumn(
            "replacement", lit(None).cast("array<string>")
        )
        paths_df = _explode_tiles(tiles_df, arity).select(
            "below.*", "path", "subroot", "root"
        )
    return paths_df


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``leaves`` with their tile assignments, and the ``paths`` from those tiles to the root."""

    leaves: DataFrame
    paths: DataFrame
    fields: tuple[str, ...]
    arity: int

    @property
    def root(self) -> str | None:
        """The Merkle root over all rows, or None for an empty dataset."""
        return next((row.root for row in self.paths.select("root").take(1)), None)

    def write(self, output_dir: str) -> None:
        """Write the manifest as Parquet to a new directory."""
        self.leaves.write.parquet(f"{output_dir}/leaves")
        self.paths.write.parquet(f"{output_dir}/paths")
        metadata_cols = lit(list(self.fields)).alias("fields"), lit(self.arity).alias(
            "arity"
        )
        self.paths.sparkSession.range(1, numPartitions=1).select(
            *metadata_cols
        ).write.parquet(f"{output_dir}/shape")

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Manifest":
        """Load a manifest saved by ``write``."""
        leaves_df, paths_df, metadata_df = (
            spark.read.parquet(f"{input_dir}/{table}")
            for table in ("leaves", "paths", "shape")
        )
        fields, arity = metadata_df.first()
        return cls(leaves_df, paths_df, tuple(fields), arity)

    def verify(self, received_df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset row by row, so that a modified row does not invalidate the others.

        Returns one row per leaf with its ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` (its ``slot`` and
        ``siblings`` at each level, bottom-up). ``folded_root`` is the root recomputed from this proof and the received
        row with the same ID, and ``verified`` is true if it equals ``root``.

        A leaf whose ID was not received has a null ``folded_root`` and fails verification. ID matching is null-safe.
        If several received rows share an ID, the one matching the leaf's digest is used if present, otherwise the one
        with the smallest digest. Exact duplicates count once. Other columns are ignored.
        """
        digests_df = received_df.select(
            struct("doc_id").alias("id"), leaf_digest(self.fields).alias("leaf")
        )
        digests_df = stored(digests_df, "received-leaves")
        distinct_digests_df = aggregate_for_skew_join(
            digests_df, "leaf", first(lit(True)).alias("intact")
        )
        min_digest_df = aggregate_for_skew_join(
            digests_df, "id", F.min("leaf").alias("least")
        )
        node_expr = "struct(place, doc_id AS below, leaf AS digest, if(intact, leaf, least) AS replacement)"
        tiles_df = (
            self.leaves.withColumn("id", struct("doc_id"))
            .join(distinct_digests_df, "leaf", "left")
            .join(min_digest_df, "id", "left")
            .groupBy(*_TILE_KEY)
            .agg(expr(f"sort_array(collect_list({node_expr})) AS nodes"))
            .join(self.paths, _TILE_KEY)
            .select("*", "nodes.below", "nodes.digest", "nodes.replacement")
        )
        return _explode_tiles(tiles_df, self.arity).selectExpr(
            *("below AS doc_id", "digest AS leaf", "subroot", "root", "path AS proof"),
            *("folded_root", "folded_root <=> root AS verified"),
        )

    def unlisted(self, received_df: DataFrame) -> DataFrame:
        """Return the received rows whose digest is not in the manifest because they were modified or added."""
        manifest_digests_df = self.leaves.select("leaf")
        hashed_df = received_df.select(
            struct("*").alias("row"), leaf_digest(self.fields).alias("leaf")
        )
        return hashed_df.join(
            aggregate_for_skew_join(manifest_digests_df, "leaf"), "leaf", "left_anti"
        ).select("row.*")


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    arity: int = 2,
    tile_nodes: int = 512,
) -> Manifest:
    """Hash each row's ``fields`` into a leaf, the leaves of each group into a subroot, and the subroots into a root.

    Leaves are sorted by ``doc_id``, nulls first, with ties broken by digest. Groups are sorted bytewise by
    ``group_col``, nulls first. Until a tree has a single node, each batch of ``arity`` consecutive nodes is replaced by
    the SHA-256 of their concatenated hex digests. A partial last batch is hashed too, even if it has only one node. A
    group with a single leaf uses it as its subroot, and a single subroot is used as the root.

    Null and empty fields hash differently, text is never truncated, duplicate rows each get a leaf, other columns are
    ignored, and empty input has no leaves and no root. ``tile_nodes`` bounds the work per task and does not affect any
    digest.
    """
    if arity < 2 or "doc_id" not in fields:
        raise ValueError(
            "A manifest needs an arity of at least 2, and doc_id among its fields."
        )
    tile_height = max(
        1,
        sum(
            arity**levels <= tile_nodes for levels in range(1, tile_nodes.bit_length())
        ),
    )
    tree_key = coalesce(concat(lit("+"), col(group_col).cast("string")), lit("")).alias(
        "tree"
    )
    hashed_df = stored(
        docs.select("doc_id", tree_key, leaf_digest(fields).alias("digest")), "leaves"
    )
    leaves_df = _add_node_positions(hashed_df, "doc_id", "digest")
    group_tiers = list(
        _build_tiers(leaves_df.withColumnRenamed("doc_id", "below"), arity, tile_height)
    )
    subroots_df = group_tiers[-1].selectExpr(
        "'' AS tree", "top AS digest", "struct(tree, tile) AS below"
    )
    top_tiers = list(
        _build_tiers(_add_node_positions(subroots_df, "below"), arity, tile_height)
    )

    root_path_df = top_tiers[-1].selectExpr(
        *_TILE_KEY,
        f"CAST(array() AS {_PROOF_SCHEMA}) AS path",
        "top AS subroot",
        "top AS root",
    )
    subroot_paths_df = _propagate_paths_down(top_tiers, root_path_df, arity).drop(
        "subroot"
    )
    subroot_paths_df = subroot_paths_df.join(
        group_tiers[-1].selectExpr(*_TILE_KEY, "top AS subroot"), _TILE_KEY
    )
    paths_df = _propagate_paths_down(group_tiers[1:], subroot_paths_df, arity).join(
        group_tiers[0].select(*_TILE_KEY, "levels"), _TILE_KEY
    )
    tiled_leaves_df = leaves_df.selectExpr(
        "doc_id",
        "digest AS leaf",
        "tree",
        f"place DIV {arity**tile_height} AS tile",
        "place",
    )
    return Manifest(tiled_leaves_df, stored(paths_df, "paths"), tuple(fields), arity)
