"""Exact Jaccard similarity self-join of word shingle sets using signature trees.

Each tree node stores the OR of its sets' token bitmaps and the range of their sizes. A dual-tree
traversal prunes a pair of nodes once the upper bound on their overlap is too small.

A single tree over the whole corpus would have saturated bitmaps, so a forest is built by prefix
filtering: similar sets share one of their rarest shingles (Chaudhuri, Ganti and Kaushik, 2006), and
sets that share such a shingle go into the same tree. Most trees are traversed by a single task. A
large tree is split into parts of bounded size and processed in two passes:

1. Each part is compared with the next in a ring, which connects nearly all of a duplicate group.
2. Sets are reassigned to parts by connected component. Spark joins traverse the levels above the
   parts, and tasks traverse the unpruned part pairs. Nodes within one component are skipped.

Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set is its distinct
shingles, or its whole word sequence if that is shorter than one shingle. Null or blank text has an
empty set and matches nothing. The threshold is inclusive. Every row is a separate document, even
if it is duplicated or its id is null. Empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.arrays import build_record_batch, groups, offsets, concat_ranges
from clickweir.llm.joins import keyed_documents, join_lookup
from clickweir.llm.shingles import build_shingle_sets
from clickweir.llm.signature_tree import (
    MIXED,
    Node,
    Signature,
    DualTreeTraversal,
    bitmap,
)
from clickweir.llm.texts import map_batches
from clickweir.operators.components import connected_components
from clickweir.storage import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Target size of a tree part: about this many sets, or this many shared shingles.
PART_SETS = 256
PART_SHINGLES = 500_000
# The first pass only needs connectivity, so its parts can be smaller by this factor.
RING_SPLIT = 4
# Number of children and bitmap width for the nodes above the parts.
FAN_OUT = 16
NODE_BITS = 2**17

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(["tree", "node", *Signature._fields], pa.int64())
    | {"bits": pa.binary()}
)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Each connected component of the similarity graph is identified by its smallest non-null id.
    """
    documents, members = _find_components(docs, shingle_words, threshold)
    return documents.join(members.drop("key"), "row", "left").selectExpr(
        "key.doc_id",
        "size as n_shingles",
        "nvl(keeper.doc_id, key.doc_id) as component_id",
        "nvl(component_size, 1) as component_size",
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id, nulls last."""
    _, members = _find_components(docs, shingle_words, threshold)
    keep_flags = members.groupBy("key").agg(
        F.expr("bool_or(row = keeper.row) as stays")
    )
    flagged_docs = join_lookup(keyed_documents(docs), keep_flags, ["key"], "left")
    canonical_docs = flagged_docs.filter("stays").dropDuplicates(["key"])
    return (
        flagged_docs.filter("stays is null")
        .unionByName(canonical_docs)
        .select("document.*")
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``doc_id``, ``other_id``) and a membership table.

    Rows with the same non-empty set share one ``representative``; the membership table maps every
    ``doc_id`` to it. The number of pairs can be quadratic in a group's size, so prefer
    ``find_near_duplicates`` when connected components are enough.
    """
    fraction = _to_fraction(threshold)
    documents, bundles = build_shingle_sets(docs, shingle_words)
    sets = _filter_candidate_sets(bundles, fraction)
    set_hash = F.expr(
        "sha2(if(shared = size, to_json(bundles), string(row)), 256) as content"
    )
    hashed_sets = materialize(sets.select("row", set_hash).join(documents, "row"))
    canonical_rows = hashed_sets.groupBy("content").agg(_canonical_row())
    canonical_map = materialize(
        join_lookup(hashed_sets, canonical_rows, ["content"], spread_by=["row"])
    )
    representatives = canonical_map.filter("row = keeper.row").select(
        "row", "key.doc_id"
    )
    edges = _find_edges(
        materialize(sets.join(representatives, "row", "semi")), fraction, False
    )
    pairs = (
        edges.distinct()
        .join(representatives.toDF("node", "one"), "node")
        .join(representatives.toDF("other", "another"), "other")
        .select(F.sort_array(F.array("one", "another")).alias("ids"))
        .selectExpr("ids[0] as doc_id", "ids[1] as other_id")
    )
    membership = documents.join(
        canonical_map.select("row", "keeper"), "row", "left"
    ).selectExpr("key.doc_id", "nvl(keeper.doc_id, key.doc_id) as representative")
    return pairs, membership


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _canonical_row() -> Column:
    """Return an aggregate that selects a group's row with the smallest id, nulls last."""
    return F.expr(
        "min(struct(key.doc_id is null as unnamed, key.doc_id, row)) as keeper"
    )


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return all documents, and the matched ones with their component's ``keeper`` and size."""
    fraction = _to_fraction(threshold)
    documents, bundles = build_shingle_sets(docs, shingle_words)
    components = connected_components(
        _find_edges(_filter_candidate_sets(bundles, fraction), fraction, True)
    )
    members = materialize(
        components.toDF("row", "component").join(documents.drop("size"), "row")
    )
    canonical_rows = members.groupBy("component").agg(
        _canonical_row(), F.count("*").alias("component_size")
    )
    return documents, join_lookup(
        members, canonical_rows, ["component"], spread_by=["row"]
    )


def _filter_candidate_sets(bundles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return sets that can reach the threshold, with ``bundles``, ``shared`` weight and ``prefix``.

    The prefix holds the rarest bundles, without which the remaining weight is below the threshold.
    If two sets match, their rarest common bundle appears in both prefixes.
    """

    def meets_threshold(weight_col: str) -> Column:
        return (
            F.col(weight_col) * threshold.denominator
            >= F.col("size") * threshold.numerator
        )

    frequency_window = Window.partitionBy("row").orderBy(
        F.desc("spread"), F.desc("bundle")
    )
    sets = (
        bundles.withColumn("onward", F.sum("weight").over(frequency_window))
        .groupBy("row", "size")
        .agg(
            F.sum("weight").alias("shared"),
            F.sort_array(F.collect_list(F.struct("bundle", "weight"))).alias("bundles"),
            F.collect_list(F.when(meets_threshold("onward"), F.col("bundle"))).alias(
                "prefix"
            ),
        )
    )
    return materialize(sets.filter(meets_threshold("shared")))


def _build_forest(sets: DataFrame) -> DataFrame:
    """Return each ``tree``'s ``row`` members, their ``load`` in parts, and its initial ``parts``.

    A bundle's tree id is the row id of the set with the longest prefix containing it. The many
    bundles of a near-duplicate group thus map to a few trees, which limits each set's replication.
    """
    prefix_entries = sets.selectExpr(
        "row",
        f"greatest(1 / {PART_SETS}, least(shared / {PART_SHINGLES}, 1)) as load",
        "size(prefix) as reach",
        "explode(prefix) as bundle",
    )
    trees = (
        prefix_entries.groupBy("bundle")
        .agg(F.expr("max(struct(reach, row)).row as tree"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    assignments = join_lookup(
        prefix_entries, trees.drop("sets"), ["bundle"], spread_by=["row"]
    )
    members = materialize(assignments.select("tree", "row", "load").distinct())
    part_counts = members.groupBy("tree").agg(
        F.ceil(RING_SPLIT * F.sum("load")).alias("parts")
    )
    return join_lookup(members, part_counts, ["tree"], spread_by=["row"])


def _find_edges(sets: DataFrame, threshold: Fraction, connecting: bool) -> DataFrame:
    """Return all (``node``, ``other``) edges or, if ``connecting``, enough to keep connectivity."""
    forest = _build_forest(sets)
    adjacent_parts = (
        "array_distinct(array(pmod(hash(row), parts), pmod(hash(row) + 1L, parts)))"
    )
    ring = forest.selectExpr("tree", "row", f"explode({adjacent_parts}) as left")
    cells = ring.selectExpr("*", "left as right", "false as is_right", "row as label")
    edges = materialize(_find_cell_edges(cells, sets, threshold, connecting))
    # In a ring of up to three parts, all pairs are adjacent, so no second pass is needed.
    large_trees = forest.filter("parts > 3").drop("parts")
    if large_trees.isEmpty():
        return edges
    labelled = large_trees.withColumn("label", F.col("row"))
    if connecting:
        components = connected_components(edges).toDF("row", "known")
        edges = components.selectExpr("known as node", "row as other")
        labelled = large_trees.join(components, "row", "left").withColumn(
            "label", F.nvl("known", "row")
        )
    members = _assign_parts_by_component(materialize(labelled))
    pair_sides = _find_candidate_part_pairs(
        members.join(sets, "row"), threshold
    ).selectExpr("*", "explode(array_distinct(array(left, right))) as node")
    cells = members.join(pair_sides, ["tree", "node"]).withColumn(
        "is_right", F.expr("node != left")
    )
    return edges.union(
        materialize(_find_cell_edges(cells, sets, threshold, connecting))
    )


def _assign_parts_by_component(members: DataFrame) -> DataFrame:
    """Assign a zero-based part id (``node``) within each tree. Large components get their own parts."""
    loads = members.groupBy("tree", "label").agg(F.sum("load").alias("load"))
    large_components = loads.filter("load >= 0.25").selectExpr(
        "tree", "label", "label as segment"
    )
    members = join_lookup(
        members, large_components, ["tree", "label"], "left", ["row"]
    ).fillna({"segment": MIXED})
    segment_window = Window.partitionBy("tree").orderBy("segment")
    segments = (
        members.groupBy("tree", "segment")
        .agg(F.ceil(F.sum("load")).alias("parts"))
        .withColumn("first", F.sum("parts").over(segment_window) - F.col("parts"))
    )
    assignments = join_lookup(members, segments, ["tree", "segment"], spread_by=["row"])
    return materialize(
        assignments.selectExpr(
            "tree", "first + pmod(hash(row), parts) as node", "row", "label"
        )
    )


def _find_candidate_part_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Traverse each ``tree``'s upper levels to find candidate (``left``, ``right``) part pairs."""
    nodes = materialize(
        _map_groups(members, ["tree", "node"], _build_part_signature, _NODE_SCHEMA)
    )
    width = nodes.select(F.max("node")).first()[0] + 1
    levels = []
    while width > 1 or not levels:
        children = nodes.withColumn("parent", F.expr(f"node div {FAN_OUT}"))
        child = F.struct("node", *Signature._fields)
        levels.append(children.groupBy("tree", "parent").agg(F.collect_list(child)))
        if (width := -(-width // FAN_OUT)) > 1:
            nodes = materialize(
                _map_groups(
                    children, ["tree", "parent"], _build_parent_signature, _NODE_SCHEMA
                )
            )

    @F.udf("array<struct<left: bigint, right: bigint>>", useArrow=True)
    def find_candidate_pairs(lefts: list, rights: list) -> list[tuple[int, int]]:
        lefts, rights = (
            [(n["node"], _deserialize_signature(n)) for n in side]
            for side in (lefts, rights)
        )
        return [
            (a, b)
            for a, x in lefts
            for b, y in rights
            if a <= b and x.may_link(y, threshold)
        ]

    pairs = levels[-1].selectExpr("tree", "parent as left", "parent as right")
    for level in reversed(levels):
        pairs = materialize(
            pairs.join(level.toDF("tree", "left", "lefts"), ["tree", "left"])
            .join(level.toDF("tree", "right", "rights"), ["tree", "right"])
            .select("tree", F.inline(find_candidate_pairs("lefts", "rights")))
        )
    return pairs


def _find_cell_edges(
    cells: DataFrame, sets: DataFrame, threshold: Fraction, connecting: bool
) -> DataFrame:
    """Find edges between the two sides of each cell, or within it if it has only a left side."""

    def traverse_cell(cell: pa.RecordBatch) -> list[tuple[int, int]]:
        sides = [], []
        for leaf, is_right in zip(
            _build_exact_signatures(cell), cell["is_right"].to_pylist()
        ):
            sides[is_right].append(leaf)
        trees = [Node.over(side) for side in sides if side]
        return DualTreeTraversal(threshold, connecting).links(trees[0], trees[-1])

    members = cells.join(sets.drop("prefix"), "row")
    return _map_groups(members, ["tree", "left", "right"], traverse_cell, _EDGE_SCHEMA)


def _map_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each group and emit its tuples as rows. Small groups share an Arrow batch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "group"):
            if output_rows := func(group):
                yield build_record_batch(
                    schema, **dict(zip(schema.names, zip(*output_rows)))
                )

    grouped = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        grouped.withColumn("group", F.concat_ws(" ", *keys)), apply, schema
    )


def _unpack_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Return flattened bundles and weights, plus a (slice, size, shared, label) tuple per row."""
    bundles, weights = (
        field.to_numpy() for field in batch["bundles"].flatten().flatten()
    )
    bounds = offsets(pc.list_value_length(batch["bundles"]).to_numpy())
    metadata = (batch[name].to_pylist() for name in ("size", "shared", "label"))
    return bundles, weights, list(zip(map(slice, bounds[:-1], bounds[1:]), *metadata))


def _build_exact_signatures(cell: pa.RecordBatch) -> Iterator[Signature]:
    """Yield signatures with a dedicated bit for each shingle shared by multiple sets in the cell."""
    bundles, weights, sets = _unpack_sets(cell)
    _, first_indices, inverse_indices, counts = np.unique_all(bundles)
    widths = np.where(counts > 1, weights[first_indices], 0)
    for row_slice, *metadata in sets:
        flags = np.zeros(len(widths), bool)
        flags[inverse_indices[row_slice]] = True
        yield Signature(bitmap(flags.repeat(widths)), 0, *metadata)


def _build_part_signature(part: pa.RecordBatch) -> list[tuple]:
    """Build a part's tree node. Bit positions are hash-based, so they are consistent across tasks."""
    bundles, weights, sets = _unpack_sets(part)

    def build_leaf(row_slice: slice, size: int, shared: int, label: int) -> Signature:
        flags = np.zeros(NODE_BITS, bool)
        flags[
            concat_ranges(bundles[row_slice] % NODE_BITS, weights[row_slice])
            % NODE_BITS
        ] = True
        return Signature(
            bitmap(flags), shared - int(np.count_nonzero(flags)), size, shared, label
        )

    signature = reduce(Signature.merged, (build_leaf(*entry) for entry in sets))
    return [
        (
            part["tree"][0].as_py(),
            part["node"][0].as_py(),
            *_serialize_signature(signature),
        )
    ]


def _build_parent_signature(children: pa.RecordBatch) -> list[tuple]:
    nodes = children.to_pylist()
    signature = reduce(Signature.merged, map(_deserialize_signature, nodes))
    return [(nodes[0]["tree"], nodes[0]["parent"], *_serialize_signature(signature))]


def _serialize_signature(signature: Signature) -> tuple:
    return signature.bits.to_bytes(NODE_BITS // 8), *signature[1:]


def _deserialize_signature(node) -> Signature:
    return Signature(
        int.from_bytes(node["bits"]), *(node[name] for name in Signature._fields[1:])
    )
