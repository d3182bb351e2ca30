"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Documents with identical shingle sets are collapsed into one node, indexed by each (coordinate, value) token of its
signature. Similar nodes collide in at least T posting lists. As in prefix and skip merging (Sarawagi and Kirpal,
SIGMOD 2004; Li, Lu and Lu, ICDE 2008), a node's T - 1 longest lists are skipped. Only the remaining lists, its prefix,
are merged to find candidates, and collisions in the skipped lists are counted by probing the candidate's signature.
Pairs with at least T collisions are verified against their full shingle sets.

A large group of duplicates produces many similar posting lists, so lists are never expanded into pairs. Instead, each
list's most representative node is its leader, and lists with the same leader are merged. Each follower is first
compared only with its leader, which connects most of a group in linear time. If the followers still span several
groups, those with too many unique shingles to reach the threshold are pruned. The rest are partitioned into
bounded-size tiles, within which members of different groups are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import sliced_udf
from pitwall.llm.corpus import ROW_KEY, select_keyed_texts, row_key, checkpoint_rows
from pitwall.llm.minhash import COORDINATE_BITS, MinHash
from pitwall.operators.components import connected_components, relabel
from pitwall.operators.joins import join_skewed
from pitwall.scratch import temporary_stages

# Target number of documents per side of a tile. Long documents count as several, in proportion to their shingle count.
BLOCK_DOCUMENTS = 128
_SHINGLES_PER_DOCUMENT = 2000


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals `doc_id`. Null,
    empty and blank texts have no shingles and match nothing. Long texts are not truncated. Rows with duplicate ids
    are compared and reported individually. Null ids sort last. Other columns are ignored, and empty input produces
    an empty result.
    """
    with temporary_stages(docs.sparkSession):
        rows, representatives = _group(docs, minhash, block_documents)
        labeled = join_skewed(
            rows,
            representatives.select(
                "set_key", F.col("first.doc_id").alias("component_id")
            ),
            "set_key",
        )
        groups = checkpoint_rows(labeled.drop("set_key"), lasting=True)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all columns. Ties keep exactly one row."""
    with temporary_stages(docs.sparkSession):
        _, representatives = _group(docs, minhash, block_documents)
        representative_keys = checkpoint_rows(
            representatives.select("first.*").select(*ROW_KEY).distinct(), lasting=True
        )
    rows = docs.select(*row_key(docs), F.struct("*").alias("row")).dropDuplicates(
        ROW_KEY
    )
    return rows.join(representative_keys, ROW_KEY, "left_semi").select("row.*")


def _group(
    docs: DataFrame, minhash: MinHash, block_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, n_shingles, set_key) per row, and the key and id of the component's `first` row per set_key."""
    texts = select_keyed_texts(docs)
    sketches = checkpoint_rows(_compute_sketches(texts, minhash))
    first_row = F.min(F.struct(*ROW_KEY, "doc_id", "n_shingles", "signature"))
    distinct_sketches = (
        sketches.groupBy("set_key")
        .agg(first_row.alias("row"))
        .select("set_key", "row.*")
    )
    nodes = checkpoint_rows(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    binary_texts = texts.select(*ROW_KEY, F.col("text").cast("binary"))
    candidates = checkpoint_rows(
        checkpoint_rows(_compute_prefixes(nodes, minhash))
        .join(binary_texts, ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    followers = checkpoint_rows(_find_followers(candidates))
    leader_edges = checkpoint_rows(
        _links(_leader_tiles(followers), candidates, minhash)
    )
    groups = checkpoint_rows(_group_by_leader(leader_edges))
    unresolved = _filter_by_overlap_bound(
        _unresolved_followers(followers, groups), candidates, minhash
    )
    remaining_edges = _links(
        checkpoint_rows(_remaining_tiles(unresolved, block_documents)),
        candidates,
        minhash,
    )
    roots = checkpoint_rows(connected_components(leader_edges.union(remaining_edges)))

    singletons = nodes.select(
        "set_key",
        F.col("node").alias("group"),
        F.struct(*ROW_KEY, "doc_id").alias("row"),
    )
    labeled = checkpoint_rows(relabel(singletons, "group", roots))
    representatives = labeled.groupBy("group").agg(F.min("row").alias("first"))
    rows = sketches.select("doc_id", "n_shingles", "set_key")
    return rows, join_skewed(labeled.drop("row"), representatives, "group").select(
        "set_key", "first"
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketch_udf = sliced_udf(
        minhash.sketch,
        "struct<n_shingles: bigint, set_key: binary, signature: array<bigint>>",
    )
    sketches = texts.withColumn("sketch", sketch_udf("text")).select(
        *ROW_KEY, "doc_id", "sketch.*"
    )
    # Empty shingle sets share a digest but must not be grouped together, so use the row key instead.
    fallback_key = F.concat_ws(" ", *ROW_KEY).cast("binary")
    return sketches.withColumn(
        "set_key",
        F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(fallback_key),
    )


def _compute_prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes with enough shared posting lists for a match, with their `prefix` coordinates, rarest first.

    `typicality` is the total length of a node's shared lists. Among edited copies, the original scores highest.
    """
    postings = nodes.select("node", F.explode("signature").alias("token"))
    shared_tokens = checkpoint_rows(
        postings.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    )
    # Break length ties by coordinate so that all nodes order their common posting lists consistently.
    coordinate = (
        F.col("token")
        .bitwiseAND(2**COORDINATE_BITS - 1)
        .cast("smallint")
        .alias("coordinate")
    )
    sorted_coordinates = F.sort_array(F.collect_list(F.struct("length", coordinate)))[
        "coordinate"
    ]
    node_lists = join_skewed(postings, shared_tokens, "token").groupBy("node")
    node_lists = node_lists.agg(
        sorted_coordinates.alias("prefix"), F.sum("length").alias("typicality")
    )
    prefix_length = F.size("prefix") - (minhash.least_matches - 1)
    prefixes = node_lists.filter(prefix_length > 0).withColumn(
        "prefix", F.slice("prefix", 1, prefix_length)
    )
    return prefixes.join(nodes.drop("set_key", "doc_id"), "node")


def _find_followers(suspects: DataFrame) -> DataFrame:
    """Return (leader, node, n_shingles, lists), where `lists` holds the node's prefix coordinates with that leader."""
    postings = suspects.withColumn("coordinate", F.explode("prefix")).select(
        "node",
        "n_shingles",
        "typicality",
        "coordinate",
        F.get("signature", "coordinate").alias("token"),
    )
    leaders = postings.groupBy("token").agg(
        F.max_by("node", F.struct("typicality", "node")).alias("leader")
    )
    followers = join_skewed(postings, leaders, "token").filter("node != leader")
    return followers.groupBy("leader", "node", "n_shingles").agg(
        F.collect_list("coordinate").alias("lists")
    )


def _leader_tiles(followers: DataFrame) -> DataFrame:
    """Build a two-node tile for each follower-leader pair, covering the follower's entire prefix."""
    assignments = followers.withColumn("is_left", F.explode(F.lit([True, False])))
    member = F.when(F.col("is_left"), F.col("node")).otherwise(F.col("leader"))
    return assignments.select(
        F.xxhash64("leader", "node").alias("tile"),
        *(member.alias(name) for name in ("node", "group")),
        F.lit(None).alias("lists"),
        "is_left",
        (~F.col("is_left")).alias("is_right"),
    )


def _group_by_leader(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node in `edges`, choosing the highest in-degree among the node and its leaders."""
    leaders = edges.groupBy("target").count()
    candidate_roots = join_skewed(edges, leaders, "target").unionByName(
        leaders.withColumn("source", F.col("target"))
    )
    return (
        candidate_roots.groupBy("source")
        .agg(F.max_by("target", F.struct("count", "target")))
        .toDF("node", "root")
    )


def _unresolved_followers(followers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return followers with their `group`, for leaders whose followers span more than one group."""
    members = checkpoint_rows(
        relabel(followers.withColumn("group", F.col("node")), "group", groups)
    )
    leaders = members.groupBy("leader").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    return join_skewed(members, leaders.filter("is_mixed"), "leader", "left_semi")


def _filter_by_overlap_bound(
    members: DataFrame, suspects: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop `members` with too few shared shingles to match even the smallest follower of the same leader.

    This exact bound avoids all-pairs comparison of texts that mostly share a template but are not near-duplicates.
    """
    shingles = F.explode(
        sliced_udf(minhash.shingle_hashes, "array<bigint>")("text")
    ).alias("shingle")
    node_shingles = suspects.join(members.select("node").distinct(), "node").select(
        "node", shingles
    )
    frequencies = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))

    def can_reach_threshold(other_size: Column) -> Column:
        return 100 * max_overlap >= minhash.percent * (
            F.col("n_shingles") + other_size - max_overlap
        )

    candidates = checkpoint_rows(
        members.join(unique_counts, "node", "left").filter(
            can_reach_threshold(max_overlap)
        )
    )
    min_sizes = candidates.groupBy("leader").agg(F.min("n_shingles").alias("smallest"))
    return join_skewed(candidates, min_sizes, "leader").filter(
        can_reach_threshold(F.col("smallest"))
    )


def _remaining_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles covering every pair of a leader's followers, except pairs within their largest group.

    Followers outside that group fill the first blocks, each of which is paired with itself and every later block.
    """

    def count_blocks(n_documents: Column) -> Column:
        return F.ceil(n_documents / block_documents).cast("int")

    load = (
        F.sum(F.greatest(F.col("n_shingles"), F.lit(_SHINGLES_PER_DOCUMENT)))
        / _SHINGLES_PER_DOCUMENT
    )
    group_loads = members.groupBy("leader", "group").agg(load.alias("load"))
    layouts = group_loads.groupBy("leader").agg(
        F.max_by("group", F.struct("load", "group")).alias("largest"),
        count_blocks(F.sum("load") - F.max("load")).alias("outer_blocks"),
        count_blocks(F.max("load")).alias("inner_blocks"),
    )
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    outside_largest = F.col("group") != F.col("largest")
    block = F.when(outside_largest, F.pmod(F.hash("node"), n_outer)).otherwise(
        n_outer + F.pmod(F.hash("node"), n_inner)
    )
    paired_block = F.explode(
        F.sequence(
            F.lit(0), F.when(outside_largest, n_outer + n_inner).otherwise(n_outer) - 1
        )
    )
    assignments = join_skewed(
        members, layouts.filter("outer_blocks > 0"), "leader"
    ).withColumns({"block": block, "met": paired_block})
    return assignments.select(
        F.xxhash64("leader", F.least("block", "met"), F.greatest("block", "met")).alias(
            "tile"
        ),
        "node",
        "group",
        "lists",
        (F.col("block") <= F.col("met")).alias("is_left"),
        (F.col("block") >= F.col("met")).alias("is_right"),
    )


def _links(seats: DataFrame, suspects: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified (source, target) edges between groups, given the tile assignments in `seats`."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge for tile in batch["members"] for edge in minhash.links(tile.values)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
            )

    members = join_skewed(
        seats,
        suspects.select("node", "n_shingles", "signature", "prefix", "text"),
        "node",
    )
    members = members.withColumn("lists", F.coalesce("lists", "prefix")).drop("node")
    # Most tiles are tiny. One row per tile lets them share a batch; a grouped UDF would send each to Python separately.
    tiles = members.groupBy("tile").agg(
        F.collect_list(F.struct(*members.drop("tile").columns)).alias("members")
    )
    return tiles.mapInArrow(verify_tiles, "source bigint, target bigint")
