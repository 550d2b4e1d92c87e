"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Identical texts collapse into one node. Each node is indexed under every (coordinate, value) of its signature.
2. Prefix filtering: a pair needs T collisions, so each node skips its T - 1 longest posting lists. Two nodes
   with T collisions always share one of the rest, their prefix. Skipped collisions are counted from signatures.
3. Posting lists with the same leader are merged into a leader group, and each node is first compared only
   with its leaders. This connects a cluster of near duplicates of any size in linear time.
4. Members still outside their leader's component (outsiders) then probe the whole group, in tiles of
   bounded size. One edge is enough to join a component, so each tries its nearest candidate first.
   Groups with unchecked candidates get a second, exhaustive pass. Pairs within a component are
   skipped, as they cannot change the result.
5. Pairs with at least T collisions are verified on their full shingle sets, then form connected components.

Posting lists and candidates are never capped, and nothing is collected to the driver. Only step 4 can be
superlinear: its cost is a group's outsider count times its size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.guards import require_positive
from gridmorrow.llm.batches import map_text_batches
from gridmorrow.llm.components import connected_components, with_component, merge_edges
from gridmorrow.llm.expressions import null_to_empty, sanitize_utf8
from gridmorrow.llm.frames import (
    broadcast_if_small,
    restore_input_columns,
    stash_input_columns,
)
from gridmorrow.llm.minhash import PROBE_SCHEMA, SKETCH_SCHEMA, SimilarityConfig
from gridmorrow.session import checkpointed, get_partition_count

# Larger tiles replicate each member fewer times, but use more memory per task.
LEAST_TILE_SIDE, TILE_SIDE = 128, 1024
# A posting list key packs the coordinate into the high 32 bits of a long and the value into the low 32 bits.
VALUE_BITS = 32


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the text ``digest`` for each input row.

    ``component_id`` is the smallest id in the connected component, and rows with that id are kept. The
    similarity threshold is inclusive, and texts are compared in full regardless of length. Null texts and
    texts without words match nothing. Duplicate rows get the same result. Rows with a null id are kept
    only if every id in their component is null. Only ``doc_id`` and ``text`` are read.
    """
    require_positive(tile_side, "tile_side")
    rows = docs.select("doc_id", "text", _digest().alias("digest"))
    sketch = map_text_batches("text", SKETCH_SCHEMA, lambda: similarity.sketch).alias(
        "sketch"
    )
    sketches = checkpointed(rows.select("doc_id", "digest", sketch))
    nodes = _build_text_nodes(sketches)

    groups = _group_by_leader(_build_prefix_postings(nodes, similarity.least_matches))
    indexed_nodes = checkpointed(nodes.join(groups.select("node").distinct(), "node"))
    node_lookup = broadcast_if_small(indexed_nodes.select("digest", "node"))
    texts = checkpointed(
        rows.join(node_lookup, "digest")
        .groupBy("node")
        .agg(F.first(sanitize_utf8("text")).alias("text"))
    )

    leader_pairs = groups.filter(F.col("node") != F.col("leader")).select(
        "node", F.col("leader").alias("partner")
    )
    candidate_pairs = _filter_by_min_collisions(
        leader_pairs, indexed_nodes, similarity.least_matches
    )
    components = connected_components(_verify_pairs(candidate_pairs, texts, similarity))

    nearest = _find_nearest_candidates(
        _build_unresolved_tiles(groups, components, indexed_nodes, tile_side),
        similarity,
    )
    components = merge_edges(components, _verify_pairs(nearest, texts, similarity))
    unresolved_leaders = checkpointed(
        nearest.filter(F.col("candidates") > 1).select("leader").distinct()
    )
    if not unresolved_leaders.isEmpty():
        tiles = _build_unresolved_tiles(
            groups.join(unresolved_leaders, "leader"),
            components,
            indexed_nodes,
            tile_side,
        )
        components = merge_edges(
            components,
            _verify_pairs(_find_all_candidates(tiles, similarity), texts, similarity),
        )
    return _build_dedup_results(
        sketches, with_component(nodes.select("node", "digest", "doc_id"), components)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all input columns."""
    results = find_near_duplicates(docs, similarity)
    duplicates = checkpointed(
        results.filter(~F.col("kept")).select("doc_id", "digest")
    ).toDF("gone_id", "gone_digest")
    rows = stash_input_columns(docs, doc_id=F.col("doc_id"), digest=_digest())
    is_duplicate = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (
        F.col("digest") == F.col("gone_digest")
    )
    return restore_input_columns(
        rows.join(broadcast_if_small(duplicates), is_duplicate, "left_anti"), docs
    )


def _digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Return a ``node`` id and minimum ``doc_id`` per distinct text with words. Checkpointing keeps the ids stable."""
    by_digest = sketches.filter(F.col("sketch.n_shingles") > 0).groupBy("digest")
    texts = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    )
    return checkpointed(
        texts.select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "doc_id",
            "sketch.*",
        )
    )


def _build_prefix_postings(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return (``list``, ``node``) postings with the node's prefix coordinate ``mask`` and total ``collisions``.

    Single-node posting lists cannot produce a collision and are dropped, which eliminates most nodes.
    """
    coordinate = F.col("coordinate").cast("long")
    value = F.col("value").cast("long")
    key = (
        F.shiftleft(coordinate, VALUE_BITS)
        .bitwiseOR(value.bitwiseAND((1 << VALUE_BITS) - 1))
        .alias("list")
    )
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    ).select("node", key)
    lengths = checkpointed(
        postings.groupBy("list")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    by_node = postings.join(lengths, "list").groupBy("node")
    by_node = by_node.agg(
        F.collect_list(F.struct("length", "list")).alias("lists"),
        F.sum("length").alias("collisions"),
    )

    prefix = F.slice(
        F.sort_array("lists")["list"], 1, F.size("lists") - (min_matches - 1)
    ).alias("prefix")
    prefixes = by_node.filter(F.size("lists") >= min_matches).select(
        "node", "collisions", prefix
    )
    mask = F.aggregate(
        "prefix",
        F.lit(0).cast("long"),
        lambda acc, key: acc.bitwiseOR(_coordinate_bit(key)),
    )
    with_mask = prefixes.withColumn("mask", mask)
    return checkpointed(
        with_mask.select(
            F.explode("prefix").alias("list"), "node", "mask", "collisions"
        )
    )


def _group_by_leader(postings: DataFrame) -> DataFrame:
    """Return ``leader``, ``node``, ``mask`` and ``led``, a bitmask of the coordinates where the node has that leader.

    A posting list's leader is its member with the most collisions, and so the closest to the cluster's centre.
    """
    leader = F.max_by("node", F.struct("collisions", "node")).alias("leader")
    leaders = (
        postings.groupBy("list")
        .agg(leader, F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    members = postings.join(checkpointed(leaders), "list").groupBy(
        "leader", "node", "mask"
    )
    return checkpointed(
        members.agg(F.bit_or(_coordinate_bit(F.col("list"))).alias("led"))
    )


def _coordinate_bit(key: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftright(key, VALUE_BITS).cast("int")
    )


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto each pair, as ``own`` for the node and ``other`` for the partner."""
    values = nodes.select("node", column)
    return pairs.join(values.toDF("partner", "other"), "partner").join(
        values.toDF("node", "own"), "node"
    )


def _filter_by_min_collisions(
    pairs: DataFrame, nodes: DataFrame, min_matches: int
) -> DataFrame:
    collisions = F.size(
        F.filter(
            F.zip_with("own", "other", lambda x, y: x == y), lambda is_match: is_match
        )
    )
    return (
        _join_pair_values(pairs, nodes, "signature")
        .filter(collisions >= min_matches)
        .select("node", "partner")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    meets_threshold = F.arrow_udf(similarity.confirm, "boolean")("own", "other")
    return checkpointed(
        _join_pair_values(pairs, texts, "text")
        .filter(meets_threshold)
        .select("node", "partner")
    )


def _build_unresolved_tiles(
    groups: DataFrame, components: DataFrame, nodes: DataFrame, max_side: int
) -> DataFrame:
    """Split leader groups that span multiple components into square tiles of outsiders by members.

    A large group gets one tile per partition, or more if the tile side would exceed ``max_side``.
    """
    members = with_component(groups, components).join(
        components.toDF("leader", "core"), "leader", "left"
    )
    members = checkpointed(
        members.withColumn(
            "is_outsider", F.col("component") != F.coalesce("core", "leader")
        )
    )
    outsiders = F.count_if("is_outsider")
    size = F.count("*")
    balanced_side = F.sqrt(outsiders / get_partition_count(groups.sparkSession) * size)
    side = F.least(F.greatest(balanced_side, F.lit(LEAST_TILE_SIDE)), F.lit(max_side))
    grids = members.groupBy("leader").agg(
        F.ceil(outsiders / side).alias("height"), F.ceil(size / side).alias("width")
    )

    def hash_bucket(dimension: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(dimension))

    def all_buckets(dimension: str) -> Column:
        return F.sequence(F.lit(0), F.col(dimension) - 1)

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            (row * F.col("width") + column).alias("tile"),
            F.lit(is_probe).alias("is_probe"),
        )

    member_tiles = F.transform(
        all_buckets("height"), lambda row: assign_tile(row, hash_bucket("width"), False)
    )
    probe_tiles = F.transform(
        all_buckets("width"),
        lambda column: assign_tile(hash_bucket("height"), column, True),
    )
    tiles = F.when(F.col("is_outsider"), F.concat(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    entries = members.join(
        checkpointed(grids.filter(F.col("height") > 0)), "leader"
    ).join(nodes, "node")
    entry = F.struct(
        "node",
        "component",
        "n_shingles",
        "signature",
        "parity",
        "mask",
        "led",
        "is_probe",
        "is_outsider",
    )
    return (
        entries.select("*", F.inline(tiles))
        .groupBy("leader", "tile")
        .agg(F.collect_list(entry).alias("entries"))
    )


def _find_nearest_candidates(
    tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``candidates`` count and nearest ``partner`` per ``leader`` and outsider ``node`` with candidates."""
    probes = tiles.mapInArrow(
        partial(similarity.merge_tiles, nearest_only=True), PROBE_SCHEMA
    )
    partner = F.min_by(F.col("partners")[0], "distance").alias("partner")
    return checkpointed(
        probes.groupBy("leader", "node").agg(
            partner, F.sum("candidates").alias("candidates")
        )
    )


def _find_all_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    probes = tiles.mapInArrow(
        partial(similarity.merge_tiles, nearest_only=False), PROBE_SCHEMA
    )
    return probes.select("node", F.explode("partners").alias("partner"))


def _build_dedup_results(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    min_ids = checkpointed(
        nodes.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    )
    min_id_by_digest = nodes.join(min_ids, "component").select("digest", "least_id")
    component_id = F.coalesce("least_id", "doc_id")
    return sketches.join(min_id_by_digest, "digest", "left").select(
        "doc_id",
        "sketch.n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "digest",
    )
