"""Group near-duplicate texts with MinHash locality-sensitive hashing (LSH).

1. Texts with the same shingle set are deduplicated to one representative.
2. Representatives whose signatures match on an entire band share a bucket.
3. Each is compared with the leader (lowest id) of each of its buckets. This takes linear time and
   connects nearly all members of a large near-duplicate group.
4. Pairs in a bucket that are still in different connected components are compared in tiles, so
   bucket sizes are not capped and no link is missed.

Comparisons filter on signatures first, then fetch only the remaining candidates' texts to verify
them on their full shingle sets. Tiles emit spanning links rather than all matching pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.components import find_component_roots
from chainlake.llm.joins import TILE_KEYS, assign_to_tiles, small_side
from chainlake.llm.shingles import MINHASH_VALUE_BYTES, MinHash
from chainlake.llm.tasks import derive_columns, null_to_empty
from chainlake.storage.scratch import ScratchDir, materialize

# Target size of each of a tile's two blocks, in documents or shingles, whichever is reached first.
BLOCK_DOCUMENTS = 1_024
BLOCK_SHINGLES = 500_000


def _find_candidate_buckets(
    representatives: DataFrame,
    minhash: MinHash,
    block_documents: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its ``band`` and ``leader``."""
    band_bytes = minhash.band_rows * MINHASH_VALUE_BYTES
    band = F.col("band")
    load = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / block_documents))
    members = representatives.withColumn(
        "band", F.explode(F.lit(list(range(minhash.bands))))
    ).select(
        F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "doc_id",
        F.least(load, F.lit(1)).alias("load"),
    )
    leaders = scratch.hold(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return scratch.hold(members.join(small_side(leaders), "bucket"))


def _group_by_leader(non_leaders: DataFrame) -> DataFrame:
    """Build one comparison group per leader, pairing it with the other members of its buckets."""
    group = F.col("leader").alias("group")
    members = non_leaders.select(group, "doc_id", "load").union(
        non_leaders.select(group, "leader", F.lit(1.0))
    )
    return members.distinct().withColumns(
        {
            "open": F.col("doc_id") == F.col("group"),
            "component": F.col("doc_id"),
            "band": F.lit(0),
        }
    )


def _group_cross_component_buckets(
    non_leaders: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Build one comparison group per bucket that spans multiple components.

    Members outside the bucket's largest component are compared with all other members.
    """
    roots = small_side(roots.withColumnRenamed("node", "doc_id"))
    members = non_leaders.join(roots, "doc_id", "left").select(
        F.col("bucket").alias("group"),
        "doc_id",
        "load",
        F.coalesce("root", "doc_id").alias("component"),
        "band",
    )
    unresolved_groups = scratch.hold(
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
        .drop("components")
    )
    is_open = F.col("component") != F.col("largest")
    return (
        members.join(small_side(unresolved_groups), "group")
        .withColumn("open", is_open)
        .drop("largest")
    )


def _verify_candidate_links(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return links between the components of group members verified as near duplicates."""
    tile_rows = assign_to_tiles(members, "doc_id", scratch).join(
        candidates.drop("text"), "doc_id"
    )
    prefiltered = tile_rows.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: minhash.screen(tile), tile_rows.schema
    )
    return scratch.hold(
        prefiltered.join(candidates.drop("signature"), "doc_id")
        .groupBy(*TILE_KEYS)
        .applyInArrow(lambda tile: minhash.confirm(tile), "component long, root long")
    )


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words are never linked. Rows with a null id are also unlinked, and are
    kept with a null component. Duplicate rows get identical results. Other columns are dropped.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty().cast("binary").alias("text")
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    schema = "n_shingles long, fingerprint binary, signature binary"
    with ScratchDir(documents.sparkSession) as scratch:
        signatures = scratch.hold(
            derive_columns(texts, ["doc_id"], [F.col("text")], minhash.sign, schema)
        )
        representatives = scratch.hold(
            signatures.filter(is_linkable)
            .groupBy("fingerprint", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        bucket_members = _find_candidate_buckets(
            representatives, minhash, block_documents, scratch
        )
        candidate_ids = small_side(
            scratch.hold(bucket_members.select("doc_id").distinct())
        )
        candidates = scratch.hold(
            texts.join(candidate_ids, "doc_id", "left_semi")
            .distinct()
            .join(
                representatives.select("doc_id", "signature").join(
                    candidate_ids, "doc_id"
                ),
                "doc_id",
            )
        )
        non_leaders = bucket_members.filter("doc_id != leader")
        links = _verify_candidate_links(
            _group_by_leader(non_leaders), candidates, minhash, scratch
        )
        roots = find_component_roots(links)
        unresolved_members = _group_cross_component_buckets(non_leaders, roots, scratch)
        links = _verify_candidate_links(
            unresolved_members, candidates, minhash, scratch
        )
        if not links.isEmpty():
            roots = find_component_roots(roots.union(links))
        components = representatives.join(
            roots, F.col("doc_id") == F.col("node"), "left"
        ).select("fingerprint", F.coalesce("root", "doc_id").alias("root"))
        component_id = F.when(is_linkable, F.col("root")).otherwise(F.col("doc_id"))
        return materialize(
            signatures.join(components, "fingerprint", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows of ``documents`` kept by :func:`near_duplicate_groups`, with all columns.

    Kept rows with the same id and text are deduplicated.
    """
    duplicates = materialize(
        near_duplicate_groups(documents, minhash)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    unique_rows = rows.join(
        small_side(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = rows.join(small_side(repeated_ids), "doc_id", "left_semi").select(
        "row.*"
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))
