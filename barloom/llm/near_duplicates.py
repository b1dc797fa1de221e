"""Groups of near-duplicate documents, by circulant MinHash, banding and exact Jaccard similarity.

Two documents that share a band's bucket and are similar enough always end in one group, however large the bucket,
yet the pairs of a bucket are never listed:

1. Documents with equal shingle sets are linked outright, and only one of them goes on.
2. Each member of a bucket is compared with the bucket's anchor. That settles a group of close copies in linear time.
3. In the buckets that still span several groups, a member is ruled out if too few of its shingles occur in any other
   group. That settles documents that merely share a passage, and copies edited too far, also in linear time.
4. What is left is compared in tiles of bounded size, each of which gives only a spanning forest of its links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from barloom.llm.columns import pack_columns, unpack_columns, sanitized_text
from barloom.llm.minhash import CirculantMinHash, shingle_sets
from barloom.llm.slabs import split_batches, lengths_to_offsets
from barloom.operators.components import find_connected_components
from barloom.operators.skew import join_lookup, join_salted, join_sparse
from barloom.session import checkpoint_rows

_LINK_SCHEMA = "node BIGINT, root BIGINT"
_LINKS_PER_TASK = 1_000_000
# A member counts as at least this many shingles of a block, which bounds the number of members in one.
_MIN_TASK_LOAD = 256
_COLUMN_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if their sets of ``width``-word shingles have at least this Jaccard ``threshold``."""

    threshold: float = 0.8
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )

    def reached(self, shared, union):
        """Whether so many shared shingles are enough, in integers. It takes columns and arrays alike."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return shared * ratio.denominator >= union * ratio.numerator


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 2**18,
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and whether it is ``kept``.

    The component is the least id that can be reached over links, and that document is the one kept. A text without
    words, null included, has no shingles and no links. Rows that share an id are one document, which is linked if
    any of its texts is. A row with a null id has no links and no component, and is kept. A task compares at most
    two blocks of about ``block_shingles`` shingles at a time.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    sketches = checkpoint_rows(_compute_sketches(texts, similarity))
    linkable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = linkable.groupBy("fingerprint").agg(
        F.min("doc_id").alias("root"), F.max("doc_id").alias("last")
    )
    copied = classes.where("root < last").drop("last")
    copies = join_salted(
        linkable.select("fingerprint", "doc_id"), copied, ["fingerprint"]
    )
    copies = checkpoint_rows(copies.where("doc_id != root"))

    members = checkpoint_rows(
        _find_shared_buckets(
            join_sparse(
                linkable, copies.drop("root"), ["doc_id", "fingerprint"], "anti"
            )
        )
    )
    candidates = checkpoint_rows(members.select("doc_id").distinct())
    sets = checkpoint_rows(
        _compute_shingle_sets(
            join_sparse(texts, candidates, ["doc_id"], "semi"), similarity
        )
    )
    groups = _connected_components(
        _verify_pairs(
            members.where("doc_id != anchor").select("doc_id", "anchor"),
            sets,
            similarity,
        )
    )

    others = members.where("doc_id != anchor").join(
        groups, col("doc_id") == col("node"), "left"
    )
    unsettled = checkpoint_rows(
        _filter_cross_group_buckets(
            others.select("bucket", "doc_id", coalesce("root", "doc_id").alias("group"))
        )
    )
    viable = checkpoint_rows(_prune_candidates(unsettled, sets, similarity))
    remaining = _tile_links(_assign_tiles(viable, sets, block_shingles), similarity)

    roots = _connected_components(
        groups.union(remaining).union(copies.select("doc_id", "root"))
    )
    component = coalesce("root", "doc_id")
    result = sketches.select("doc_id", "n_shingles").join(
        roots, col("doc_id") == col("node"), "left"
    )
    kept = col("doc_id").eqNullSafe(component)
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows that :func:`group_near_duplicates` keeps, with all their columns.

    Of kept rows that repeat both an id and a text, one stays. If the ids to leave out are too many to broadcast, only
    the rows that may have one are shuffled.
    """
    groups = group_near_duplicates(documents, similarity)
    by_id = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    special = checkpoint_rows(by_id.where("NOT kept OR rows > 1"))
    rows = pack_columns(documents, doc_id=col("doc_id").cast("bigint"))
    kept = join_sparse(rows, special.select("doc_id"), ["doc_id"], "anti")
    repeated_ids = special.where("kept").select("doc_id")
    if repeated_ids.count():
        repeated = join_sparse(rows, repeated_ids, ["doc_id"], "semi").groupBy(
            "doc_id", sha2("row.text", 256)
        )
        kept = kept.unionByName(
            repeated.agg(min_by("row", to_json("row")).alias("row")).select(
                "row", "doc_id"
            )
        )
    return unpack_columns(kept)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The size of each text's shingle set, a 128-bit ``fingerprint`` of the set, and its ``buckets``."""
    hashing = CirculantMinHash.for_threshold(similarity.threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = list(shingle_sets(batch["text"], similarity.width))
            buckets = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * hashing.bands, hashing.buckets(sets).ravel()
            )
            columns = [
                batch["doc_id"],
                [len(own) for own in sets],
                list(map(xxhash.xxh3_128_digest, sets)),
                buckets,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "fingerprint", "buckets"]
            )

    return texts.mapInArrow(
        sketch,
        "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>",
    )


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The whole set of ``shingles`` of each text. They outweigh the text, so only candidates ever get them."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = list(shingle_sets(batch["text"], similarity.width))
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets([len(own) for own in sets]), np.concatenate(sets)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return (
        texts.distinct()
        .mapInArrow(shingle, "doc_id BIGINT, shingles ARRAY<BIGINT>")
        .where("size(shingles) > 0")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """The members of the buckets that have several, with each bucket's ``anchor``.

    The anchor is the member with the most company over all bands, which in a group of edited copies is the original.
    """
    members = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    shared = checkpoint_rows(members.groupBy("bucket").count().where("count > 1"))
    members = checkpoint_rows(join_sparse(members, shared, ["bucket"]))
    by_document = members.groupBy("doc_id").agg(
        F.sum("count").alias("company"), collect_set("bucket").alias("own")
    )
    standing = by_document.select(explode("own").alias("bucket"), "doc_id", "company")
    anchors = standing.groupBy("bucket").agg(
        max_by("doc_id", struct("company", "doc_id")).alias("anchor")
    )
    return _join_buckets(members.drop("count"), anchors)


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """The members of the given ``buckets``, each with its bucket's one row.

    A few crowded buckets are broadcast, so their members stay spread as they are. Among many, they are salted.
    """
    return join_lookup(members, checkpoint_rows(buckets), ["bucket"])


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Those pairs of ``doc_id`` and ``anchor`` whose whole sets are similar enough."""
    anchor_sets = sets.select(
        col("doc_id").alias("anchor"), col("shingles").alias("anchor_shingles")
    )
    both = join_salted(checkpoint_rows(pairs.distinct()), anchor_sets, ["anchor"]).join(
        sets, "doc_id"
    )
    sizes = F.size("shingles").cast("bigint") + F.size("anchor_shingles")
    shared = explode(
        array(F.size(array_intersect("shingles", "anchor_shingles")).cast("bigint"))
    )
    measured = both.select(
        "doc_id", "anchor", sizes.alias("sizes"), shared.alias("shared")
    )
    return measured.where(
        similarity.reached(col("shared"), col("sizes") - col("shared"))
    ).drop("sizes", "shared")


def _filter_cross_group_buckets(members: DataFrame) -> DataFrame:
    """The members of the buckets that span several groups. Of buckets with the same members, one is enough."""
    contents = (bit_xor(xxhash64("doc_id", lit(half))) for half in range(2))
    buckets = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("spans"),
        struct(*contents, count("*")).alias("contents"),
    )
    distinct = (
        buckets.where("spans").groupBy("contents").agg(F.min("bucket").alias("bucket"))
    )
    return _join_buckets(members, distinct.select("bucket"))


def _prune_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The members that might have a link to another group, each with its ``size``.

    At best a member shares all its shingles that occur in other groups, and with the smallest set of its bucket.
    """
    own_sets = checkpoint_rows(
        sets.join(members.select("doc_id", "group").distinct(), "doc_id")
    )
    size = F.size("shingles").cast("bigint").alias("size")
    postings = own_sets.select("*", size).select(
        "doc_id", "group", "size", explode("shingles").alias("shingle")
    )
    crossing = (
        postings.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("crosses"))
        .where("crosses")
    )
    counts = (
        join_salted(postings, crossing.select("shingle"), ["shingle"], "semi")
        .groupBy("doc_id", "size")
        .count()
    )
    covered = counts.where(similarity.reached(col("count"), col("size"))).groupBy(
        "doc_id"
    )
    left = checkpoint_rows(
        members.join(
            covered.agg(F.min("size").alias("size"), F.max("count").alias("shared")),
            "doc_id",
        )
    )
    smallest = left.groupBy("bucket").agg(F.min("size").alias("smallest"))
    union = col("size") + greatest(col("smallest") - col("shared"), lit(0))
    return _join_buckets(left, smallest).where(similarity.reached(col("shared"), union))


def _assign_tiles(
    members: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Deal each bucket into blocks, and send a member's set to every tile, or pair of blocks, that its own is in.

    The inner blocks, those of a bucket's largest group, are not paired with each other. So a few strays beside a huge
    group cost only linear work, and the fewer they are, the more tasks can share it.
    """
    loads = members.groupBy("bucket", "group").agg(
        F.sum(greatest("size", lit(_MIN_TASK_LOAD))).alias("load")
    )
    stray_load = F.sum("load") - F.max("load")
    inner_block = least(
        greatest(stray_load, lit(block_shingles / 16)), lit(block_shingles)
    )
    layouts = loads.groupBy("bucket").agg(
        max_by("group", struct("load", "group")).alias("largest"),
        ceil(F.max("load") / inner_block).alias("inner"),
        ceil(stray_load / block_shingles).alias("outer"),
    )
    inner = col("inner")
    outer = col("outer")
    digest = xxhash64("doc_id")
    in_largest = col("group") == col("largest")
    block = when(in_largest, outer + pmod(digest, inner)).otherwise(pmod(digest, outer))
    partners = sequence(lit(0), when(in_largest, outer).otherwise(outer + inner) - 1)
    dealt = _join_buckets(members, layouts.where("outer > 0")).select(
        "bucket",
        "doc_id",
        "group",
        block.alias("block"),
        explode(partners).alias("partner"),
    )
    tile = {"first": least("block", "partner"), "second": greatest("block", "partner")}
    return dealt.withColumns(tile).drop("partner").join(sets, "doc_id")


def _tile_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each tile, a spanning forest of the links between the groups of its two blocks."""

    def link(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        left, right = (
            tile.filter(block == tile[side].to_numpy()) for side in ("first", "second")
        )
        left_sets, right_sets = (
            side["shingles"].combine_chunks() for side in (left, right)
        )
        shared = _intersection_sizes(left_sets, right_sets)
        sizes = np.add.outer(
            left_sets.value_lengths().to_numpy(), right_sets.value_lengths().to_numpy()
        )
        left_rows, right_rows = np.nonzero(similarity.reached(shared, sizes - shared))
        return _contract_to_stars(
            left["group"].to_numpy()[left_rows], right["group"].to_numpy()[right_rows]
        )

    return tiles.groupBy("bucket", "first", "second").applyInArrow(link, _LINK_SCHEMA)


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many shingles each left set shares with each right set, as a product of incidence matrices."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())

    def incidence(sets: pa.ListArray, columns: np.ndarray) -> np.ndarray:
        shingles = sets.flatten().to_numpy()
        rows = sets.value_parent_indices().to_numpy()
        near = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
        places = np.searchsorted(columns, shingles[near])
        found = columns[places] == shingles[near]
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        matrix[rows[near[found]], places[found]] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        columns = common[start : start + _COLUMN_BATCH_SIZE]
        sizes += (incidence(left, columns) @ incidence(right, columns).T).astype(
            np.int64
        )
    return sizes


def _connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the least ``root`` that it reaches. Tasks first contract a bounded share each."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            yield from _contract_to_stars(
                *(ends.to_numpy() for ends in pa.Table.from_batches(held).columns)
            ).to_batches()

    links = checkpoint_rows(links)
    tasks = max(1, math.ceil(links.count() / _LINKS_PER_TASK))
    return find_connected_components(
        links.repartition(tasks).mapInArrow(contract, _LINK_SCHEMA)
    )


def _contract_to_stars(firsts: np.ndarray, seconds: np.ndarray) -> pa.Table:
    """The same connections as the links between ``firsts`` and ``seconds``, as one link per node to its root."""
    nodes, ends = np.unique(np.concatenate([firsts, seconds]), return_inverse=True)
    ends = ends.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        ends = roots[ends]
    linked = nodes[roots] != nodes
    return pa.table({"node": nodes[linked], "root": nodes[roots[linked]]})
