"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Under any global ordering of shingles, two similar sets share one of their first few (the prefix
filter). Each ordering here puts rare shingles first but arranges them differently, and a pair is
verified only if it passes the filter under all of them (Rong et al., 2013).

1. Count shingle frequencies over the corpus. A document whose prefix contains only shingles
   unique to it can't match another, which prunes most documents.
2. Deduplicate identical sets into one weighted set.
3. For each prefix shingle in the first ordering, pick a leader among the sets that contain it, and
   add each set to its leaders' groups. Similar sets then share a group or two, not one per shingle.
4. Split large groups into tiles of bounded size. Each tile intersects the filters, verifies the
   candidates and emits one row per linked set, never one per pair.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import mix_hashes, lengths_to_offsets
from starloom.llm.frames import (
    Columns,
    Materialiser,
    doc_id,
    doc_id_sort_key,
    map_groups,
    stored,
    row_as_struct,
    working_tables,
)
from starloom.llm.jaccard_tiles import LINKS_SCHEMA, link_tile
from starloom.llm.shards import SHARD_BYTES, KeyCountLookup, Shards, text_hash
from starloom.llm.words import compute_shingle_sets
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup

_PROFILES_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_id binary,"
    " prefix array<long>, shingles binary, marks binary"
)
_SHINGLES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents are linked if their shingle Jaccard similarity reaches `percent`.

    `orders`, `shard_bytes` and `sets_per_block` tune filtering and task memory, not the results.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    shard_bytes: int = SHARD_BYTES
    sets_per_block: int = 1024

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 1 <= self.percent <= 100
            and 1 <= self.orders <= 8
        ):
            raise ValueError(
                "Use at least one word, 1 to 100 percent and 1 to 8 orders."
            )


def find_similar_documents(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for every row.

    `component_id` is the smallest id in the connected component, and `n_links` counts directly
    linked rows. Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a
    shingle counts as one shingle; a null or blank text has none and is never linked. Identical rows
    are linked like any other duplicates. `component_id` is null only if all its ids are null.
    """
    return _assign_components(docs, join).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily. Null and blank texts are
    never linked, so they are all kept.
    """
    key_counts = (
        _assign_components(docs, join)
        .filter("n_links > 0")
        .groupBy("place", "first")
        .count()
    )
    duplicates = stored(key_counts.filter("place != first OR count > 1"))
    rows = docs.select(
        F.struct(doc_id_sort_key(), text_hash(), doc_id()).alias("place"),
        row_as_struct(),
    )
    deduped = rows.join(duplicates, "place", "anti")
    tied_keys = duplicates.filter("place = first")
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            rows.join(tied_keys, "place", "semi").dropDuplicates(["place"])
        )
    return deduped.select("whole_row.*")


def _assign_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `place`, `first` and `n_links` for every row.

    `place` is the row's sort key, and `first` is the smallest sort key in its component.
    """
    profiles = Shards.of(docs, join.shard_bytes).with_counts(
        lambda shard: compute_shingle_sets(shard["text"], join.shingle_words)[0],
        partial(_profile_shard, join),
        _PROFILES_SCHEMA,
    )
    verify = partial(link_tile, join.percent, join.orders)
    base_cols = ["doc_id", "n_shingles", "place"]
    with working_tables(docs.sparkSession) as materialise:
        profiles = materialise(profiles).withColumn(
            "place", F.struct(doc_id_sort_key(), "text_hash", "doc_id")
        )
        candidates = profiles.filter("set_id IS NOT NULL")
        sets = materialise(_aggregate_shingle_sets(candidates))
        tiles = _assign_tiles(sets, join.sets_per_block, materialise)
        links = materialise(
            map_groups(tiles, ["leader", "low", "high"], verify, LINKS_SCHEMA)
        )
        linked = candidates.join(
            _summarise_set_links(sets, links, materialise), "set_id"
        )
        singletons = profiles.filter("set_id IS NULL").select(
            *base_cols, "place", F.lit(0)
        )
        return stored(linked.select(*base_cols, "first", "n_links").union(singletons))


def _aggregate_shingle_sets(candidates: DataFrame) -> DataFrame:
    set_cols = ("n_shingles", "prefix", "shingles", "marks")
    return candidates.groupBy("set_id").agg(
        F.count("*").alias("weight"),
        F.min("place").alias("first"),
        *(F.any_value(name, True).alias(name) for name in set_cols),
    )


def _assign_tiles(
    sets: DataFrame, sets_per_block: int, materialise: Materialiser
) -> DataFrame:
    """Replicate each set to every tile (pair of blocks) that includes it, in each of its groups."""
    postings = sets.select(
        "set_id", "n_shingles", F.posexplode("prefix").alias("at", "shingle")
    )
    leaders = postings.groupBy("shingle").agg(
        F.min(F.xxhash64("set_id")).alias("leader"), F.count("*").alias("holders")
    )
    memberships = materialise(
        lookup(postings, leaders.filter("holders > 1"), ["shingle"], "inner")
        .groupBy("set_id", "n_shingles")
        .agg(F.collect_list(F.struct("at", "leader")).alias("led"))
    ).withColumn("leader", F.explode(F.array_distinct("led.leader")))

    load = F.greatest(
        F.count("*") / sets_per_block, F.sum("n_shingles") / _SHINGLES_PER_BLOCK
    )
    groups = memberships.groupBy("leader").agg(
        F.least(F.ceil(load), F.count("*")).alias("blocks")
    )
    return (
        lookup(memberships.drop("n_shingles"), groups, ["leader"], "inner")
        .join(sets, "set_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id", "leader"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "leader",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            *("block", "set_id", "weight", "n_shingles", "shingles", "marks"),
            F.col("led.at").alias("led_at"),
            F.col("led.leader").alias("led_by"),
        )
    )


def _summarise_set_links(
    sets: DataFrame, links: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return each set's `n_links`, counting its own duplicates, and its component's `first` key."""
    degrees = links.groupBy("set_id").agg(F.sum("linked_weight").alias("linked_weight"))
    labels = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    labelled = materialise(
        sets.join(degrees, "set_id", "left")
        .join(labels, "set_id", "left")
        .select(
            "set_id",
            "first",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("weight") - 1 + F.coalesce("linked_weight", F.lit(0))).alias(
                "n_links"
            ),
        )
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return lookup(labelled.drop("first"), representatives, ["component"], "inner")


def _profile_shard(
    join: JaccardJoin, shard: pa.Table, counts_of: KeyCountLookup
) -> Columns:
    """Profile candidate sets. Only a set's first occurrence in the shard includes its shingles."""
    shingles, offsets = compute_shingle_sets(shard["text"], join.shingle_words)
    counts = counts_of(shingles)
    sizes = np.diff(offsets)
    prefix_lengths = sizes * (100 - join.percent) // 100 + 1
    prefix_slots = prefix_lengths - np.diff(lengths_to_offsets(counts == 1)[offsets])

    columns = {
        name: [None] * len(shard) for name in ("set_id", "prefix", "shingles", "marks")
    }
    seen = set()
    for row in np.flatnonzero((prefix_slots > 0) & (sizes > 0)):
        span = slice(offsets[row], offsets[row + 1])
        columns["set_id"][row] = set_id = xxhash.xxh3_128_digest(shingles[span])
        if set_id not in seen:
            seen.add(set_id)
            shared, masks = _compute_prefixes(
                shingles[span], counts[span], prefix_slots[row], join.orders
            )
            columns["prefix"][row] = shared[: prefix_slots[row]].view(np.int64)
            columns["shingles"][row], columns["marks"][row] = (
                shared.tobytes(),
                masks.tobytes(),
            )
    id_columns = {name: shard[name] for name in ("doc_id", "text_hash")}
    return {**id_columns, "n_shingles": sizes, **columns}


def _compute_prefixes(
    shingles: np.ndarray, counts: np.ndarray, prefix_slots: int, orders: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's shared shingles in the first ordering, and their prefix membership bitmasks.

    The first ordering sorts by count, then hash. The others sort by the count's magnitude, then by
    an ordering-specific hash. Shingles unique to the set come first in every ordering, leaving
    `prefix_slots` positions in the prefix for shared ones.
    """
    ranked = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
    shared = shingles[ranked]
    magnitudes = np.frexp(counts[ranked])[1]
    masks = (np.arange(len(shared)) < prefix_slots).astype(np.uint8)
    for order in range(1, orders):
        masks[
            np.lexsort((mix_hashes(shared + np.uint64(order)), magnitudes))[
                :prefix_slots
            ]
        ] |= (1 << order)
    return shared, masks
