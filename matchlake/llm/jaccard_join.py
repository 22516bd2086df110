"""Find near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Shingles are sorted in a global order, common ones last. Two similar sets must then share some of
   their first shingles, their *prefix* (Chaudhuri, Ganti and Kaushik, ICDE 2006). They must also
   share some adjacent pairs in that order, which unrelated texts rarely do by chance.
2. Identical sets are deduplicated, and sets that share too few such *signatures* are pruned. Each
   signature's posting list is assigned to the *block* of its smallest member, so any two similar
   sets share at least one block.
3. Each block is indexed and searched with DivideSkip. Large blocks are split into *tiles*.

Shingles and whole sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from matchlake.llm.arrays import (
    HashFilter,
    lengths_to_bounds,
    combine_hashes,
    to_list_array,
    mix64,
    column_to_numpy,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    run_bounds,
    window_hashes,
)
from matchlake.llm.divide_skip import (
    InvertedIndex,
    find_similar_pairs,
    find_spanning_pairs,
)
from matchlake.llm.shards import keep_duplicate_records, shard_count
from matchlake.llm.steps import (
    join_on_document_keys,
    select_corpus_columns,
    stored,
    stores_result,
    whole,
)
from matchlake.llm.texts import TextBuffer, split_batches
from matchlake.operators.components import connected_components
from matchlake.session import using_settings

_MAX_COMMON_SHINGLES = 2**18
_CLASS_BITS = np.uint64(6)
_POSTINGS_PER_SHARD = 1_500_000

# Few texts belong to a tile. Spark drops most others before the shuffle with a fixed-size runtime
# Bloom filter, provided the other side of the join has a predicate and these thresholds allow it.
_RUNTIME_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128m",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that define when two documents are near duplicates.

    A document's set is its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A
    shorter text is a single shingle. A text without words has an empty set and matches nothing.
    """

    shingle_words: int = 5
    min_percent: int = 80
    """The minimum Jaccard similarity (intersection over union), as a percentage."""
    tile_shingles: int = 500_000
    """Approximate number of shingles a task indexes per side of a tile. Does not affect results."""

    @property
    def signature_width(self) -> int:
        """Shingles per signature. Sets that are only 50% similar may share no adjacent pair."""
        return 2 if self.min_percent > 50 else 1

    def prefix_plan(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and the minimum prefix overlap for each set size.

        A missing shingle invalidates every signature containing it, and an added one at most one.
        The prefix exceeds the maximum number of mismatches by a margin that grows with the set
        size, so two similar sets share at least as many signatures as the smaller of their margins.
        """

        def max_mismatches(size: np.ndarray) -> np.ndarray:
            return size * self.signature_width * (100 - self.min_percent) // 100

        def margin(size: np.ndarray) -> np.ndarray:
            return np.minimum(size // 20 + 2, size - max_mismatches(size))

        min_match_sizes = -(-sizes * self.min_percent // 100)
        return max_mismatches(sizes) + margin(sizes), margin(min_match_sizes)


@stores_result
def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``is_first`` per document.
    ``component_id`` is the smallest id in the document's component, including its own. Null ids
    are linked like any other, but are chosen only if the component has no non-null id.
    ``is_first`` marks one document per component, including any exact duplicates of that row.

    Pairs within a component are never enumerated. Each partition of a large block is first searched
    together with the block's most representative member, which connects a cluster of near
    duplicates in linear time. Only members left outside the block's largest component are then
    searched against all partitions.
    """
    texts = select_corpus_columns(docs)
    profiles, members = _build_candidate_blocks(texts, similarity)
    all_parts = sequence(lit(0), col("n_parts") - 1)
    assigned_parts = when(col("set_key") == col("hub"), all_parts).otherwise(
        array("part")
    )
    tiles = members.select(
        "set_key", "row_key", "block", explode(assigned_parts).alias("part")
    )
    links = _search(tiles.withColumn("component", col("set_key")), texts, similarity)
    components = _find_components(links)

    split_members = members.filter("n_parts > 1")
    if not split_members.isEmpty():
        tiles = _build_cross_component_tiles(
            stored(_with_components(split_members, components)),
            similarity.tile_shingles,
        )
        components = _find_components(links.union(_search(tiles, texts, similarity)))

    component_key = when(col("n_shingles") > 0, col("component")).otherwise(
        col("row_key")
    )
    labelled = _with_components(profiles.drop("prefix"), components).withColumn(
        "component", component_key
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    canonical_docs = labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
    return labelled.join(stored(canonical_docs), "component").select(
        *("doc_id", "row_key", "n_shingles"),
        col("first.doc_id").alias("component_id"),
        (col("first.row_key") == col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id."""
    canonical_keys = (
        similarity_classes(docs, similarity)
        .filter("is_first")
        .select("doc_id", "row_key")
    )
    canonical_docs = join_on_document_keys(whole(docs), canonical_keys, "left_semi")
    return canonical_docs.dropDuplicates(["doc_id", "row_key"]).select("doc.*")


@stores_result
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets, with ``doc_id`` <= ``other_id``.

    Each set is identified by its smallest document id. A cluster of near duplicates has
    quadratically many pairs, so prefer ``similarity_classes`` if only the clusters are needed.
    """
    profiles, links = _find_similar_set_pairs(select_corpus_columns(docs), similarity)
    set_ids = profiles.groupBy("set_key").agg(F.min("doc_id"))
    return (
        links.join(set_ids.toDF("a", "a_id"), "a")
        .join(set_ids.toDF("b", "b_id"), "b")
        .select(sort_array(array("a_id", "b_id")).alias("ids"))
        .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id")
    )


@stores_result
def link_counts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``set_id`` and ``n_links``, the count of other similar rows, per document.

    ``set_id`` identifies the document's set in ``similar_pairs``, so the two results together
    describe the full join. Exact duplicates and repeated rows are counted without generating pairs.
    A text without words has no links and a null ``set_id``.
    """
    profiles, links = _find_similar_set_pairs(select_corpus_columns(docs), similarity)
    sets = profiles.filter("n_shingles > 0").groupBy("set_key")
    sets = stored(sets.agg(F.min("doc_id").alias("set_id"), count("*").alias("n_rows")))
    symmetric_links = links.selectExpr("stack(2, a, b, b, a) AS (set_key, other)")
    neighbours = symmetric_links.join(
        sets.selectExpr("set_key AS other", "n_rows"), "other"
    )
    neighbour_counts = neighbours.groupBy("set_key").agg(
        F.sum("n_rows").alias("n_near")
    )
    totals = stored(sets.join(neighbour_counts, "set_key", "left"))
    return profiles.join(totals, "set_key", "left").selectExpr(
        "doc_id", "set_id", "coalesce(n_rows - 1, 0) + coalesce(n_near, 0) AS n_links"
    )


def build_shingle_sets(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the row bounds."""
    texts = TextBuffer.of(column).lower_ascii()
    words = texts.words()
    n_words = np.diff(words.bounds)
    row_starts = words.bounds[:-1] + width * np.arange(len(n_words))
    padded_hashes = np.zeros(len(words.starts) + width * len(n_words), np.uint64)
    padded_hashes[concat_ranges(row_starts, n_words)] = texts.hashes(
        words.starts, words.stops
    )

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = window_hashes(padded_hashes, width)[concat_ranges(row_starts, counts)]
    bounds = lengths_to_bounds(counts)
    _sort_rows(shingles, bounds)
    runs = run_bounds(shingles, bounds_to_row_indices(bounds))
    return shingles[runs[:-1]], np.searchsorted(runs, bounds)


def _sort_rows(values: np.ndarray, bounds: np.ndarray) -> None:
    for row in np.split(values, bounds[1:-1]):
        row.sort()


def _find_similar_set_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document profiles and all similar pairs ``a`` < ``b`` of distinct sets."""
    profiles, members = _build_candidate_blocks(texts, similarity)
    tiles = members.withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
    part_pair = sort_array(array("part", "other"))
    tiles = tiles.select("set_key", "row_key", "block", part_pair.alias("part"))
    return profiles, _search(tiles, texts, similarity).distinct()


def _build_candidate_blocks(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document profiles and each block partition's sets, with one row key per set."""
    common = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, similarity)
    )
    schema = (
        "doc_id long, row_key long, set_key long, n_shingles long, typical double,"
        "prefix array<long>, needed long"
    )
    profiles = stored(
        texts.mapInArrow(partial(_build_profiles, similarity, common), schema)
    )
    return profiles, _members(profiles, similarity)


def _find_common_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded number of the most frequent shingles, and their log counts.

    Shingle order does not affect the join result, so counting repeats within batches is enough.
    """
    count_repeats = partial(_count_repeated_shingles, similarity.shingle_words)
    batch_counts = texts.select("text").mapInArrow(
        count_repeats, "shingle long, n long"
    )
    log_counts = batch_counts.groupBy("shingle").agg(
        ceil(log2(F.sum("n"))).alias("class")
    )
    most_common = (
        log_counts.orderBy(desc("class"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
    )
    shingles = column_to_numpy(most_common, "shingle").view(np.uint64)
    return (
        np.sort(shingles),
        column_to_numpy(most_common, "class").astype(np.uint8)[np.argsort(shingles)],
    )


def _count_repeated_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=4 * 2**20):
        shingles, counts = np.unique(
            build_shingle_sets(batch["text"], width)[0], return_counts=True
        )
        yield pa.record_batch({"shingle": shingles.view(np.int64), "n": counts}).filter(
            counts > 1
        )


def _build_profiles(
    similarity: SimilarityConfig, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    common_shingles, common_log_counts = common.value
    common_filter = HashFilter(common_shingles)
    for batch in split_batches(batches):
        shingles, bounds = build_shingle_sets(batch["text"], similarity.shingle_words)
        candidates = common_filter.passing(shingles)
        indices = np.minimum(
            np.searchsorted(common_shingles, shingles[candidates]),
            len(common_shingles) - 1,
        )
        log_counts = np.zeros(len(shingles), np.uint64)
        log_counts[candidates] = common_log_counts[indices] * (
            common_shingles[indices] == shingles[candidates]
        )
        tokens = log_counts << (np.uint64(64) - _CLASS_BITS) | shingles >> _CLASS_BITS
        _sort_rows(tokens, bounds)

        sizes = np.diff(bounds)
        prefix_lengths, min_overlaps = similarity.prefix_plan(sizes)
        next_tokens = np.append(tokens[1:], tokens[:1]) * np.uint64(
            similarity.signature_width - 1
        )
        next_tokens[bounds[1:][sizes > 0] - 1] = 0
        prefix_indices = concat_ranges(bounds[:-1], prefix_lengths)
        prefixes = combine_hashes(
            [tokens[prefix_indices], next_tokens[prefix_indices]]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "set_key": row_sums(mix64(shingles), bounds).view(np.int64),
                "n_shingles": sizes,
                "typical": row_sums(log_counts, bounds) / np.maximum(sizes, 1),
                "prefix": to_list_array(prefixes, lengths_to_bounds(prefix_lengths)),
                "needed": min_overlaps,
            }
        )


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        set_keys = batch["set_key"].take(batch["prefix"].value_parent_indices())
        yield pa.table({"hash": batch["prefix"].flatten(), "set_key": set_keys})


@stores_result
def _members(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_postings = profiles.agg(F.sum(F.size("prefix"))).first()[0] or 0
    n_shards = shard_count(profiles.sparkSession, n_postings, _POSTINGS_PER_SHARD)
    prefixes = profiles.select("set_key", "prefix")
    postings = keep_duplicate_records(
        prefixes, _build_postings, n_shards, "hash long, set_key long"
    )
    signatures = postings.groupBy("set_key").agg(collect_set("hash").alias("hashes"))
    agg_exprs = [
        F.min(name).alias(name)
        for name in ("row_key", "n_shingles", "typical", "needed")
    ]
    sets = profiles.groupBy("set_key").agg(*agg_exprs).join(signatures, "set_key")
    sets = stored(sets.filter("size(hashes) >= needed").drop("needed"))

    postings = sets.select("set_key", explode("hashes").alias("hash"))
    signature_blocks = postings.groupBy("hash").agg(
        F.min("set_key").alias("block"), F.max("set_key").alias("last")
    )
    shared_signatures = stored(signature_blocks.filter("block < last").drop("last"))
    members = (
        postings.join(shared_signatures, "hash").select("set_key", "block").distinct()
    )
    members = stored(members.join(sets.drop("hashes"), "set_key"))
    blocks = members.groupBy("block").agg(
        _n_parts(similarity.tile_shingles).alias("n_parts"),
        F.max(struct("typical", "set_key"))["set_key"].alias("hub"),
    )
    return members.join(stored(blocks), "block").withColumn(
        "part", pmod("set_key", "n_parts")
    )


def _n_parts(tile_shingles: int) -> Column:
    return least(ceil(F.sum("n_shingles") / tile_shingles), count("*"))


def _build_cross_component_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles pairing members outside a block's largest component with all its partitions."""
    component_sizes = members.groupBy("block", "component").count()
    largest_component = F.max(struct("count", "component"))["component"]
    main_components = component_sizes.groupBy("block").agg(
        largest_component.alias("main")
    )
    remaining_members = members.join(stored(main_components), "block").filter(
        "component <> main"
    )
    split_counts = stored(
        remaining_members.groupBy("block").agg(
            _n_parts(tile_shingles).alias("n_shares")
        )
    )
    columns = "set_key", "row_key", "component", "block"
    replicated_members = members.join(split_counts, "block").selectExpr(
        *columns, "part", "explode(sequence(0, n_shares - 1)) AS share"
    )
    replicated_remaining = remaining_members.join(split_counts, "block").selectExpr(
        *columns,
        "explode(sequence(0, n_parts - 1)) AS part",
        "pmod(set_key, n_shares) AS share",
    )
    return (
        replicated_members.union(replicated_remaining)
        .select(*columns, array("part", "share").alias("part"))
        .distinct()
    )


def _search(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find similar pairs ``a`` < ``b`` within each tile.

    Returns only spanning pairs if ``tiles`` has a ``component`` column, and all pairs otherwise.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        shingles, bounds = build_shingle_sets(tile["text"], similarity.shingle_words)
        components = (
            column_to_numpy(tile, "component")
            if "component" in tile.column_names
            else None
        )
        order = _search_order(shingles, bounds, components)
        sizes = np.diff(bounds)[order]
        index = InvertedIndex(
            shingles[concat_ranges(bounds[order], sizes)], lengths_to_bounds(sizes)
        )
        if components is None:
            links = find_similar_pairs(index, similarity.min_percent)
        else:
            links = find_spanning_pairs(
                index, similarity.min_percent, components[order].tolist()
            )
        key_pairs = column_to_numpy(tile, "set_key")[order][
            np.array(list(links), np.int64).reshape(-1, 2)
        ]
        return pa.table({"a": key_pairs.min(axis=1), "b": key_pairs.max(axis=1)})

    tile_assignments = collect_list(struct(*tiles.drop("row_key").columns)).alias(
        "seats"
    )
    assignments_by_row = stored(tiles.groupBy("row_key").agg(tile_assignments)).filter(
        F.size("seats") > 0
    )
    assigned_texts = texts.join(assignments_by_row, "row_key").dropDuplicates(
        ["row_key"]
    )
    by_tile = assigned_texts.select("text", inline("seats")).groupBy("block", "part")
    with using_settings(texts.sparkSession, _RUNTIME_BLOOM_FILTER_CONF):
        return stored(by_tile.applyInArrow(search_tile, "a long, b long"))


def _search_order(
    shingles: np.ndarray, bounds: np.ndarray, components: np.ndarray | None
) -> np.ndarray:
    """Order sets by component size, then by how widely shared their shingles are, both descending.

    Later sets then tend to match the first candidate that they probe.
    """
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    sort_keys = [-row_sums(2 * counts[inverse] - (len(bounds) - 1), bounds)]
    if components is not None:
        _, inverse, counts = np.unique(
            components, return_inverse=True, return_counts=True
        )
        sort_keys += [np.where(counts[inverse] > 1, components, 0), -counts[inverse]]
    return np.lexsort(sort_keys)


@stores_result
def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).selectExpr("node AS set_key", "component")


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components, "set_key", "left")
    return joined.withColumn("component", coalesce("component", "set_key"))
