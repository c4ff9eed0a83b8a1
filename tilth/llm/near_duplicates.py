"""Near-duplicate detection: SuperMinHash signatures, LSH banding, verification and union-find.

Candidate pairs are never materialised. Documents that share buckets are assigned to *cells* of
bounded size, where their full shingle sets are compared and their groups merged.

1. Deduplicate identical shingle sets, using the lowest ``doc_id`` as the representative.
2. Assign each document to one cell, together with the lowest-id document in its buckets. This
   takes linear work regardless of bucket size and finds most groups.
3. In buckets that still contain multiple groups, compare members outside the largest group with
   all other members, block by block. This ensures no edge within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tilth.llm.batches import map_records, map_slices
from tilth.llm.components import connected_components
from tilth.llm.frames import encode_documents, join_summary, deduplicate_by_id, pack_row
from tilth.llm.superminhash import compute_band_keys, hash_shingles, compute_signatures
from tilth.operators.lookups import Lookup
from tilth.workspace import pin, checkpoint_with_metric, stored

# Approximate number of documents per block; a cell holds one or two blocks. A document's
# ``weight`` grows by one per SHINGLES_PER_WEIGHT shingles, so cells are also bounded in bytes.
BLOCK = 256
SHINGLES_PER_WEIGHT = 4096

# Number of shingles per matrix multiplication when computing intersection sizes.
SHINGLES_PER_PRODUCT = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With 40 bands of 6 values, a pair at exactly 80 percent similarity has a false negative rate
    below 1 in 100,000.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_values: int = 6


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and LSH buckets."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = [
            hash_shingles(text, config.shingle_words)
            for text in batch["text"].to_pylist()
        ]
        buckets = compute_band_keys(
            compute_signatures(shingle_sets, config.bands * config.band_values),
            config.bands,
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return [
            batch["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            digests,
            list(buckets),
        ]

    schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
    return map_slices(texts, hash_batch, schema)


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with the bucket's lowest id as ``pivot``."""
    weight = expr(f"int(1 + n_shingles div {SHINGLES_PER_WEIGHT}) AS weight")
    members = representatives.select(
        "doc_id", weight, explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    return join_summary(members, bucket_stats.where("n > 1").drop("n"), "bucket")


def _num_blocks(size: str) -> Column:
    """Return the number of blocks needed for the total document weight in column ``size``."""
    return ceil(col(size) / BLOCK)


def _assign_block(size: str) -> Column:
    return pmod(xxhash64("doc_id"), _num_blocks(size))


def _explode_blocks(size: str) -> Column:
    return explode(sequence(lit(0), _num_blocks(size) - 1))


def _assign_pivot_cells(members: DataFrame) -> DataFrame:
    """Assign each document to one cell, together with its lowest-id pivot."""
    by_document = members.where("doc_id != pivot").groupBy("doc_id", "weight")
    min_pivots = by_document.agg(F.min("pivot").alias("home"))
    sizes = min_pivots.groupBy("home").agg(F.sum("weight").alias("size"))
    member_blocks = join_summary(min_pivots, sizes, "home").select(
        "home", _assign_block("size"), "doc_id"
    )
    assignments = member_blocks.union(
        sizes.select("home", _explode_blocks("size"), "home")
    )
    return assignments.toDF("home", "block", "doc_id").selectExpr(
        "xxhash64(home, block) AS cell", "doc_id", "doc_id AS group"
    )


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets via an incidence matrix product."""
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    order = np.argsort(shingles := np.concatenate(shingle_sets))
    is_repeat = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    set_indices = set_indices[order][is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    splits = np.flatnonzero(np.diff(columns // SHINGLES_PER_PRODUCT)) + 1
    for chunk_rows, chunk_cols in zip(
        np.split(set_indices, splits), np.split(columns % SHINGLES_PER_PRODUCT, splits)
    ):
        incidence = np.zeros(
            (len(shingle_sets), chunk_cols.max(initial=0) + 1), np.float32
        )
        incidence[chunk_rows, chunk_cols] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_verified_edges(
    cells: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each ``group`` to the lowest connected group in its cell, by exact Jaccard similarity."""

    def union_find(cell: pa.Table) -> pa.Table:
        shingle_sets = [
            hash_shingles(text.as_py(), config.shingle_words) for text in cell["text"]
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets)
        is_similar = 100 * intersections >= config.min_percent * (
            sizes + sizes[:, None] - intersections
        )
        groups = cell["group"].to_numpy()
        roots = groups.copy()
        for doc_index, neighbours in enumerate(is_similar):
            for other_root in set(roots[neighbours].tolist()) - {roots[doc_index]}:
                low, high = sorted((other_root, roots[doc_index]))
                roots[roots == high] = low
        return pa.table({"group": groups, "root": roots}).filter(groups != roots)

    texts_by_cell = cells.join(texts, "doc_id").groupBy("cell")
    return texts_by_cell.applyInArrow(union_find, "group long, root long")


def _join_component_id(
    rows: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    """Add the component id of ``node_col`` as column ``name``. Isolated nodes use their own id."""
    joined = rows.join(components.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn(name, coalesce("found", node_col)).drop("found")


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-group buckets, with the ``largest`` group and count of ``others``."""
    group_counts = members.groupBy("bucket", "group").count()
    bucket_stats = group_counts.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("others"),
    )
    return join_summary(members, bucket_stats.where("others > 0"), "bucket")


def _prune_hot_buckets(
    hot_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members of hot buckets that provably cannot match a document in another group.

    A widely quoted passage skews many documents into one bucket. Shingles unique to one group count
    towards the union but never the intersection, giving an upper bound on cross-group similarity.
    """

    def shingle_records(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, group, text in records:
            yield doc_id, group, hash_shingles(text, config.shingle_words).view(
                np.int64
            )

    hot_texts = hot_members.select("doc_id", "group").distinct().join(texts, "doc_id")
    with stored(
        map_records(
            hot_texts, shingle_records, "doc_id long, group long, items array<long>"
        )
    ) as shingle_sets:
        shingles = shingle_sets.select(
            "doc_id", "group", explode("items").alias("item")
        )
        shared_flags = shingles.groupBy("item").agg(
            (F.min("group") != F.max("group")).alias("shared")
        )
        count_exprs = [
            expr("count_if(shared) AS shared"),
            expr("count_if(NOT shared) AS own"),
        ]
        shingle_counts = pin(
            join_summary(shingles, shared_flags, "item")
            .groupBy("doc_id")
            .agg(*count_exprs)
        )
    with_counts = hot_members.join(shingle_counts, "doc_id")
    min_exprs = [expr("min(own) AS least_own"), expr("min(own + shared) AS least_size")]
    bucket_minima = with_counts.groupBy("bucket").agg(*min_exprs)
    min_union_size = "own + greatest(shared + least_own, least_size)"
    can_match = f"100 * shared >= {config.min_percent} * ({min_union_size})"
    return pin(
        join_summary(with_counts, bucket_minima, "bucket")
        .where(can_match)
        .select(*hot_members.columns)
    )


def _assign_cross_group_cells(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign cells covering every candidate pair that shares a bucket but not yet a group."""
    candidates, max_others = checkpoint_with_metric(
        _find_multi_group_buckets(members), F.max("others")
    )
    if (max_others or 0) > BLOCK:
        is_hot = col("others") > BLOCK
        candidates = candidates.where(~is_hot).union(
            _prune_hot_buckets(candidates.where(is_hot), texts, config)
        )
    # Merge buckets with the same largest group, since they contain mostly the same documents.
    merged = candidates.select("largest", "doc_id", "group", "weight").distinct()
    minority_weight = expr("sum(weight) FILTER (WHERE group != largest) AS outsiders")
    sizes = (
        merged.groupBy("largest")
        .agg(F.sum("weight").alias("size"), minority_weight)
        .dropna()
    )
    with_sizes = join_summary(merged, sizes, "largest")
    member_cols = merged.columns
    minority_members = with_sizes.where("group != largest")
    minority_blocks = minority_members.select(
        *member_cols, _assign_block("outsiders"), _explode_blocks("size")
    )
    member_blocks = with_sizes.select(
        *member_cols, _explode_blocks("outsiders"), _assign_block("size")
    )
    block_pairs = member_blocks.union(minority_blocks).toDF(
        *member_cols, "visitors", "hosts"
    )
    cell = xxhash64("largest", "visitors", "hosts").alias("cell")
    return block_pairs.select(cell, "doc_id", "group").distinct()


def _cluster_documents(
    representatives: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the connected components of the similarity graph over distinct shingle sets."""
    with stored(_find_shared_buckets(representatives)) as members:
        candidate_ids = Lookup(members.select("doc_id").distinct(), ["doc_id"])
        with stored(candidate_ids.attach(texts)) as texts:
            components = connected_components(
                _find_verified_edges(_assign_pivot_cells(members), texts, config)
            )
            cross_cells = _assign_cross_group_cells(
                _join_component_id(members, components, "doc_id", "group"),
                texts,
                config,
            )
            cross_edges, edge_count = checkpoint_with_metric(
                _find_verified_edges(cross_cells, texts, config), count("*")
            )
    if not edge_count:
        return components
    merged = connected_components(cross_edges)
    remapped = _join_component_id(components, merged, "component", "root").select(
        "node", "root"
    )
    return merged.union(remapped).distinct()


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. A component contains all transitively
    connected near duplicates. Its lowest ``doc_id`` is the component id and the document to keep.

    Texts that are null or have no words produce no shingles and form singleton components. Rows
    with a null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    texts = encode_documents(documents)
    with stored(_compute_signatures(texts, config)) as signatures:
        by_shingle_set = signatures.where("n_shingles > 0").groupBy(
            "set_key", "n_shingles"
        )
        agg_exprs = [F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")]
        with stored(by_shingle_set.agg(*agg_exprs)) as representatives:
            components = _cluster_documents(representatives, texts, config)
            set_groups = _join_component_id(
                representatives, components, "doc_id", "group"
            ).select("set_key", "group")
            columns = ["doc_id", "n_shingles", "nvl(group, doc_id) AS component_id"]
            result = pin(
                signatures.join(set_groups, "set_key", "left").selectExpr(columns)
            )
    return result.withColumn("kept", expr("doc_id = component_id"))


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, with all their original columns."""
    documents = deduplicate_by_id(documents)
    duplicates = (
        near_duplicate_groups(documents, config)
        .where("NOT kept")
        .select("doc_id", "kept")
    )
    packed = documents.select("doc_id", pack_row(documents))
    return (
        Lookup(duplicates, ["doc_id"])
        .attach(packed, "left")
        .where("kept IS NULL")
        .select("row.*")
    )
