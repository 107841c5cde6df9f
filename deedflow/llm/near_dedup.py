"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Two shingle sets are a candidate pair if they share a bucket in any table. The result is equivalent to verifying every
candidate pair, but no bucket is ever expanded into all of its pairs:

1. Identical sets are deduplicated into a single node.
2. Each node is compared with the most frequent representative of its buckets. This alone connects a cluster of
   near-duplicates of any size.
3. A large bucket that still contains many components usually holds texts that share only a passage. Nodes with too many
   unique shingles to match any other node are pruned, with no false negatives.
4. The rest of each bucket is partitioned into cells of bounded size, in which the nodes outside its largest component
   are compared with all of its nodes. Parity bitmaps prune most pairs, again with no false negatives. Texts are joined
   only for nodes in the remaining pairs, and each cell emits only the edges that merge components.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    zeroifnull,
)

from deedflow.llm.batches import map_text_blocks
from deedflow.llm.documents import (
    DOC_KEY,
    build_component_columns,
    build_doc_key,
    get_unused_column_name,
    join_results,
    with_representatives,
    with_component_roots,
)
from deedflow.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    symmetric_difference_lower_bound,
)
from deedflow.llm.sieve import bloom_filter_join
from deedflow.llm.words import split_by_size, find_run_starts, spread
from deedflow.scaling.components import find_component_roots
from deedflow.scaling.joins import lookup_join, salted_join
from deedflow.scaling.ordered import top_n_per_key
from deedflow.sources.storage import materialize_with_cleanup, materialize

TILE_SHINGLES = 1_000_000

# Fixed overhead added to each node's shingle count, which also bounds the number of short texts in a tile.
_NODE_WEIGHT = 500
_BITMAP_CELLS_PER_BATCH = 1 << 20


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest ``doc_id``) and ``kept`` (true for that document).

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle forms a single shingle.
    Every edge is verified on the full shingle sets; see :meth:`MinHash.miss_chance` for the false negative rate, which
    by default is 1 in 77,000 at the threshold. A task compares ``tile_shingles`` shingles per side at a time.

    A null or empty text has no shingles and matches nothing. Identical rows get the same result. Null and duplicate
    ids, other columns and empty tables follow the package conventions.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": zeroifnull(result["size"]),
            **build_component_columns(result, "doc_id"),
        }

    return join_results(
        docs,
        build_doc_key(),
        _find_duplicate_groups(docs, minhash, tile_shingles),
        build_output_columns,
        sparse=False,
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with only the input columns.

    Rows with the same id and the same non-blank text are deduplicated, keeping the one whose JSON encoding sorts first.
    """
    groups = _find_duplicate_groups(docs, minhash, tile_shingles).withColumn(
        "leads", col("leader") == struct(*DOC_KEY)
    )
    duplicates = groups.selectExpr(*DOC_KEY, "IF(leads, rows, 0) AS kept_rows").filter(
        "kept_rows <> 1"
    )
    count_col = get_unused_column_name(docs, "_kept_rows")
    flagged = join_results(
        docs,
        build_doc_key(),
        duplicates,
        lambda result: {count_col: result["kept_rows"]},
    )
    deduplicated = flagged.filter(isnull(count_col))
    if not duplicates.filter("kept_rows > 1").isEmpty():
        exact_duplicates = flagged.filter(col(count_col) > 1)
        deduplicated = deduplicated.union(
            top_n_per_key(
                exact_duplicates,
                ["doc_id", "text"],
                [to_json(struct("*"))],
                1,
                count_col,
            )
        )
    return deduplicated.drop(count_col)


def _find_duplicate_groups(
    docs: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return each non-blank document's ``DOC_KEY``, ``size``, count of identical ``rows`` and cluster ``leader``."""
    texts = docs.select(*build_doc_key(), "text")

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row_idx, columns = minhash.sketches(batch["text"])
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in DOC_KEY} | columns
        )

    def build_groups() -> DataFrame:
        sketches = materialize(
            map_text_blocks(
                texts, sketch_batch, f"id bigint, version bigint, {SKETCH_SCHEMA}"
            ),
            "sketches",
        )
        unique_sketches = sketches.dropDuplicates(["digest"])
        nodes = materialize(
            unique_sketches.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        unique_docs = sketches.groupBy(*DOC_KEY, "size", "digest").agg(
            count("*").alias("rows")
        )
        doc_nodes = salted_join(
            unique_docs,
            nodes.select("digest", "node"),
            ["digest"],
            "inner",
            spread_by=DOC_KEY,
        )
        return with_representatives(
            doc_nodes.drop("digest"),
            _find_verified_edges(nodes, texts, minhash, tile_shingles),
        )

    return materialize_with_cleanup(docs.sparkSession, "near-duplicates", build_groups)


def _find_verified_edges(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return verified ``(node, other)`` edges with the same connected components as all similar candidate pairs."""
    entries = materialize(
        _find_colliding_buckets(nodes, minhash.half_keys), "shared-buckets"
    )
    candidate_nodes = nodes.join(entries.select("node").distinct(), "node", "left_semi")
    candidate_keys = materialize(candidate_nodes.select(*DOC_KEY, "node"), "wanted")
    candidate_texts = bloom_filter_join(
        texts, candidate_keys, DOC_KEY, spread_by=DOC_KEY
    )
    texts = materialize(
        candidate_texts.select("node", "text").dropDuplicates(["node"]), "texts"
    )

    # Materialize the edges before contracting them, otherwise a task would need two Python workers at once.
    roots = find_component_roots(
        materialize(
            _link_to_bucket_representatives(entries, texts, minhash), "first-links"
        )
    )
    entries = with_component_roots(entries.drop("head"), roots)
    grids = _plan_bucket_grids(entries, tile_shingles)
    if not (large_buckets := grids.filter("height > 1")).isEmpty():
        entries = materialize(
            _prune_isolated_nodes(entries, large_buckets, texts, minhash), "thinned"
        )
        grids = _plan_bucket_grids(entries, tile_shingles)
    cell_entries = _explode_to_cells(entries, grids).join(
        nodes.select("node", "halves", "parity"), "node"
    )
    candidates = _map_cell_batches(
        cell_entries,
        partial(_filter_candidate_rows, minhash),
        cell_entries.schema.toDDL(),
    )
    extra_edges = _map_cell_batches(
        candidates.join(texts, "node"),
        partial(_verify_candidate_pairs, minhash),
        "node bigint, other bigint",
    )
    return roots.withColumnRenamed("root", "other").unionByName(
        materialize(extra_edges, "further-links")
    )


def _find_colliding_buckets(nodes: DataFrame, num_half_keys: int) -> DataFrame:
    """Return the entries of multi-node buckets: ``node``, ``size``, ``table``, ``bucket`` and ``head`` (its smallest node).

    A bucket can collide only if both of its half-keys do, so no table keys are generated for a text without collisions.
    """
    half_keys = nodes.select(
        "node", "size", posexplode("halves").alias("number", "half")
    )
    colliding_keys = materialize(
        half_keys.groupBy("half").count().filter("count > 1").select("half"),
        "shared-halves",
    )
    entries = (
        lookup_join(
            half_keys, colliding_keys, ["half"], "left_semi", spread_by=["node"]
        )
        .groupBy("node", "size")
        .agg(collect_list(struct("number", "half")).alias("halves"))
        .withColumn("one", explode("halves"))
        .withColumn("two", explode("halves"))
        .filter("one.number < two.number")
        .selectExpr(
            "node",
            "size",
            f"one.number * {num_half_keys} + two.number AS table",
            "xxhash64(one.half, two.half) AS bucket",
        )
    )
    entries = materialize(entries, "buckets")
    representatives = entries.groupBy("bucket").agg(
        F.min("node").alias("head"), count("*").alias("nodes")
    )
    representatives = materialize(
        representatives.filter("nodes > 1").drop("nodes"), "heads"
    )
    return lookup_join(
        entries, representatives, ["bucket"], "inner", spread_by=["node"]
    )


def _link_to_bucket_representatives(
    entries: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Link each node to its most frequent bucket representative, if their full shingle sets are similar."""

    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                minhash.similar, minhash.shingle_sets(left), minhash.shingle_sets(right)
            ),
            pa.bool_(),
        )

    collision_counts = entries.filter("node <> head").groupBy("node", "head").count()
    candidates = materialize(
        collision_counts.groupBy("node").agg(max_by("head", "count").alias("other")),
        "guesses",
    )
    pairs = lookup_join(
        candidates,
        texts.toDF("other", "other_text"),
        ["other"],
        "inner",
        spread_by=["node"],
    )
    verified = pairs.join(texts, "node").filter(
        arrow_udf(is_similar, "boolean")("text", "other_text")
    )
    return verified.select("node", "other")


def _prune_isolated_nodes(
    entries: DataFrame, large_buckets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Remove nodes from ``large_buckets`` that share too few shingles with all other nodes in those buckets combined."""

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = list(minhash.shingle_sets(batch["text"]))
        node_ids = np.repeat(
            batch["node"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        yield pa.record_batch(
            {"node": node_ids, "shingle": np.concatenate(shingle_sets).view(np.int64)}
        )

    flagged = lookup_join(
        entries,
        large_buckets.select("bucket", "height"),
        ["bucket"],
        "left",
        spread_by=["node"],
    )
    large_bucket_texts = texts.join(
        flagged.filter("height IS NOT NULL").select("node").distinct(), "node"
    )
    unshared_counts = (
        map_text_blocks(
            large_bucket_texts, explode_shingles, "node bigint, shingle bigint"
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    with_counts = salted_join(
        flagged,
        materialize(unshared_counts, "unshared"),
        ["node"],
        "left",
        spread_by=["bucket"],
    )
    can_match = 100 * (
        col("size") - zeroifnull("unshared")
    ) >= minhash.min_percent * col("size")
    return with_counts.filter(isnull("height") | can_match).select(*entries.columns)


def _plan_bucket_grids(entries: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the largest component and the grid dimensions of each bucket that has multiple components.

    Nodes outside the largest component are hash partitioned across the grid's rows, and all nodes across its columns.
    """
    components = entries.groupBy("bucket", "root").agg(
        F.sum(col("size") + _NODE_WEIGHT).alias("weight")
    )
    grids = components.groupBy("bucket").agg(
        max_by("root", "weight").alias("main_root"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("height"),
        ceil(F.sum("weight") / tile_shingles).alias("width"),
    )
    return materialize(grids.filter("height > 0"), "grids")


def _explode_to_cells(entries: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each entry of a bucket that has a grid to every ``cell`` it belongs to."""
    cells_expr = """explode(array_union(
        sequence(own_column, height * width - 1, width),
        IF(main, array(), sequence(own_row * width, (own_row + 1) * width - 1))
    ))"""
    return (
        lookup_join(entries, grids, ["bucket"], "inner", spread_by=["node"])
        .selectExpr(
            "*",
            "root = main_root AS main",
            "pmod(xxhash64(node), height) AS own_row",
            "pmod(xxhash64(node), width) AS own_column",
        )
        .withColumn("cell", expr(cells_expr))
        .selectExpr(
            *("bucket", "cell", "table", "node", "root", "size", "main"),
            "NOT main AND cell DIV width = own_row AS in_row",
            "cell % width = own_column AS in_column",
        )
    )


def _map_cell_batches(
    entries: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches aligned on cell boundaries. Most cells are tiny, so each call processes many."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.concat_batches([buffer, batch]) if buffer else batch
            if last_cell_start := _find_cell_starts(buffer)[-1]:
                yield func(buffer[:last_cell_start])
                buffer = buffer[last_cell_start:]
        if buffer:
            yield func(buffer)

    return (
        entries.repartition("bucket", "cell")
        .sortWithinPartitions("bucket", "cell")
        .mapInArrow(process_partition, schema)
    )


def _find_cell_starts(entries: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(entries["bucket"].to_numpy(), entries["cell"].to_numpy())


def _iter_candidate_pairs(
    minhash: MinHash, entries: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield potentially similar row pairs from the same cell and different components.

    Pairs that already collided in an earlier table are skipped.
    """
    table, node, root, size, in_main_component, in_row, in_column = (
        entries[name].to_numpy(zero_copy_only=False)
        for name in ("table", "node", "root", "size", "main", "in_row", "in_column")
    )
    half_keys = entries["halves"].flatten().to_numpy().reshape(len(entries), -1)
    cell_starts = _find_cell_starts(entries)
    row_entries = np.flatnonzero(in_row)
    column_entries = np.flatnonzero(in_column)
    cell_idx = np.searchsorted(cell_starts, row_entries, "right") - 1
    column_offsets = np.searchsorted(
        column_entries, np.append(cell_starts, len(entries))
    )
    pair_counts = np.diff(column_offsets)[cell_idx]
    for chunk in split_by_size(
        pair_counts * entries["parity"].value_lengths().to_numpy()[row_entries],
        _BITMAP_CELLS_PER_BATCH,
    ):
        row_idx, column_idx = spread(pair_counts[chunk])
        left, right = pairs = np.stack(
            [
                row_entries[chunk][row_idx],
                column_entries[column_offsets[cell_idx[chunk]][row_idx] + column_idx],
            ]
        )
        is_cross_component = (root[left] != root[right]) & (
            in_main_component[right] | (node[left] < node[right])
        )
        passes_size_filter = minhash.close_enough(
            abs(size[left] - size[right]), size[left] + size[right]
        )
        pairs = pairs[:, is_cross_component & passes_size_filter]
        pairs = pairs[
            :,
            minhash.close_enough(
                symmetric_difference_lower_bound(entries["parity"], *pairs),
                size[pairs].sum(axis=0),
            ),
        ]
        cumulative_matches = np.cumsum(
            half_keys[pairs[0]] == half_keys[pairs[1]], axis=1, dtype=np.int16
        )
        first_table = (cumulative_matches == 1).argmax(axis=1) * minhash.half_keys + (
            cumulative_matches == 2
        ).argmax(axis=1)
        yield pairs[:, first_table == table[pairs[0]]]


def _filter_candidate_rows(minhash: MinHash, entries: pa.RecordBatch) -> pa.RecordBatch:
    is_candidate = np.zeros(len(entries), bool)
    for pairs in _iter_candidate_pairs(minhash, entries):
        is_candidate[pairs] = True
    return entries.filter(is_candidate)


def _verify_candidate_pairs(
    minhash: MinHash, entries: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected by earlier edges."""
    shingle_sets = list(minhash.shingle_sets(entries["text"]))
    component = entries["root"].to_numpy().copy()
    edges = []
    for pairs in _iter_candidate_pairs(minhash, entries):
        for left, right in pairs[
            :, component[pairs[0]] != component[pairs[1]]
        ].T.tolist():
            if component[left] != component[right] and minhash.similar(
                shingle_sets[left], shingle_sets[right]
            ):
                component[component == component[left]] = component[right]
                edges.append((left, right))
    edge_roots = entries["root"].to_numpy()[np.array(edges, int).reshape(-1, 2)]
    return pa.record_batch({"node": edge_roots[:, 0], "other": edge_roots[:, 1]})
