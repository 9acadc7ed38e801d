"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Assignment uses only DataFrame operations on ids and sizes; texts are moved once, when the shards are written.

1. Linked documents are distributed evenly, ordered by anchor: the minimum id among a document and its neighbours.
2. In each step, every document proposes a move to the shard with the most of its neighbours. For each pair of shards,
   moves are accepted by descending gain, up to a quota based on the target's free capacity and the reverse flow.
3. Unlinked documents fill the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.execution import materialize, releases_scratch
from rarelens.llm.components import symmetrize_edges
from rarelens.llm.corpus import deduplicate_by_doc_id, or_empty, text_digest
from rarelens.llm.offsets import with_cumulative_offset
from rarelens.operators.joins import join_lookup

# A document's neighbours are initially hashed into up to this many cells per shard, so a large group can span shards.
CELLS_PER_SHARD = 8


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` (UTF-8 bytes plus one separator), ``text_crc32`` and ``digest``.

    Null text is treated as empty. Null ids are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    size = F.octet_length(or_empty()).cast("long") + 1
    checksum = F.crc32(or_empty())
    columns = (
        size.alias("size"),
        checksum.alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return materialize(
        deduplicate_by_doc_id(docs.select("doc_id", "text")).select("doc_id", *columns)
    )


def exact_duplicate_edges(measured: DataFrame) -> DataFrame:
    """Link each exact duplicate to the lowest id with the same text: one edge per copy, regardless of group size."""
    canonical_ids = (
        measured.groupBy("digest")
        .agg(F.min("doc_id").alias("left"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_lookup(measured, canonical_ids, ["digest"]).select(
        "left", F.col("doc_id").alias("right")
    )


@releases_scratch
def assign_shards(
    measured: DataFrame,
    links: DataFrame,
    n_shards: int = 16,
    slack: float = 0.0,
    max_steps: int = 10,
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    ``measured`` has a unique ``doc_id`` and a positive ``size``, as returned by `compute_document_stats`. ``links``
    has ``left`` and ``right`` ids; links are deduplicated, and self-loops, nulls and unknown ids are ignored. No shard
    exceeds ``1 + slack`` times the mean size by more than one document, so a group too large for a shard is split.
    Ties are broken by lowest shard, then by a hash of the id, so the result is independent of row order and
    partitioning. Other columns are preserved unless they share a name with an added column. Empty input gives empty
    output.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    nodes = measured.select("doc_id", "size")
    total_size, mean_size = (
        value or 0 for value in nodes.agg(F.sum("size"), F.avg("size")).first()
    )
    capacity = (1 + slack) * total_size / n_shards
    edges = materialize(symmetrize_edges(links).distinct())
    anchors = edges.groupBy("doc_id").agg(
        F.least(F.min("neighbour"), "doc_id").alias("anchor")
    )
    nodes = materialize(nodes.join(anchors, "doc_id", "left"))
    # Large unlinked documents are also assigned up front, leaving the small ones for fine-grained balancing.
    is_filler = F.col("anchor").isNull() & (
        F.col("size") <= max(capacity / 100, 2 * mean_size)
    )

    assigned, loads = _propagate_labels(
        _assign_initial_shards(nodes.filter(~is_filler), n_shards),
        edges,
        n_shards,
        capacity,
        max_steps,
    )
    balanced = materialize(
        _rebalance_shards(
            assigned, loads, nodes.filter(is_filler), capacity, total_size
        )
    )
    with_slots = with_cumulative_offset(
        balanced, "slot", ["shard"], F.lit(1), ["doc_id"]
    )
    return measured.drop("shard", "slot").join(with_slots, "doc_id")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents to a new Parquet table partitioned by shard. Each file holds consecutive slots in order."""
    assigned = (
        deduplicate_by_doc_id(docs)
        .drop("shard", "slot")
        .join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_initial_shards(nodes: DataFrame, n_shards: int) -> DataFrame:
    """Order documents by anchor and split them into ranges of about equal total size."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS_PER_SHARD * n_shards))
    nodes = nodes.withColumns({"anchor": F.coalesce("anchor", "doc_id"), "cell": cell})
    total_size = nodes.agg(F.sum("size")).first()[0] or 1
    cells = materialize(
        nodes.groupBy("anchor", "cell").agg(F.sum("size").alias("size"))
    )
    cell_offsets = with_cumulative_offset(
        cells, "place", [], F.col("size"), ["anchor", "cell"]
    )
    shard = F.floor((F.col("place") + F.col("size") / 2) / total_size * n_shards).cast(
        "int"
    )
    return nodes.join(
        cell_offsets.select("anchor", "cell", shard.alias("shard")), ["anchor", "cell"]
    ).drop("cell")


def _propagate_labels(
    assigned: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    max_steps: int,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the assignments and shard loads.

    Stops early when no moves are proposed, or none have been accepted for two steps.
    """
    assigned = materialize(assigned)
    n_assigned, loads, idle_steps = (
        assigned.count(),
        _collect_shard_loads(assigned, n_shards),
        0,
    )
    for step in range(max_steps):
        proposals = materialize(_propose_moves(assigned, n_assigned, edges))
        # Neighbours moving simultaneously would just swap shards, so an anchor and its group move on alternate steps.
        parity = F.pmod(F.xxhash64("anchor", F.lit(step // 2)), F.lit(2))
        may_move = (
            parity + step + (F.col("doc_id") == F.col("anchor")).cast("int")
        ) % 2 == 0
        if proposals.isEmpty():
            break
        moves = materialize(
            _accept_moves(
                proposals.filter(may_move),
                [max(capacity - load, 0.0) for load in loads],
            )
        )
        idle_steps = idle_steps + 1 if moves.isEmpty() else 0
        if idle_steps == 0:
            updated = assigned.join(moves, "doc_id", "left").withColumn(
                "shard", F.coalesce("target", "shard")
            )
            assigned = materialize(updated.drop("target"))
            loads = _collect_shard_loads(assigned, n_shards)
        elif idle_steps >= 2 and step % 2 == 1:
            break
    return assigned, loads


def _propose_moves(assigned: DataFrame, n_assigned: int, edges: DataFrame) -> DataFrame:
    """Return the best ``target`` and its ``gain`` for documents with more neighbours in another shard."""
    neighbour_shards = assigned.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        join_lookup(edges, neighbour_shards, ["neighbour"], n_lookup=n_assigned)
        .groupBy("doc_id", "target")
        .count()
    )
    local_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best_target = F.min_by("target", F.struct(-F.col("count"), "target"))
    by_doc = neighbour_counts.join(assigned, "doc_id").groupBy(
        "doc_id", "anchor", "size", "shard"
    )
    return by_doc.agg(
        best_target.alias("target"), (F.max("count") - local_count).alias("gain")
    ).filter("gain > 0")


def _accept_moves(proposals: DataFrame, free_capacities: Sequence[float]) -> DataFrame:
    """Accept moves by descending gain. Opposing flows cancel out, and net inflows share the target's free capacity."""
    flow_keys = ["shard", "target"]
    pair_window = Window.partitionBy(F.least(*flow_keys), F.greatest(*flow_keys))
    swapped = F.when(
        F.count("*").over(pair_window) == 2, F.min("flow").over(pair_window)
    ).otherwise(0)
    flows = (
        proposals.groupBy(flow_keys)
        .agg(F.sum("size").alias("flow"))
        .withColumn("swapped", swapped)
    )
    net_flow = F.col("flow") - F.col("swapped")
    accept_ratio = F.try_divide(
        F.lit(list(free_capacities))[F.col("target")],
        F.sum(net_flow).over(Window.partitionBy("target")),
    )
    quotas = flows.select(
        *flow_keys,
        (F.col("swapped") + net_flow * F.least(accept_ratio, F.lit(1.0))).alias(
            "quota"
        ),
    )

    ranked = with_cumulative_offset(
        proposals, "ahead", flow_keys, F.col("size"), ["doc_id"], first=-F.col("gain")
    )
    with_quotas = join_lookup(
        ranked, quotas, flow_keys, n_lookup=len(free_capacities) ** 2
    )
    return with_quotas.filter("ahead + size <= quota").select("doc_id", "target")


def _rebalance_shards(
    assigned: DataFrame,
    loads: list[int],
    fillers: DataFrame,
    capacity: float,
    total_size: int,
) -> DataFrame:
    """Balance loads by assigning filler and overflow documents to the least loaded shards (water-filling)."""
    unassigned = fillers.select("doc_id", "size")
    if max(loads) > capacity:
        with_offsets = materialize(
            with_cumulative_offset(
                assigned, "below", ["shard"], F.col("size"), ["doc_id"]
            )
        )
        is_overflow = F.col("below") >= capacity
        assigned = with_offsets.filter(~is_overflow)
        unassigned = unassigned.union(
            with_offsets.filter(is_overflow).select("doc_id", "size")
        )
        loads = _collect_shard_loads(assigned, len(loads))

    unassigned_size = total_size - sum(loads)
    sorted_loads = sorted(loads)
    target_load = min(
        (unassigned_size + prefix_sum) / n
        for n, prefix_sum in enumerate(accumulate(sorted_loads), start=1)
    )
    boundaries = list(accumulate(max(target_load - load, 0) for load in loads))
    unassigned_offsets = with_cumulative_offset(
        unassigned, "place", [], F.col("size"), ["doc_id"]
    )
    shard = _search_boundaries(
        F.col("place") + F.col("size") / 2, boundaries, 0, len(boundaries) - 1
    )
    return assigned.select("doc_id", "shard").union(
        unassigned_offsets.select("doc_id", shard)
    )


def _search_boundaries(
    offset: Column, boundaries: Sequence[float], low: int, high: int
) -> Column:
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    left = _search_boundaries(offset, boundaries, low, middle)
    right = _search_boundaries(offset, boundaries, middle + 1, high)
    return F.when(offset < boundaries[middle], left).otherwise(right)


def _collect_shard_loads(assigned: DataFrame, n_shards: int) -> list[int]:
    loads = dict(assigned.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]
