"""Pack document pieces into as few training sequences as possible, without splitting them further."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import collect_summary, create_local_dataframe, materialize
from rarelens.llm.offsets import with_cumulative_offset
from rarelens.llm.packing_plan import SequenceGroup, plan_packing
from rarelens.operators.joins import broadcast_if_small

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, times long, first_offset long"


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, n_groups: int = 256
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, starting at 0 with no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as returned by
    `tokenize_pieces`. `plan_packing` builds a plan from the length histogram, then pieces are ranked within each length
    and joined to their placements. Packing is therefore global and independent of partitioning. Pieces of equal length
    are ordered by a hash of the id, and duplicate rows are placed separately. Other columns are preserved unless they
    share a name with an output column. Empty input produces empty output.
    """
    pieces = materialize(
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    )
    length_counts = dict(collect_summary(pieces.groupBy("length").count()))
    placements = list(_iter_placements(plan_packing(length_counts, capacity, n_groups)))
    plan = broadcast_if_small(
        create_local_dataframe(pieces.sparkSession, placements, _PLACEMENT_SCHEMA),
        len(placements),
    )

    ranked = with_cumulative_offset(
        pieces, "rank", ["length"], F.lit(1), ["doc_id", "piece"]
    )
    placed = ranked.join(plan, "length").filter(
        "rank >= first_rank and rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div times")
    offset = F.expr("first_offset + (rank - first_rank) % times * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A sequence has at most as many pieces as tokens, so every group is small.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_placements(groups: list[SequenceGroup]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position of the pieces of each length in each sequence group."""
    next_rank, first_sequence = Counter(), 0
    for group in groups:
        offset = 0
        for length, n_per_sequence in group.contents:
            n_pieces = n_per_sequence * group.n_sequences
            yield length, next_rank[length], next_rank[
                length
            ] + n_pieces, first_sequence, n_per_sequence, offset
            next_rank[length] += n_pieces
            offset += n_per_sequence * length
        first_sequence += group.n_sequences
