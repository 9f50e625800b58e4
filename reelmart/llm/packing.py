"""Pack documents into training sequences with the minimum bin slack heuristic (Gupta and Ho, 1999).

For each sequence, a subset-sum search finds and removes the combination of remaining pieces with the least slack.
Pieces of equal length are interchangeable, so the search needs only the length histogram, whose size is bounded by
the capacity. A single plan therefore covers the whole corpus, and Spark assigns the pieces to its slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from reelmart.arguments import require_at_least
from reelmart.llm.batches import concat_ranges, slice_by_bytes, text_bytes
from reelmart.llm.tokens import to_id_blocks, broadcast_encoder
from reelmart.operators.ordering import number_rows
from reelmart.storage.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1_024
) -> DataFrame:
    """Tokenise each row's full text, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split; all pieces but the first are full. Returns one row per piece with
    ``doc_id``, ``piece`` (0-based), ``start`` in its document, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` in that sequence. A null text yields only ``end_id``; rows with null or duplicate ids
    are packed like any other. Sequence ids are unique but not consecutive.
    """
    require_at_least(1, capacity=capacity)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            token_ids, n_tokens = encoder.value.encode(rows["text"].to_pylist())
            n_pieces = -(-n_tokens // capacity)
            row = np.repeat(np.arange(len(rows)), n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end_offsets = n_tokens[row] - (n_pieces[row] - 1 - piece) * capacity
            lengths = np.minimum(end_offsets, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": end_offsets - lengths,
                    "length": lengths,
                    "ids": to_id_blocks(token_ids, lengths),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes("text").alias("text"))
    pieces = texts.mapInArrow(tokenise_and_split, _PIECE_SCHEMA)
    keyed = materialize(
        pieces.withColumn("key", monotonically_increasing_id()), compression="zstd"
    )
    short_pieces = keyed.filter(col("length") < capacity)
    assignments, n_sequences = _assign_to_sequences(
        short_pieces.select("key", "length", "doc_id"), capacity
    )
    # Each full piece is its own sequence and needs no shuffle.
    full_pieces = keyed.filter(col("length") == capacity).select(
        *pieces.columns, col("key") + n_sequences, lit(0)
    )
    return (
        short_pieces.join(assignments, "key")
        .select(*pieces.columns, "sequence_id", "offset")
        .union(full_pieces)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "length")))
    return pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _assign_to_sequences(pieces: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return the ``sequence_id`` and ``offset`` assigned to each piece's ``key``, and the number of sequences."""
    histogram = dict(pieces.groupBy("length").count().collect())
    slots, assigned, n_sequences = [], Counter(), 0
    for combination, n_bins in choose_packing_plan(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * n_bins,
                    count,
                    n_sequences,
                    offset,
                )
            )
            assigned[length] += count * n_bins
            offset += length * count
        n_sequences += n_bins
    slot_table = pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
    # Safe to broadcast: the plan's size depends only on the capacity (see ``minimum_slack_bins``).
    plan = broadcast(pieces.sparkSession.createDataFrame(slot_table))

    ranked = number_rows(pieces, ["doc_id", "key"], within=["length"]).join(
        plan, "length"
    )
    matched = ranked.filter(
        (col("first_rank") < col("place")) & (col("place") <= col("end_rank"))
    )
    assignments = matched.withColumn(
        "turn", col("place") - 1 - col("first_rank")
    ).select(
        "key",
        expr("first_sequence + turn div per_sequence").alias("sequence_id"),
        expr("first_offset + turn % per_sequence * length").alias("offset"),
    )
    return assignments, n_sequences


def choose_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Try ``minimum_slack_bins`` with 2, 1 and 0 seeds and return the plan with the fewest bins."""
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans_by_bin_count = {}
    for n_seeds in (2, 1, 0):
        plan = list(minimum_slack_bins(histogram, capacity, n_seeds))
        plans_by_bin_count[sum(n_bins for _, n_bins in plan)] = plan
        if lower_bound in plans_by_bin_count:
            break
    return plans_by_bin_count[min(plans_by_bin_count)]


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int, n_seeds: int = 0
) -> Iterator[tuple[dict[int, int], int]]:
    """Pack a length histogram into bins. Yield each ``{length: count}`` combination and the number of bins using it.

    Without seeding, the search uses up short pieces on perfect fits and leaves the long ones. Each bin can therefore be
    seeded with the ``n_seeds`` longest pieces that fit (Fleszar and Hindi, 2002) before the search fills the rest.

    A combination stays optimal while enough pieces remain, so it is reused without a new search. This nearly exhausts
    one of its lengths, so there are only a few combinations per length, regardless of the number of pieces.
    """
    available = Counter(histogram)
    while available := +available:
        combination, candidates, slack = Counter(), dict(available), capacity
        for _ in range(n_seeds):
            if max_length := max(candidates, default=0):
                combination[max_length] += 1
                candidates[max_length] -= 1
                slack -= max_length
                candidates = {
                    length: count
                    for length, count in candidates.items()
                    if count and length <= slack
                }
        combination.update(_find_min_slack_combination(candidates, slack))
        n_bins = min(
            available[length] // count for length, count in combination.items()
        )
        available.subtract(
            {length: count * n_bins for length, count in combination.items()}
        )
        yield dict(combination), n_bins


def _find_min_slack_combination(
    available: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the combination with minimum slack. Ties favour the longest pieces, which are hardest to place later.

    ``subset_sums`` is a bitset: bit s is set if a subset of the pieces seen so far has total length s.
    """
    subset_sums = 1
    capacity_mask = (2 << capacity) - 1
    sums_before_length = {}
    for length in sorted(available):
        sums_before_length[length] = subset_sums
        # Binary splitting: groups of 1, 2, 4, ... pieces can be combined to form any count.
        remaining_count = min(available[length], capacity // length)
        group_size = 1
        while remaining_count:
            subset_sums |= (
                subset_sums << length * min(group_size, remaining_count) & capacity_mask
            )
            remaining_count = max(remaining_count - group_size, 0)
            group_size = group_size * 2

    combination = {}
    target_sum = subset_sums.bit_length() - 1
    for length, reachable_sums in reversed(sums_before_length.items()):
        for count in range(min(available[length], target_sum // length), 0, -1):
            if reachable_sums >> target_sum - count * length & 1:
                combination[length], target_sum = count, target_sum - count * length
                break
    return combination
