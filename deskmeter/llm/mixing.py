"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch into a token stream, which is split into fixed-size blocks. The
schedule has one slot per block. Slot i is assigned the golden-ratio point i / φ (mod 1), which the cumulative weights
map to a source, and a source's k-th slot receives its k-th block. Any contiguous range of the mix therefore
approximates the target proportions, and the full mix matches them exactly.

Planning shuffles only ids and sizes. Neither documents nor sources are collected onto a single node.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from deskmeter.functions.values import coalesce_zero
from deskmeter.llm.corpus import word_count
from deskmeter.llm.running_totals import add_exclusive_running_totals
from deskmeter.operators.joins import broadcast_if_small, lookup_join
from deskmeter.operators.ranking import first_per_key
from deskmeter.workspace import (
    materialize_and_count,
    materialize_and_aggregate,
    materialize_as_table,
)

Weights = Mapping[str | None, float] | Sequence[float]

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_STRIDE_CANDIDATES = 200
_POINTS_PER_BUCKET = 1024


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `sizes` has one row per input row, with the size and token target of its source. `pieces` maps the token range
    [start, start + length) of an input row in a given epoch to an `offset` within a `slot`.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return doc_id, size, source_size, target, `taken` (sampled tokens, including repeats) and source per input row.

        `first_slot` and `last_slot` give the row's position in the schedule, and are null if it is not sampled.
        """
        sampled_totals = self.pieces.groupBy("row").agg(
            F.sum("length").alias("taken"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        return self.sizes.join(sampled_totals, "row", "left").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            coalesce_zero("taken").alias("taken"),
            "source",
            "first_slot",
            "last_slot",
        )

    def documents(self) -> DataFrame:
        """Return whole documents with all their columns in mix order, once for each epoch in which they are sampled.

        The document that crosses its source's token target is included if at least half of it is sampled. Documents
        without words are never included. Text is shuffled once for the sort. A second shuffle is needed if the plan is
        too large to broadcast or the input has duplicate rows.
        """
        samples, sample_count = materialize_and_count(
            self.pieces.groupBy("row", "epoch", "identity", "size")
            .agg(
                F.sum("length").alias("taken"),
                F.min(struct("slot", "offset")).alias("place"),
            )
            .where(2 * col("taken") >= col("size"))
            .select("identity", "place")
        )
        keyed_docs = self.docs.select(_row_identity(), struct("*").alias("document"))
        # Duplicate rows share a join key, so deduplicate them and let one row match the samples of every copy.
        if not self.sizes.groupBy("identity").count().where(col("count") > 1).isEmpty():
            keyed_docs = first_per_key(keyed_docs, ["identity"], ["identity"])
        return (
            keyed_docs.join(broadcast_if_small(samples, sample_count), "identity")
            .orderBy("place")
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the total input tokens, allocated across the values of `source` by weight.

    `weights` is either a mapping by source, where missing sources get weight 0, or a list that is cycled over the
    sources in code point order. No source is sampled for more than `max_epochs` epochs; any shortfall is redistributed
    to the others. Each source contributes its target, rounded to a whole token. `size` is a document's token count and
    defaults to its word count.

    A null source is treated as its own source and sorts last. Null or empty text has size 0 and is never sampled; long
    text spans multiple blocks. Duplicate rows and rows with a null doc_id each count as a document. Empty input yields
    an empty mix. The result is deterministic for the same rows and seed, regardless of partitioning.
    """
    size = word_count() if size is None else size
    doc_sizes = materialize_as_table(
        docs.select(
            monotonically_increasing_id().alias("row"),
            _row_identity(),
            col("source").cast("string"),
            _source_key(),
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
    )
    sources, source_count = materialize_and_count(
        _assign_source_weights(doc_sizes, weights)
    )
    sources, slot_count = materialize_and_aggregate(
        _add_block_offsets(
            _add_token_targets(sources, volume, max_epochs), block_tokens
        ),
        coalesce_zero(F.sum("blocks")),
    )
    sizes = lookup_join(doc_sizes, sources.drop("source"), "source_key", source_count)
    pieces = _build_shuffled_blocks(sizes, block_tokens, seed).join(
        _schedule_blocks(sources, source_count, slot_count), "block"
    )
    return MixPlan(docs, sizes, pieces.drop("block"))


def find_golden_stride(slot_count: int) -> int:
    """Return the stride near slot_count / φ that permutes 0 .. slot_count - 1 with the most even spacing.

    Smaller terms in the continued fraction of stride / slot_count give more even spacing; those of 1 / φ are all 1.
    """

    def max_partial_quotient(stride: int) -> int:
        max_quotient, dividend = 0, slot_count
        while stride:
            max_quotient, dividend, stride = (
                max(max_quotient, dividend // stride),
                stride,
                dividend % stride,
            )
        return max_quotient

    ideal_stride = round(slot_count * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(1, ideal_stride - _STRIDE_CANDIDATES // 2),
        min(slot_count, ideal_stride + _STRIDE_CANDIDATES // 2),
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, slot_count) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (max_partial_quotient(stride), abs(stride - ideal_stride)),
        default=1,
    )


def _row_identity() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content")).alias(
        "identity"
    )


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of `source`, with nulls last."""
    return coalesce(concat(lit("+"), "source"), lit("-")).alias("source_key")


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("give at least one weight, and none below 0")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    indexed_sources = add_exclusive_running_totals(
        sources, ["source_key"], number=lit(1)
    )
    weight = lit([float(weight) for weight in weights])[col("number") % len(weights)]
    return indexed_sources.withColumn("weight", weight).drop("number")


def _add_token_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add token targets by water-filling: raise the tokens per unit weight until the capped sources meet the volume."""
    token_cap = col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= tokens_per_weight * col("weight")
        token_budget, capped_tokens, uncapped_weight = sources.agg(
            volume * F.sum("source_size"),
            F.sum(when(is_capped, token_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_tokens_per_weight = (
            (token_budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            target = least(token_cap, tokens_per_weight * col("weight"))
            return sources.withColumns(
                {
                    "target": target,
                    "quota": least(floor(target + 0.5), floor(token_cap)),
                }
            )
        tokens_per_weight = next_tokens_per_weight


def _add_block_offsets(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token and block offsets in the concatenated streams. `first_block` is the cumulative weight."""
    epochs = coalesce_zero(ceil(try_divide("quota", "source_size")))
    with_counts = sources.withColumns(
        {"blocks": ceil(col("quota") / block_tokens), "epochs": epochs}
    )
    return add_exclusive_running_totals(
        with_counts,
        ["source_key"],
        first_block=col("blocks"),
        first_token=col("epochs") * col("source_size"),
    )


def _schedule_blocks(
    sources: DataFrame, source_count: int, slot_count: int
) -> DataFrame:
    """Assign a `block` to each `slot`."""
    point = (
        col("slot").cast("decimal(19)")
        * find_golden_stride(slot_count)
        % max(slot_count, 1)
    ).cast("long")
    points = (
        sources.sparkSession.range(slot_count).toDF("slot").withColumn("point", point)
    )
    first_block = col("first_block")
    last_block = col("first_block") + col("blocks") - 1
    buckets = sequence(
        floor(first_block / _POINTS_PER_BUCKET), floor(last_block / _POINTS_PER_BUCKET)
    )
    source_ranges = sources.where(col("blocks") > 0).withColumn(
        "bucket", explode(buckets)
    )
    source_slots = (
        points.withColumn("bucket", floor(col("point") / _POINTS_PER_BUCKET))
        .join(
            broadcast_if_small(
                source_ranges, source_count + slot_count // _POINTS_PER_BUCKET
            ),
            "bucket",
        )
        .where(col("point").between(first_block, last_block))
        .select("source_key", "slot")
    )
    # Each source is assigned exactly as many slots as it has blocks, so the rank in this order is the block index.
    return add_exclusive_running_totals(
        source_slots, ["source_key", "slot"], block=lit(1)
    ).select("block", "slot")


def _build_shuffled_blocks(sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Shuffle each source's documents per epoch and return the document slices that make up each `block`."""
    doc_epochs = (
        sizes.where((col("size") > 0) & (col("epochs") > 0))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "identity"))
        .drop("source_size", "weight", "target", "blocks", "epochs")
    )
    streams = add_exclusive_running_totals(
        doc_epochs, ["source_key", "epoch", "draw", "row"], tokens_before=col("size")
    )
    doc_start = col("tokens_before") - col("first_token")
    doc_end = least(doc_start + col("size"), "quota")
    block_start = col("number") * block_tokens
    chunk_start = greatest(doc_start, block_start)
    return (
        streams.where(doc_start < doc_end)
        .withColumn(
            "number",
            explode(
                sequence(
                    floor(doc_start / block_tokens), floor((doc_end - 1) / block_tokens)
                )
            ),
        )
        .select(
            (col("first_block") + col("number")).alias("block"),
            (chunk_start - block_start).alias("offset"),
            (chunk_start - doc_start).alias("start"),
            (least(doc_end, block_start + block_tokens) - chunk_start).alias("length"),
            "identity.doc_id",
            "source",
            "epoch",
            "size",
            "row",
            "identity",
        )
    )
