"""Find where a ledger of signed amounts first exhausts each budget, for any number of entries and budgets per key.

A range of ledger entries is summarized by its sum and its maximum prefix sum, and summaries of adjacent ranges can be
merged. `Timeline` computes each entry's running total within its key, and the maxima are aggregated into a segment
tree stored in blocks. For each budget, the search ascends from its first entry until a later block reaches the
threshold, then descends into that block. It reads only a few blocks, and no task holds all rows of a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from deskmeter.functions.times import (
    from_microseconds,
    timestamp_literal,
    to_microseconds,
)
from deskmeter.functions.values import all_not_null, coalesce_zero
from deskmeter.operators.hot_keys import HotKeys, get_shuffle_partitions
from deskmeter.operators.temporal import combine, join_latest_before
from deskmeter.operators.timeline import (
    Timeline,
    overall_max,
    previous,
    running_count,
    running_sum,
)
from deskmeter.vocabulary import END_OF_TIME
from deskmeter.workspace import materialize_and_aggregate, materialize_as_table

DEFAULT_FAN_OUT = 256

# Level that marks a search as finished, whether or not it found an entry.
_END_SENTINEL = -1


def burn_down(
    ledger: DataFrame,
    keys: Sequence[str],
    order_col: str,
    budgets: DataFrame,
    amount_col: str = "amount",
    budget_col: str = "budget",
    since_col: str = "since",
    hot: HotKeys | None = None,
    fan_out: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Find the ledger entry that exhausts each row of `budgets`, using its key's entries from `since_col` inclusive.

    Positive amounts consume the budget and negative amounts restore it. Entries with equal `order_col` are summed.
    Three columns are added or replaced: `exhausted_at` is the `order_col` of the first entry that brings the balance to
    zero or below, and `overdrawn` is the excess; both are null if the budget is never exhausted. `entries_passed`
    counts the entries before that point.

    Null amounts count as 0, and entries with a null key or `order_col` are ignored. All three columns are null for a
    budget with a null key, size or start. Duplicate entries are all counted; duplicate budgets are deduplicated.
    """
    entries = (
        ledger.where(all_not_null(*keys, order_col))
        .groupBy(*keys, col(order_col).alias("_at"))
        .agg(coalesce_zero(F.sum(amount_col)).alias("_amount"))
    )
    is_valid = all_not_null(*keys, since_col, budget_col)
    valid_budgets = budgets.where(is_valid).select(
        *keys, col(since_col).alias("_at"), struct("*").alias("_row")
    )
    is_entry = col("_amount").isNotNull()
    running_totals, max_entries = materialize_and_aggregate(
        Timeline.of_any(combine(entries, valid_budgets), keys, ["_at", "_amount"], hot)
        .distinct()
        .scan(_spent=running_sum(col("_amount")), _passed=running_count(is_entry))
        .scan(_length=overall_max(col("_passed")))
        .rows(),
        coalesce_zero(F.max("_length")),
    )
    num_levels = 1
    while fan_out**num_levels < max_entries:
        num_levels += 1

    tree = [
        _build_level_blocks(running_totals.where(is_entry), keys, level, fan_out)
        for level in range(num_levels)
    ]
    threshold = col("_spent") + col("_row")[budget_col]
    searches = running_totals.where(~is_entry).withColumns(
        {
            "_goal": threshold,
            "_level": lit(0),
            "_node": col("_passed"),
            "_found": lit(None),
        }
    )
    for level in [*range(num_levels), *reversed(range(num_levels - 1))]:
        searches = _step(searches, tree[level], keys, level, fan_out)

    output_cols = {
        "exhausted_at": col("_found.at"),
        "overdrawn": col("_found.peak") - col("_goal"),
        "entries_passed": coalesce("_found.node", "_length") - col("_passed"),
    }
    results = searches.select(
        "_row.*", "_found", "_goal", "_length", "_passed"
    ).withColumns(output_cols)
    invalid_budgets = budgets.where(~is_valid).distinct().drop(*output_cols)
    return combine(
        results.drop("_found", "_goal", "_length", "_passed"), invalid_budgets
    )


def with_due_time(
    starts: DataFrame,
    pauses: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `due_at` to `starts`: the time, to the microsecond, when `seconds` have elapsed excluding the key's pauses.

    `pauses` must come from `build_pause_sessions`, times must be `timestamp_ntz`, and `seconds` must be positive.
    `due_at` is null if an open pause stops the countdown, and `pause_count` counts the pauses that delay it by a
    non-zero duration. Both are null for a start with a null key, time or duration. Duplicate starts are deduplicated.
    """
    end_of_time = timestamp_literal(END_OF_TIME)
    pause_time = col("pause_time")
    resume_time = col("resume_time")
    nonempty_pauses = materialize_as_table(
        pauses.select(
            *keys, pause_time, coalesce(resume_time, end_of_time).alias("resume_time")
        ).where(pause_time < resume_time)
    )
    # Each pause records the active time since the previous one. A sentinel pause at END_OF_TIME records the remainder.
    sentinel_pauses = (
        starts.select(*keys, end_of_time.alias("pause_time")).dropna().distinct()
    )
    ledger = (
        Timeline.of_any(
            combine(nonempty_pauses, sentinel_pauses), keys, ["pause_time"], hot
        )
        .scan(_resumed=previous(resume_time))
        .where(~col("_resumed").eqNullSafe(end_of_time))
        .rows()
        .withColumn(
            "_ran",
            to_microseconds(pause_time) - coalesce_zero(to_microseconds("_resumed")),
        )
    )

    # The first ledger entry after a start includes active time from before the start, so add that to the budget.
    prior_pauses = nonempty_pauses.select(
        *keys, pause_time.alias("_halted"), resume_time.alias("_resumed")
    )
    elapsed_before_start = to_microseconds(time_col) - coalesce_zero(
        to_microseconds("_resumed")
    )
    is_paused_at_start = (col(time_col) < col("_resumed")).eqNullSafe(True)
    budgets = join_latest_before(
        starts, prior_pauses, keys, time_col, "_halted", hot=hot
    ).select(
        *keys,
        struct(*(col(f"`{name}`") for name in starts.columns)).alias("_start"),
        col(time_col).alias("_since"),
        (
            (seconds * 1_000_000).cast("long")
            + when(is_paused_at_start, 0).otherwise(elapsed_before_start)
        ).alias("_budget"),
        is_paused_at_start.cast("long").alias("_halts"),
    )
    results = burn_down(
        ledger, keys, "pause_time", budgets, "_ran", "_budget", "_since", hot
    )
    due_at = from_microseconds(to_microseconds("exhausted_at") - col("overdrawn"))
    pause_count = col("_halts") + col("entries_passed")
    output_struct = (
        col("_start").withField("due_at", due_at).withField("pause_count", pause_count)
    )
    return results.select(output_struct.alias("_start")).select("_start.*")


def _build_level_blocks(
    entries: DataFrame, keys: Sequence[str], level: int, fan_out: int
) -> DataFrame:
    """Build one tree level in blocks of `fan_out` nodes. Each node holds the maximum running total of its entries."""
    entries_per_node = fan_out**level
    nodes = entries.select(
        *keys,
        expr(f"(_passed - 1) div {entries_per_node}").alias("_node"),
        "_spent",
        "_at",
        "_length",
    )
    if level:
        nodes = nodes.where(col("_length") > entries_per_node).groupBy(*keys, "_node")
        nodes = nodes.agg(F.max("_spent").alias("_spent"), F.max("_at").alias("_at"))
    node = struct(
        col("_node").alias("node"), col("_spent").alias("peak"), col("_at").alias("at")
    )
    block_id = expr(f"_node div {fan_out}").alias("_block")
    return nodes.groupBy(*keys, block_id).agg(
        sort_array(collect_list(node)).alias("_nodes")
    )


def _step(
    searches: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    level: int,
    fan_out: int,
) -> DataFrame:
    """Advance the searches at this level: descend into the next node that reaches the threshold, otherwise ascend.

    Higher-level blocks are read by more searches, so they are replicated across more salts. Searches at other levels
    match no block and are distributed evenly across partitions.
    """
    num_salts = min(fan_out**level, get_shuffle_partitions(searches))
    is_at_level = col("_level") == level
    row_hash = F.hash("_row")
    hit = col("_hit")
    salted_searches = searches.withColumns(
        {
            "_block": when(is_at_level, expr(f"_node div {fan_out}")),
            "_salt": when(is_at_level, pmod(row_hash, lit(num_salts))).otherwise(
                row_hash
            ),
        }
    )
    replicated_blocks = blocks.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    matches = F.filter(
        "_nodes",
        lambda node: (node["node"] >= col("_node")) & (node["peak"] >= col("_goal")),
    )
    has_later_entries = (col("_block") + 1) * fan_out ** (level + 1) < col("_length")
    next_level = (
        when(hit.isNotNull(), level - 1)
        .when(has_later_entries, level + 1)
        .otherwise(_END_SENTINEL)
    )
    return (
        salted_searches.join(replicated_blocks, [*keys, "_block", "_salt"], "left")
        .withColumn("_hit", get(matches, 0))
        .withColumns(
            {
                "_level": when(is_at_level, next_level).otherwise(col("_level")),
                "_node": coalesce(hit["node"] * fan_out, col("_block") + 1, "_node"),
                "_found": coalesce(hit, "_found"),
            }
        )
        .select(*searches.columns)
    )
