"""Point-in-time URL filtering: check each capture against the block and allow lists as of its fetch time.

Dated list entries are converted to validity intervals. Each capture is matched to every listed pattern that covers its
URL, then a sort-based as-of join finds the entry active at fetch time. The cost is linear however often a pattern
changes, and hot hosts are split across tasks by time range. Only native Spark expressions are used.

`entries` has the columns list_name, pattern, action, listed_at and expires_at. A pattern is a domain, which also
matches its subdomains, with an optional path, which matches everything below it. The action is 'block', 'allow' or
'remove'. `captures` has page_id, url and fetched_at. Timestamps are truncated to whole seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from deskmeter.functions.times import from_seconds, timestamp_literal, to_seconds
from deskmeter.operators.hot_keys import HotKeys, find_hot_keys, get_shuffle_partitions
from deskmeter.operators.joins import broadcast_if_small, lookup_join
from deskmeter.operators.temporal import combine, build_versions
from deskmeter.operators.timeline import Timeline, latest
from deskmeter.vocabulary import END_OF_TIME
from deskmeter.workspace import materialize_and_count

# Entries with the same timestamp are applied in this order, then by expiry, so the strictest takes precedence.
_ACTIONS = ["remove", "allow", "block"]

# Matches an optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(?:[0-9.]+|\[.*\])$"

_CAPTURE_COLUMNS = ("page_id", "url", "fetched_at")
_MIN_HOT_KEY_ROWS = 200


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return page_id, url, fetched_at, `blocked` and the highest-precedence entry, if any, for each distinct capture.

    The entry is returned as list_name, pattern, action and listed_at. Active entries are ranked by longest domain, then
    longest path; ties go to 'block', then to the list name that sorts last. Hosts are case-insensitive and paths are
    case-sensitive. A capture with no host or fetch time matches no entry and is not blocked. Captures are
    deduplicated, and empty input gives empty output.
    """
    normalized_captures = captures.select(*_capture_columns())
    intervals, interval_count = materialize_and_count(build_validity_intervals(entries))
    matches = _join_active_entries(
        _match_candidate_rules(normalized_captures, intervals, interval_count),
        intervals,
    )
    top_entry = F.max("entry")
    return (
        combine(normalized_captures, matches)
        .groupBy(*_CAPTURE_COLUMNS)
        .agg(
            top_entry["action"].eqNullSafe("block").alias("blocked"),
            *(
                top_entry[name].alias(name)
                for name in ("list_name", "pattern", "action")
            ),
            top_entry["valid_from"].alias("listed_at"),
        )
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows of `captures` that `classify_captures` does not mark as blocked, with all columns.

    Captures with no host or fetch time are kept, duplicates get the same result, and empty input gives empty output.
    """
    blocked_keys, blocked_count = materialize_and_count(
        classify_captures(captures, entries).where("blocked").select(_capture_key())
    )
    keyed_captures = captures.select(_capture_key(), struct("*").alias("capture"))
    return keyed_captures.join(
        broadcast_if_small(blocked_keys, blocked_count), "key", "left_anti"
    ).select("capture.*")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return list_name, pattern, action and the [valid_from, valid_until) interval of each block or allow entry.

    An entry is valid from `listed_at` until it expires or is superseded by the next entry for its list and pattern.
    Entries with no date, no host or an unknown action are ignored. A null list name is treated as its own list, and
    entries are deduplicated.
    """
    rank = array_position(lit(_ACTIONS), lower("action"))
    pattern = array_join(
        array_prepend(
            _extract_path_segments(col("pattern")), _extract_host(col("pattern"))
        ),
        "/",
    )
    change = struct(
        rank.alias("rank"),
        coalesce(
            _truncate_to_seconds("expires_at"), timestamp_literal(END_OF_TIME)
        ).alias("expires_at"),
    )
    changes, change_count = materialize_and_count(
        entries.where(
            (rank > 0)
            & (_extract_host(col("pattern")) != "")
            & col("listed_at").isNotNull()
        )
        .select(
            "list_name",
            pattern.alias("pattern"),
            _truncate_to_seconds("listed_at").alias("at"),
            change.alias("change"),
        )
        .withColumn("rule", _rule_key())
    )
    hot_rules = _find_hot_rules(changes, change_count, to_seconds("at"))
    return (
        build_versions(
            changes.withColumn("entry", struct("change", "list_name", "pattern")),
            ["rule"],
            "entry",
            hot_rules,
        )
        .select(
            "entry.list_name",
            "entry.pattern",
            lit(_ACTIONS)[col("entry.change.rank") - 1].alias("action"),
            "valid_from",
            least("valid_until", "entry.change.expires_at").alias("valid_until"),
        )
        .where((col("action") != "remove") & (col("valid_from") < col("valid_until")))
    )


def _match_candidate_rules(
    captures: DataFrame, intervals: DataFrame, interval_count: int
) -> DataFrame:
    """Join each capture to every `rule` matching its URL. Candidate patterns are capped at the maximum listed depth."""
    max_labels, max_segments = intervals.agg(
        *(F.max(depth) for depth in _pattern_depths(col("pattern")))
    ).first()
    host, path = col("host"), col("path")
    domain_suffixes = transform(
        sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels or 1))),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    path_prefixes = transform(
        sequence(lit(0), least(size(path), lit(max_segments or 0))),
        lambda count: F.slice(path, 1, count),
    )
    candidates = (
        captures.withColumns(
            {
                "host": _extract_host(col("url")),
                "path": _extract_path_segments(col("url")),
            }
        )
        .where((host != "") & col("fetched_at").isNotNull())
        .withColumn(
            "domain",
            explode(
                when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
                    domain_suffixes
                )
            ),
        )
        .withColumn("folder", explode(path_prefixes))
        .select(*_CAPTURE_COLUMNS, concat_ws("/", "domain", "folder").alias("pattern"))
    )
    rules = intervals.select("pattern", _rule_key().alias("rule")).distinct()
    return lookup_join(candidates, rules, "pattern", interval_count).drop("pattern")


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each capture to its rule's active `entry` at fetch time. The `entry` struct sorts by precedence."""
    label_count, segment_count = _pattern_depths(col("pattern"))
    entry = struct(
        label_count,
        segment_count,
        "action",
        "list_name",
        "pattern",
        "valid_from",
        "valid_until",
    )
    interval_starts = intervals.select(
        _rule_key().alias("rule"), col("valid_from").alias("at"), entry.alias("entry")
    )
    # Within a timestamp, entries sort first and captures follow by hash, so even one hot timestamp can be split.
    salt = pmod(xxhash64(*_CAPTURE_COLUMNS), lit(1023)) + 1
    merged, row_count = materialize_and_count(
        combine(
            interval_starts.withColumn("turn", lit(0)),
            candidates.withColumns({"at": col("fetched_at"), "turn": salt}),
        )
    )
    position = to_seconds("at") + col("turn") / 1024
    return (
        Timeline.of(
            merged,
            ["rule"],
            ["at", "turn"],
            _find_hot_rules(merged, row_count, position),
            position,
        )
        .scan(entry=latest(col("entry")))
        .where(col("fetched_at") < col("entry.valid_until"))
        .rows()
        .select(*_CAPTURE_COLUMNS, "entry")
    )


def _find_hot_rules(df: DataFrame, row_count: int, position: Column) -> HotKeys:
    return find_hot_keys(
        df,
        "rule",
        position,
        max(_MIN_HOT_KEY_ROWS, row_count // get_shuffle_partitions(df)),
    )


def _capture_columns() -> list[Column]:
    return [
        col("page_id"),
        col("url"),
        _truncate_to_seconds("fetched_at").alias("fetched_at"),
    ]


def _capture_key() -> Column:
    page_id, url, fetched_at = _capture_columns()
    return struct(page_id, xxhash64(url).alias("url"), fetched_at).alias("key")


def _truncate_to_seconds(column: str) -> Column:
    """Convert a date or timestamp column to a timestamp truncated to whole seconds."""
    return from_seconds(to_seconds(col(column).cast("timestamp_ntz")))


def _rule_key() -> Column:
    return to_json(array("list_name", "pattern"))


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(rtrim(regexp_extract(url, _URL_PATTERN, 2)), "/"), "")


def _pattern_depths(pattern: Column) -> tuple[Column, Column]:
    """Return the number of domain labels and path segments in a pattern."""
    label_count = size(split(substring_index(pattern, "/", 1), r"\."))
    return label_count.alias("labels"), (size(split(pattern, "/")) - 1).alias(
        "segments"
    )
