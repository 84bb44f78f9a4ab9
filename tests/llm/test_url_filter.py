"""Test URL filters against a reference that replays the lists for each capture. All hosts are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from deskmeter.llm.url_filter import drop_blocked, classify_captures
from tests.comparison import create_df, collect_rows
from tests.llm.made_up import with_conflicting_columns

pytestmark = pytest.mark.overlap

_ACTIONS = ["remove", "allow", "block"]


def _day(offset):
    return datetime(2023, 1, 1) + timedelta(days=offset)


def _create_input_dfs(spark, captures, entries):
    entries_schema = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
    captures_df = create_df(
        spark, captures, "page_id long, url string, fetched_at timestamp_ntz"
    )
    return with_conflicting_columns(captures_df), with_conflicting_columns(
        create_df(spark, entries, entries_schema)
    )


def _reference_decision(url, fetched_at, entries):
    host, _, path = url.removeprefix("https://").partition("/")
    sorted_entries = sorted(
        entries,
        key=lambda entry: (
            entry[3],
            _ACTIONS.index(entry[2]),
            entry[4] or datetime.max,
        ),
    )
    latest_entries = {
        entry[:2]: entry for entry in sorted_entries if entry[3] <= fetched_at
    }
    matches = []
    for name, pattern, action, listed_at, expires_at in latest_entries.values():
        domain, _, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        )
        if (
            is_match
            and action != "remove"
            and fetched_at < (expires_at or datetime.max)
        ):
            matches.append(
                (
                    domain.count("."),
                    pattern.count("/"),
                    action,
                    name,
                    pattern,
                    listed_at,
                )
            )
    *_, action, name, pattern, listed_at = max(matches, default=[None] * 4)
    return action == "block", name, pattern, action, listed_at


def test_classification_matches_reference_with_skewed_hosts(spark_at_scale):
    choice = random.Random(6).choice
    hosts = ["a.example"] * 4 + ["x.a.example", "y.x.a.example", "ba.example", "b.test"]
    patterns = [
        f"{host}{path}" for host in [*hosts, "test"] for path in ("", "", "/p", "/p/q")
    ]
    entries = [
        (
            choice("LM"),
            choice(patterns),
            choice(_ACTIONS),
            _day(choice(range(40))),
            choice([None, _day(choice(range(60)))]),
        )
        for _ in range(150)
    ]
    paths = ["", "/p", "/pq", "/p/q/r"]
    days = [*range(-2, 50), *[20] * 30]
    captures = [
        (page_id, f"https://{choice(hosts)}{choice(paths)}", _day(choice(days)))
        for page_id in range(3000)
    ]
    classified_df = classify_captures(
        *_create_input_dfs(
            spark_at_scale, captures + captures[:9], entries + entries[:9]
        )
    )
    assert sorted(collect_rows(classified_df)) == [
        (*capture, *_reference_decision(*capture[1:], entries)) for capture in captures
    ]
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_drop_blocked_handles_edge_case_urls_and_entries(spark):
    entries = [
        (None, "*.Bad.Example", "BLOCK", _day(0), None),
        ("L", "http://10.0.0.1/Dir/", "block", _day(0), None),
        ("L", "0.0.2", "block", _day(0), None),
        ("L", "[::1]", "block", _day(0), None),
        *[
            ("L", "good.example", *rest)
            for rest in [("block", None, None), ("ban", _day(0), None), (None,) * 3]
        ],
        *[("L", pattern, "block", _day(0), None) for pattern in (None, "", "/")],
    ]
    blocked_urls = [
        " HTTP://user:word@WWW.bad.example.:80/x?y#z",
        "bad.example",
        "//10.0.0.1//Dir?a",
        "ftp://[::1]:21/",
    ]
    blocked_urls.append("http://" + "a." * 20_000 + "bad.example/" + "b/" * 20_000)
    allowed_urls = [
        None,
        "",
        "http://",
        "http://good.example/bad.example",
        "http://bad.example@good.example",
        "10.0.0.1/dir",
    ]
    allowed_urls += ["http://10.0.0.2", "http://good.example?x=@bad.example"]
    expected = [
        *((None, url, _day(1)) for url in allowed_urls * 2),
        (1, "bad.example", None),
        (2, "bad.example", _day(-1)),
    ]
    captures_df, entries_df = _create_input_dfs(
        spark, expected + [(None, url, _day(0)) for url in blocked_urls * 2], entries
    )
    filtered_df = drop_blocked(captures_df, entries_df)
    assert filtered_df.dtypes == captures_df.dtypes
    assert Counter(row[:3] for row in collect_rows(filtered_df)) == Counter(expected)


@pytest.mark.parametrize(
    "captures", [[], [(1, "a.example", _day(0))]], ids=["no_captures", "no_entries"]
)
def test_empty_tables(spark, captures):
    assert collect_rows(classify_captures(*_create_input_dfs(spark, captures, []))) == [
        (*row, False, *[None] * 4) for row in captures
    ]
