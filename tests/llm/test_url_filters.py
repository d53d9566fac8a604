"""Tests for URL filtering. All hosts and rule list entries are synthetic."""

import random
from datetime import timezone
from urllib.parse import urlsplit

import pytest

from logrove.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    match_url_rules,
    build_validity_intervals,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_by_id,
    ids,
    uses_python_udf,
    table,
    with_clashing_columns,
)
from tests.support import time_at, values

CAPTURE_SCHEMA = "doc_id long, url string, fetched_at timestamp"
ENTRY_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"


def hour(offset):
    return (
        None if offset is None else time_at(hours=offset).replace(tzinfo=timezone.utc)
    )


def make_entries_df(spark, entries):
    rows = [
        (pattern, action, "test", hour(listed_at), hour(expires_at))
        for pattern, action, listed_at, expires_at in entries
    ]
    return with_clashing_columns(table(spark, rows, ENTRY_SCHEMA))


def make_captures_df(spark, captures):
    return table(
        spark,
        [
            (doc_id, url, hour(fetched_at))
            for doc_id, (url, fetched_at) in enumerate(captures)
        ],
        CAPTURE_SCHEMA,
    )


def verdicts(spark, captures, entries):
    verdicts_by_id = collect_by_id(
        match_url_rules(
            make_captures_df(spark, captures), make_entries_df(spark, entries)
        ),
        "verdict",
    )
    return [
        verdicts_by_id[doc_id]
        and (verdicts_by_id[doc_id]["rule"], verdicts_by_id[doc_id]["action"])
        for doc_id in range(len(captures))
    ]


def reference_url_match(url, fetched_at, entries):
    """Replay entries in order up to the fetch time and return the most specific active rule matching the URL."""
    action_by_pattern, parsed_url = {}, urlsplit(url)
    for pattern, action, listed_at, expires_at in sorted(
        entries, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or 10**9)
    ):
        if listed_at <= fetched_at:
            action_by_pattern[pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    matching_rules = [
        (len(host), len(path), pattern, action)
        for pattern, action in action_by_pattern.items()
        for host, _, path in [f"{pattern}/".partition("/")]
        if action != "remove" and f".{parsed_url.hostname}".endswith(f".{host}")
        if f"{parsed_url.path}/"[1:].startswith(path)
    ]
    return max(matching_rules)[2:] if matching_rules else None


def test_verdicts_match_reference_replay(spark):
    rng = random.Random(1)
    hosts = ["a.test", "a.test", "www.a.test", "x.www.a.test", "ba.test", "c.test"]
    paths = ["", "", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            listed_at,
            rng.choice([None, listed_at + 9, listed_at - 1]),
        )
        for listed_at in rng.choices(range(5, 200, 3), k=150)
    ]
    captures = [
        (f"https://{rng.choice(hosts)}{rng.choice(paths)}", rng.randrange(220))
        for _ in range(1500)
    ]
    expected = [
        reference_url_match(url, fetched_at, entries) for url, fetched_at in captures
    ]
    assert verdicts(spark, captures, entries + entries[:9]) == expected
    assert {verdict and verdict[1] for verdict in expected} == {None, "allow", "block"}


def test_validity_intervals_end_at_next_entry_or_expiry(spark):
    entries = [
        ("A.test", "block", 1, None),
        ("a.test/", "allow", 2, 99),
        ("a.test", "remove", 50, None),
    ]
    entries += [
        ("a.test", "block", 60, 70),
        ("a.test", "allow", 80, None),
        ("a.test", "block", 80, None),
    ]
    intervals_df = build_validity_intervals(make_entries_df(spark, entries))
    assert not uses_python_udf(intervals_df)
    assert sorted(values(intervals_df, "valid_from", "valid_to", "action")) == [
        (time_at(hours=1), time_at(hours=2), "block"),
        (time_at(hours=2), time_at(hours=50), "allow"),
        (time_at(hours=60), time_at(hours=70), "block"),
        (time_at(hours=80), None, "block"),
    ]


def test_url_variants_do_not_bypass_rules(spark):
    blocked_urls = [
        "HTTP://me:pw@WWW.Bad.test.:8080?x#y",
        " bad.test/a",
        "//bad.test",
        "https://good.test@bad.test/",
    ]
    blocked_urls += [
        "http://10.0.0.1/",
        "http://[::1]:80/x",
        "http://" + "a." * 5000 + "bad.test" + "/p" * 5000,
    ]
    unmatched_urls = [
        "http://notbad.test",
        "http://bad.test.example",
        "http://good.test/@bad.test",
        "http://11.0.0.1",
        "",
        None,
    ]
    entries = [
        (pattern, "block", 0, None)
        for pattern in ("*.bad.test", "10.0.0.1", "0.1", "[::1]")
    ]
    actual = verdicts(
        spark, [(url, 1) for url in blocked_urls + unmatched_urls], entries
    )
    assert [verdict is not None for verdict in actual] == [True] * len(blocked_urls) + [
        False
    ] * len(unmatched_urls)


def test_invalid_entries_and_captures_never_match_and_extra_columns_are_preserved(
    spark,
):
    entries = [
        (None, "block", 0, 9),
        ("", "block", 0, 9),
        ("a.test", None, 0, 9),
        ("a.test", "block", None, 9),
    ]
    entries += [("b.test", "block", 0, None), ("b.test", "unheard of", 1, None)]
    captures = [
        ("http://a.test", 2),
        ("http://b.test", None),
        ("http://b.test", 2),
        ("http://b.test", 2),
        (None, None),
    ]
    filtered_df = drop_blocked(
        with_clashing_columns(make_captures_df(spark, captures)),
        make_entries_df(spark, entries),
    )
    assert ids(filtered_df) == [0, 1, 4]
    assert_clashing_columns_survive(filtered_df)


@pytest.mark.parametrize(
    ("captures", "entries"),
    [([], [("a.test", "block", 0, None)]), ([("a.test", 1)], [])],
)
def test_empty_tables(spark, captures, entries):
    assert verdicts(spark, captures, entries) == [None] * len(captures)
