"""Tests for URL normalization and allowlist/blocklist matching. All hostnames are fictitious."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from homemarket.llm.url_lists import parse_host_and_path, classify_captures
from homemarket.session import create_small_dataframe
from tests.llm.support import collect_sorted_by_id
from tests.support import NO_BROADCAST_CONF, configured, get_executed_plan

START = datetime(2024, 3, 10, 2, 30)


def run_judge_captures(spark, captures, entries):
    return classify_captures(
        create_small_dataframe(
            spark, captures, "page_id bigint, url string, fetched_at timestamp_ntz"
        ).selectExpr(
            "*",
            *(
                f"'clash' AS {name}"
                for name in ("host", "time", "verdict", "entry", "_salt")
            ),
        ),
        create_small_dataframe(
            spark,
            entries,
            "pattern string, action string, category string, effective_at timestamp_ntz",
        ),
    )


def test_normalizes_urls(spark):
    expected = {
        "HTTPS://Ann:x@WWW.Site.test.:8080//A//b/?q=/c#d": ("www.site.test", "/a/b"),
        " site.test/a \n": ("site.test", "/a"),
        "*.site.test": ("site.test", ""),
        "http://good.test@bad.test?x=@y": ("bad.test", ""),
        "http://bad.test\\@good.test": ("bad.test", "/@good.test"),
        "http://[::1]:80/x": ("[::1]", "/x"),
        "not a url": (None, ""),
        "": (None, ""),
        None: (None, None),
    }
    urls_df = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert {
        url: tuple(parts)
        for url, *parts in urls_df.select(
            "url", *parse_host_and_path(F.col("url"))
        ).collect()
    } == expected


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF], ids=["plain", "crowded"])
def test_verdicts_match_changelog_replay_as_of_fetch_time(spark, settings):
    rng = random.Random(1)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    actions = ["remove", "allow", "block"]

    def random_timestamp():
        return START + timedelta(days=10 * rng.randint(-15, 15))

    changes = [
        (
            rng.choice(hosts[:3]),
            rng.choice(paths[:3]),
            random_timestamp(),
            rng.choice(actions),
            rng.choice("uv"),
        )
        for _ in range(70)
    ]
    fetches = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            random_timestamp() - timedelta(seconds=n % 2),
        )
        for n in range(600)
    ]

    def replay_changes(host, path, fetched_at):
        latest_entries = {}
        for change in sorted(
            changes, key=lambda change: (change[2], actions.index(change[3]), change[4])
        ):
            if (
                change[2] <= fetched_at
                and f".{host}".endswith(f".{change[0]}")
                and f"{path}/".startswith(f"{change[1]}/")
            ):
                latest_entries[len(change[0]), len(change[1])] = (
                    change[3],
                    change[0] + change[1],
                    change[4],
                )
        active_entries = [
            entry for _, entry in sorted(latest_entries.items()) if entry[0] != "remove"
        ]
        return active_entries[-1] if active_entries else ("unlisted", None, None)

    captures = [
        (n, f"https://{host}{path}?n={n}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    with configured(spark, settings):
        classified_df = run_judge_captures(
            spark,
            captures,
            [
                (host + path, *rule_fields, effective_at)
                for host, path, effective_at, *rule_fields in changes
            ],
        )
        assert [
            (row.verdict, row.pattern, row.category)
            for row in collect_sorted_by_id(classified_df)
        ] == [replay_changes(*fetch) for fetch in fetches]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )


def test_handles_nulls_duplicates_and_validity_intervals(spark):
    later = START + timedelta(days=400)
    entries = [
        *[("a.test", "Block", None, START)] * 2,
        ("a.test", None, None, later),
        (None, "block", "u", START),
        ("b.test", "block", "u", None),
    ]
    blocked_capture = (1, "http://a.test/" + "deep/" * 20_000, START)
    captures = [
        (None, None, START),
        blocked_capture,
        blocked_capture,
        (2, "a.test", None),
        (3, "a.test", later),
        (4, "b.test", later),
    ]
    actual = collect_sorted_by_id(
        run_judge_captures(spark, captures, entries).withColumn(
            "held", F.expr("bigint(listed_to) - bigint(listed_from)")
        )
    )
    assert [(row.verdict, row.kept) for row in actual] == [
        ("unknown", True),
        *[("block", False)] * 2,
        ("unknown", True),
        *[("unlisted", True)] * 2,
    ]
    assert (
        actual[1].held == 400 * 86_400 and actual[1].host == actual[1]._salt == "clash"
    )


def test_handles_empty_tables(spark):
    assert (
        run_judge_captures(spark, [(1, "a.test", START)], []).first().verdict
        == "unlisted"
    )
    assert run_judge_captures(spark, [], [("a.test", "block", "u", START)]).count() == 0
