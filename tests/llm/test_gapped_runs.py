import random
from collections import defaultdict

import pytest

from homemarket.llm.gapped_runs import SHINGLE_SCHEMA, find_repeated_runs
from homemarket.session import create_small_dataframe
from tests.support import NO_BROADCAST_CONF, configured

SIZE, GAPS = 8, range(1, 3)


def enumerate_runs(shingles):
    """Yield (start, end, shingles) for every run, both ungapped and with each gap length at each position."""
    for start in range(len(shingles)):
        for gap_offset, gap in [
            (0, 0),
            *((gap_offset, gap) for gap_offset in range(1, SIZE) for gap in GAPS),
        ]:
            if (end := start + SIZE + gap) <= len(shingles):
                yield start, end, tuple(
                    shingles[start : start + gap_offset]
                    + shingles[start + gap_offset + gap : end]
                )


def make_mutated_shingles(rng):
    """Yield hashed two-word shingles for excerpts of three texts, with word substitutions, insertions and deletions."""
    hashes = defaultdict(lambda: rng.getrandbits(64) - (1 << 63))
    for _ in range(90):
        words = list(
            range(
                start := 100 * rng.randrange(3) + rng.randrange(40),
                start + rng.randint(5, 30),
            )
        )
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [
                -rng.randint(1, 3)
            ] * rng.randrange(2)
        yield [hashes[bigram] for bigram in zip(words, words[1:])]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_repeated_runs_match_brute_force(spark, settings):
    doc_shingles = list(make_mutated_shingles(random.Random(7)))
    first_doc_by_run = {}
    expected = set()
    for doc_id, shingles in enumerate(doc_shingles):
        for start, end, run in enumerate_runs(shingles):
            if first_doc_by_run.setdefault(run, doc_id) < doc_id:
                expected |= {(doc_id, position) for position in range(start, end)}
    shingle_rows = [
        (doc_id, 0, position, shingle, prev_shingle >> 32, next_shingle >> 32, True)
        for doc_id, shingles in enumerate(doc_shingles)
        for position, (prev_shingle, shingle, next_shingle) in enumerate(
            zip([0, *shingles], shingles, [*shingles[1:], 0])
        )
    ]
    with configured(spark, settings):
        actual = find_repeated_runs(
            create_small_dataframe(spark, shingle_rows, SHINGLE_SCHEMA), SIZE, GAPS
        ).collect()

    assert 0 < len(expected) < len(shingle_rows)
    assert {
        (row.doc_id, position)
        for row in actual
        for position in range(row.start, row.end)
    } == expected
    for doc_id, _, start, end, source_id in actual:
        assert (
            source_id < doc_id
            and sum(
                shingle in doc_shingles[source_id]
                for shingle in doc_shingles[doc_id][start:end]
            )
            >= SIZE
        )


def test_reports_only_unresolved_runs_with_first_resolved_run_as_source(spark):
    shingle_rows = [
        (doc_id, 0, position, position**3, 0, 0, doc_id == 4, doc_id != 4)
        for doc_id in (3, 2, 4, 5)
        for position in range(20)
    ]
    actual = find_repeated_runs(
        create_small_dataframe(spark, shingle_rows, SHINGLE_SCHEMA), SIZE, GAPS
    ).collect()
    assert list(map(tuple, actual)) == [(4, 0, 0, 20, 2)]


def test_returns_no_runs_for_resolved_shingles_or_empty_input(spark):
    resolved_rows = [
        (doc_id, 0, position, position**3, 0, 0, False)
        for doc_id in (1, 2)
        for position in range(20)
    ]
    for shingle_rows in (resolved_rows, []):
        assert find_repeated_runs(
            create_small_dataframe(spark, shingle_rows, SHINGLE_SCHEMA), SIZE, GAPS
        ).isEmpty()
