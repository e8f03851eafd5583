import random
from itertools import combinations

import pytest

from homemarket.llm.minhash import (
    DOCUMENTS_PER_PART,
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    find_connected_components,
    random_words,
    words_of,
)
from tests.support import NO_BROADCAST_CONF, configured


def brute_force_clusters(ids, texts, shingle_size, threshold_percent):
    def get_shingles(words):
        return (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )

    shingle_sets = {
        doc_id: get_shingles(words_of(text)) for doc_id, text in zip(ids, texts)
    }

    def is_similar(a, b):
        passes_size_filter = (
            100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b)) > 0
        )
        return passes_size_filter and 100 * len(a & b) >= threshold_percent * len(a | b)

    component_ids = find_connected_components(
        ids,
        (
            pair
            for pair in combinations(ids, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(ids)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build near-threshold pairs, a similarity chain, many edited copies, and many texts sharing only boilerplate."""
    rng = random.Random(3)
    base = random_words(1, 400)
    template = random_words(2, 120)
    boilerplate = random_words(3, 90)
    word_lists = [
        *(base[:length] for length in (102, 87, 73)),
        *(base[start : start + 150] for start in range(100, 240, 10)),
        *(
            replace_words(template, rng.sample(range(120), rng.randint(1, 4)), seed)
            for seed in range(90)
        ),
        *(
            boilerplate + random_words(seed, rng.randint(8, 30))
            for seed in range(10, 60)
        ),
        *[template[:2]] * 3,
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("method", "settings"),
    [
        (MinHash(3, 85), {}),
        (MinHash(3, 85), {DOCUMENTS_PER_PART.key: 8}),
        (MinHash(), {DOCUMENTS_PER_PART.key: 8} | NO_BROADCAST_CONF),
    ],
    ids=["plain", "crowded buckets", "nothing fits a broadcast"],
)
def test_components_match_brute_force(spark, texts, method, settings):
    ids = range(-20, len(texts) - 20)
    with configured(spark, settings):
        actual = collect_sorted_by_id(
            near_duplicate_groups(documents(spark, texts, ids), method)
        )
    assert list(map(tuple, actual)) == brute_force_clusters(
        ids, texts, method.shingle_words, method.percent
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_doc = random_words(1, 300_000)
    docs_df = documents(
        spark,
        [long_doc, replace_words(long_doc, [5]), "a", "a", "a", "a", None, None],
        [7, 8, 1, 1, 2, None, 3, 4],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        None,
        1,
        3,
        4,
        7,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
