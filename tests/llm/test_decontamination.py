import math
from collections import Counter

import numpy as np
import pytest

from homemarket.llm.bm25 import Bm25Index
from homemarket.llm.decontamination import (
    INDEX_BYTES,
    drop_contaminated,
    find_contamination,
    split_items,
)
from homemarket.llm.queries import benchmark_contamination
from homemarket.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    random_words,
    read_sample_table,
)
from tests.support import configured, get_executed_plan, rows


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 20, 150)
    _, terms = np.unique(rng.zipf(1.3, lengths.sum()) % 200, return_inverse=True)
    entries = [
        Counter(entry_terms.tolist())
        for entry_terms in np.split(terms, np.cumsum(lengths)[:-1])
    ]
    queries = [set(rng.choice(terms, rng.integers(1, 60)).tolist()) for _ in range(80)]
    doc_freqs = Counter(term for entry in entries for term in entry)

    def compute_bm25_weight(entry, term):
        idf = math.log(
            1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * entry[term]
            * 2.2
            / (entry[term] + 1.2 * (0.25 + 0.75 * entry.total() / lengths.mean()))
        )

    weights = [
        {term: compute_bm25_weight(entry, term) for term in entry} for entry in entries
    ]
    scores = {
        (q, e): sum(entry_weights[term] for term in query & entry_weights.keys())
        / sum(entry_weights.values())
        for q, query in enumerate(queries)
        for e, entry_weights in enumerate(weights)
    }
    index = Bm25Index.build(
        terms, np.repeat(np.arange(150), lengths), block_size=block_size
    )
    cursors = np.array(
        [(q, term) for q, query in enumerate(queries) for term in query]
    ).T
    actual = {(q, e): score for q, e, score in zip(*index.search(*cursors, threshold))}
    assert actual and actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= threshold}
    )


def benchmark(spark, *items):
    records = [
        (item_id, *(None if words is None else " ".join(words) for words in fields))
        for item_id, *fields in items
    ]
    return create_small_dataframe(
        spark, records, "item_id bigint, question string, answer string"
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000], ids=["one index", "several"])
def test_detects_contamination_at_any_offset_without_false_positives(
    spark, index_bytes
):
    question = random_words(1, 30)
    answer = random_words(2, 20)
    long_question = random_words(3, 500)
    short_question = random_words(4, 9)
    items = benchmark(
        spark,
        *[
            (1, question, answer),
            (9, question, answer),
            (2, long_question, ["b"]),
            (3, short_question, None),
        ],
        *[(4, ["two"], ["words"]), (5, None, None)],
    )
    contaminated_cases = [
        *(
            (
                random_words(10 + n, n) + question + answer + random_words(5, 70),
                (1, 1.0, 1.0),
            )
            for n in range(0, 130, 7)
        ),
        (random_words(6, 300_000) + question + answer, (1, 1.0, 1.0)),
        (", ".join(question + answer).upper(), (1, 1.0, 1.0)),
        (replace_words(question, [9, 19, 25]) + answer, (1, 0.9, 1.0)),
        (question + random_words(7, 50), (1, 1.0, 0.0)),
        (random_words(7, 50) + answer, (1, 0.0, 1.0)),
        (long_question[:300], (2, 0.6, 0.0)),
        (long_question[:100], (2, 0.2, 0.0)),
        (short_question, (3, 1.0, None)),
        ("Two words", (4, 1.0, 1.0)),
    ]
    clean_texts = [
        sorted(question + answer),
        question[:10] + random_words(8, 90),
        long_question[:49],
        short_question[:7],
        "Just two words",
    ]
    clean_texts += [text for text in EDGE_CASE_TEXTS if text != "Two words"]
    docs = documents(spark, [*(text for text, _ in contaminated_cases), *clean_texts])
    with configured(spark, {INDEX_BYTES.key: index_bytes}):
        actual = collect_sorted_by_id(find_contamination(docs, items))
        clean_df = drop_contaminated(docs, items)
    matches = [
        [(m.item_id, m.question_overlap, m.answer_overlap) for m in row.matches]
        for row in actual
    ]
    assert matches == [[match] for _, match in contaminated_cases] + [[]] * len(
        clean_texts
    )
    assert clean_df.columns == docs.columns and [
        row.doc_id for row in collect_sorted_by_id(clean_df)
    ] == list(range(len(contaminated_cases), len(actual)))


def test_detects_long_verbatim_overlap_when_terms_are_too_common_for_retrieval(spark):
    common_words = random_words(1, 50)
    long_question = random_words(2, 230) + common_words + random_words(3, 220)
    other_items = [
        (
            n,
            random_words(n, 100)
            + common_words[:30]
            + random_words(100 + n, 100)
            + common_words[25:],
            None,
        )
        for n in range(10, 60)
    ]
    docs = documents(
        spark,
        [
            random_words(4, 33) + common_words + random_words(5, 20),
            common_words[:49],
            common_words[49:],
        ],
    )
    actual = collect_sorted_by_id(
        find_contamination(
            docs, benchmark(spark, (1, long_question, None), *other_items)
        )
    )
    assert [list(map(tuple, row.matches)) for row in actual] == [
        [(1, None, 0.1, None)],
        [],
        [],
    ]


def test_handles_empty_tables_and_duplicate_rows(spark):
    item = random_words(1, 20)
    docs = documents(spark, [item] * 3, [None, 1, 1])
    items = benchmark(spark, (None, item, None))
    assert rows(find_contamination(docs, items), "doc_id", "contaminated") == [
        (None, True),
        (1, True),
        (1, True),
    ]
    assert drop_contaminated(docs, benchmark(spark)).count() == 3
    assert find_contamination(docs.limit(0), items).count() == 0


def test_splits_items_after_question_or_before_last_sentence(spark):
    texts = ["Why so? It is. Yes.", "One. Two!\nThree.", "Just one.", None]
    items = split_items(
        create_small_dataframe(
            spark, list(enumerate(texts)), "item_id bigint, text string"
        )
    )
    assert rows(items) == [
        (0, "Why so? ", "It is. Yes."),
        (1, "One. Two!\n", "Three."),
        (2, "Just one.", ""),
        (3, None, None),
    ]


def test_detects_contaminated_sample_documents_without_shuffle(spark, sample_warehouse):
    items = [
        " ".join(text.split())
        for text in read_sample_table(sample_warehouse, "benchmark")["text"].to_pylist()
    ]
    docs = read_sample_table(sample_warehouse, "documents").to_pylist()
    exact_match_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in " ".join(doc["text"].split()) for item in items)
    }
    contamination_df = benchmark_contamination(spark, sample_warehouse)
    flagged_ids = {
        row.doc_id for row in contamination_df.filter("contaminated").collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    assert "Exchange" not in get_executed_plan(contamination_df)
