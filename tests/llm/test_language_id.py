import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homemarket.llm.language_id import (
    ContextTree,
    LanguageIdentifier,
    identify_languages,
    filter_by_language_score,
)
from homemarket.llm.queries import predicted_languages
from homemarket.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
    read_sample_table,
)

TRAINING_TEXTS = ["abracadabra", "a cadaver, a bar", "ébène", "a"]


def extract_context_byte_pairs(text, order):
    data = b"\xff" * order + text.encode()
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def expected_bits(text, order):
    """Compute the reference code length using PPM method C with exclusion, one byte and one context at a time."""
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for example in TRAINING_TEXTS
        for pair in extract_context_byte_pairs(example, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0
    for context, byte in extract_context_byte_pairs(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 2, 4, 7])
def test_code_lengths_match_reference(order):
    texts = ["", "abra", "cadabra barbara", "zébra 🙂", "a" * 50]
    identifier = LanguageIdentifier(
        ("xx",),
        (ContextTree.learn(pa.array(TRAINING_TEXTS), order),),
        np.zeros(1),
        order,
    )
    assert identifier.code_lengths(pa.array(texts))[:, 0] == pytest.approx(
        [expected_bits(t, order) for t in texts]
    )


@pytest.mark.parametrize("context", [b"br", b"ra", b"za", b"zz", b"\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    windows = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context) << 8)
    assert np.exp2(
        -ContextTree.learn(pa.array(TRAINING_TEXTS), 2).code_lengths(windows)
    ).sum() == pytest.approx(1)


def make_labelled_df(spark, *rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


def test_handles_edge_case_texts_and_rows(spark):
    lo_text, hi_text = (
        " ".join(random_words(1, 200, alphabet)) for alphabet in ("abcdef", "uvwxyz")
    )
    training_df = make_labelled_df(
        spark,
        ("lo", lo_text),
        ("hi", hi_text),
        (None, lo_text),
        ("no", None),
        ("no", ""),
    )
    identifier = LanguageIdentifier.learn(training_df)
    mostly_hi_text = " ".join(
        random_words(2, 2000, "abcdef") + random_words(3, 400_000, "uvwxyz")
    )
    texts = ["FACED BEAD", "faced bead", "faced bead", mostly_hi_text, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, [None, 1, 1, *range(2, len(texts) - 1)])
    predictions = collect_sorted_by_id(identify_languages(docs, identifier))
    assert [row.lang_pred for row in predictions[:9]] == [
        "lo",
        "lo",
        "lo",
        "hi",
        "und",
        "und",
        "und",
        "und",
        "hi",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_language_score(docs, identifier)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(texts) - 4
    assert identify_languages(docs.limit(0), identifier).count() == 0


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    docs = documents(spark, ["same"])
    tied = LanguageIdentifier.learn(
        make_labelled_df(spark, ("b", "same"), ("a", "same"))
    )
    assert tuple(identify_languages(docs, tied).first()) == (0, "a", 0.5)
    untrained = LanguageIdentifier.learn(make_labelled_df(spark))
    assert tuple(identify_languages(docs, untrained).first()) == (0, "und", 0)
    assert [
        row.text
        for row in filter_by_language_score(
            documents(spark, ["é", "1", None]), untrained
        ).collect()
    ] == ["é"]


@pytest.mark.parametrize("languages", [["en"], ["de", "en"]])
def test_filter_drops_gibberish_and_unseen_scripts_but_keeps_trained_languages(
    spark, sample_warehouse, languages
):
    sample = read_sample_table(sample_warehouse, "documents").to_pylist()
    examples = [
        (doc["lang"], doc["text"])
        for doc in sample
        if doc["lang"] in languages and len(doc["text"]) > 200
    ]
    identifier = LanguageIdentifier.learn(make_labelled_df(spark, *examples[50:]))
    # The token and the gibberish are synthetic test data.
    valid_texts = [
        *(text for _, text in examples[:50]),
        f"token = {'0123456789abcdef' * 4} {examples[0][1][:60]}",
    ]
    out_of_distribution_texts = [
        random_words(1, 40, "абвгдежзиклмн"),
        "日本語のテキストは2つ",
        random_words(2, 40),
        "q7Zk2MadeUp9xW4bT1nV8cR5" * 5,
    ]
    filtered_df = filter_by_language_score(
        documents(spark, [*valid_texts, *out_of_distribution_texts]), identifier
    )
    assert [row.text for row in collect_sorted_by_id(filtered_df)] == valid_texts


def test_duplicate_texts_do_not_dominate_training_sample(spark):
    training_df = make_labelled_df(
        spark,
        *[("xx", "z" * 11)] * 3000,
        *(("xx", word.ljust(11)) for word in random_words(1, 500, "abc")),
    )
    (tree,) = LanguageIdentifier.learn(training_df, texts_per_language=40).trees
    counts = dict(zip(tree.levels[0].branches.tolist(), tree.levels[0].counts))
    assert sum(counts.values()) == 40 * 11 and counts.get(ord("z"), 0) <= 11


def test_accepts_invalid_utf8(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = documents(spark, ["x"]).withColumn(
        "text", F.expr("CAST(X'61FF62' AS string)")
    )
    assert (
        identify_languages(
            docs, LanguageIdentifier.learn(docs.withColumn("lang", F.lit("xx")))
        ).first()[1]
        == "xx"
    )


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        LanguageIdentifier.learn(
            make_labelled_df(spark, ("a", "x"), ("b", "y")), max_languages=1
        )


def test_held_out_accuracy(spark, sample_warehouse):
    true_labels = dict(
        zip(
            *read_sample_table(sample_warehouse, "documents")
            .select(["doc_id", "lang"])
            .to_pydict()
            .values()
        )
    )
    held_out = predicted_languages(spark, sample_warehouse).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        > 0.98 * len(held_out)
        > 0
    )
