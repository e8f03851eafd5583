import hashlib
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from homemarket.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    decode_ids,
    encode_texts,
)
from homemarket.llm.queries import piece_round_trips
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    piece_model_path,
    read_sample_table,
)

many = settings(max_examples=400, deadline=None, derandomize=True, database=None)
any_text = (
    st.text()
    | st.text(" ▁\n\ta=-.*_")
    | st.text("etaoinshr ")
    | st.sampled_from(["<s>", "<0x0A>", "<unk>"])
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, piece_model_path())


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


@many
@given(st.lists(any_text))
def test_encoding_matches_sentencepiece(library, encoder, texts):
    expected = [library.encode(text, add_eos=True) for text in texts]
    assert (
        encoder.encode(pa.array(texts, pa.string()), add_end=True).to_pylist()
        == expected
    )


@many
@given(st.lists(st.integers(259, 31_999), max_size=12))
def test_encoder_backtracks_on_concatenated_pieces(library, encoder, model, ids):
    text = "".join(model.pieces[token_id].strip() for token_id in ids)
    assert encoder.encode(pa.array([text]), add_end=False).to_pylist() == [
        library.encode(text)
    ]


def test_encoding_repeated_characters_matches_sentencepiece(library, encoder):
    texts = [
        f"{prefix}{char * n}{suffix}"
        for n, char, prefix, suffix in product(range(70), " =a", ("", "x"), ("", "the"))
    ]
    assert encoder.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts
    )


@many
@given(
    st.lists(
        st.lists(
            st.integers(0, 300)
            | st.integers(0, 31_999)
            | st.sampled_from([0, 1, 2, 35, 259, 28705])
        )
    )
)
def test_decoding_matches_sentencepiece(library, decoder, id_lists):
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(library.decode, id_lists)
    )


@pytest.mark.parametrize("bad", [-1, 32_000, None])
def test_rejects_out_of_vocabulary_ids(decoder, bad):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        decoder.decode(pa.array([[5, bad]]))


def test_edge_case_documents_round_trip(spark, library, model):
    texts = [
        "no id",
        "twice",
        "twice",
        *EDGE_CASE_TEXTS,
        "antidisestablishment" * 5000,
        "many words " * 300_000,
    ]
    docs_df = documents(spark, texts, [None, 0, *range(len(texts) - 2)])
    encoded_df = encode_texts(docs_df, model)
    assert [row.ids for row in collect_sorted_by_id(encoded_df)] == [
        library.encode(text or "", add_eos=True) for text in texts
    ]
    assert [
        row.text for row in collect_sorted_by_id(decode_ids(encoded_df, model))
    ] == [text or "" for text in texts]
    assert encode_texts(docs_df.limit(0), model).count() == 0


def test_sample_document_digests_match_sentencepiece(spark, library, sample_warehouse):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_sample_table(sample_warehouse, "documents").sort_by("doc_id")
    id_lists = library.encode(docs["text"].to_pylist(), add_eos=True)
    expected = [
        (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        for ids in id_lists
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(piece_round_trips(spark, sample_warehouse))
    ] == expected
