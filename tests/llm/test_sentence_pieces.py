import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cohort_release.llm.lattice import Vocabulary, find_pieces
from cohort_release.llm.queries import sentence_piece_round_trip
from cohort_release.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.support.tables import assert_same_rows, collect_records, collect_tuples

# Appending these protobuf fields to a model file overrides its model type and extra whitespace removal settings.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@settings(deadline=None)
@given(
    st.text("ab😀", min_size=1, max_size=90),
    st.sets(st.text("ab😀c", min_size=1, max_size=40), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, pieces):
    pieces = dict(enumerate(sorted(pieces | {text[:35], text[-3:]})))
    actual = find_pieces(
        np.array([ord(character) for character in text]),
        Vocabulary(pieces, len(pieces)),
    )
    offsets = range(len(text))
    expected = [
        (offset, len(piece), piece_id)
        for piece_id, piece in pieces.items()
        for offset in offsets
        if text.startswith(piece, offset)
    ]
    assert sorted(zip(*actual)) == sorted(expected)


@pytest.mark.parametrize(
    "override",
    [b"", UNIGRAM_MODEL_SPEC, REMOVE_EXTRA_WHITESPACE_SPEC],
    ids=["bpe", "unigram", "trimming"],
)
def test_encode_and_decode_match_sentencepiece_library(
    spark, model, tmp_path, override
):
    model_proto = model.content + override
    if override == UNIGRAM_MODEL_SPEC:
        # Runs of spaces have a score of -1e9, which would dominate all other terms if used as a log-probability.
        model_proto = model_proto.replace(
            struct.pack("<f", -1e9), struct.pack("<f", -3e4)
        )
    (tmp_path / "model").write_bytes(model_proto)
    piece_model = PieceModel(tmp_path / "model")
    reference = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aeinst  .-=\né語😀", k=rng.randint(1, 60)))
        for _ in range(500)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts]),
        (None, "no key"),
        (5, "twice"),
        (5, "twice"),
    ]
    encoded_df = encode_texts(make_corpus(spark, rows), piece_model)
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    decoded_df = decode_ids(encoded_df, piece_model, ["doc_id", "ids"])
    assert_same_rows(
        decoded_df, [(doc_id, ids, reference.decode(ids)) for doc_id, ids in expected]
    )


def test_encodes_text_larger_than_batch_without_truncation(spark, model, many_tasks):
    texts = [generate_text(1, 20_000), "short", generate_text(2, 900)]
    reference = SentencePieceProcessor(model_proto=model.content)
    assert_same_rows(
        encode_texts(make_corpus(spark, enumerate(texts)), model),
        enumerate(reference.encode(texts)),
    )


def test_decodes_random_null_and_out_of_range_ids(spark, model):
    rng = random.Random(2)
    reference = SentencePieceProcessor(model_proto=model.content)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(n % 9)]
        for n in range(400)
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -5, 32_000])]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert_same_rows(
        decoded_df,
        [*enumerate(map(reference.decode, id_lists)), (-1, ""), (-2, " ⁇ " * 3)],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_tuples(decode_ids(encode_texts(make_corpus(spark, []), model), model))
        == []
    )


def test_medium_dataset_matches_reference_and_round_trips(spark, medium, model):
    reference = SentencePieceProcessor(model_proto=model.content)
    rows = collect_records(sentence_piece_round_trip(spark, medium.folder))
    assert {row.doc_id: row.ids for row in rows} == {
        doc.doc_id: reference.encode(doc.text) for doc in medium.rows("documents")
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
