import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohort_release.llm.grammar import Grammar
from cohort_release.llm.queries import token_shard_round_trip
from cohort_release.llm.token_ids import TextTokenizer
from cohort_release.llm.token_shards import write_token_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    packed_ids,
    generate_text,
    token_ids,
)
from tests.support.tables import assert_same_rows, collect_tuples

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x0b\x1f\x85\u00a0\u1680\u2003\u205f\u3000'sat1.,éà語",
        "<|endoftext|>",
        "  ",
    ]
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TextTokenizer(spark)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts), 7)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        [*token_ids(text), 7] for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    word_bpe_tokenizer = TextTokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = word_bpe_tokenizer.encode(pa.array(EDGE_CASE_TEXTS), 7)
    assert ids.tolist() == [
        token_id
        for text in EDGE_CASE_TEXTS
        for token_id in [*token_ids(text, "word_bpe_49k.json"), 7]
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 70_000])),
    st.integers(1, 60),
    st.integers(0, 3000),
    st.integers(0, 700),
)
def test_grammar_compression_round_trips_any_slice(pattern, repeats, start, length):
    random_ids = np.random.default_rng(start).integers(0, 9, length * 3).tolist()
    ids = np.array(pattern * repeats + random_ids + pattern, "<u4")
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert grammar.expand().tolist() == ids.tolist()
    assert (
        grammar.expand(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_grammar_nests_rules_and_widens_dtype_for_large_alphabets():
    nested_grammar = Grammar.compress(np.zeros(2**16, "<u4"))
    assert len(nested_grammar.sequence) <= 8 and nested_grammar.lengths.tolist()[
        :5
    ] == [1, 2, 4, 8, 16]
    ids = np.concatenate([np.arange(70_000), np.tile(np.arange(50), 100)]).astype("<u4")
    wide_grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert (
        wide_grammar.sequence.itemsize == 4
        and len(wide_grammar.sequence) < 70_100
        and (wide_grammar.expand() == ids).all()
    )


def test_edge_case_documents_round_trip_in_key_order(
    spark, tokenizer, tmp_path, any_split
):
    rows = [
        (None, "first"),
        (-3, generate_text(1, 4000)),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "twice"),
        (99, "twice"),
    ]
    shards = write_token_shards(
        make_corpus(spark, rows[::-1]),
        str(tmp_path / "a b"),
        tokenizer,
        2,
        shard_tokens=50,
    )
    ids = [[*token_ids(text), 2] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    assert_same_rows(
        shards.documents(),
        zip((doc_id for doc_id, _ in rows), offsets, map(packed_ids, ids)),
    )

    stream = [token_id for doc_tokens in ids for token_id in doc_tokens]
    start, stop = len(ids[1]) - 20, len(stream) - 3
    parts = sorted(collect_tuples(shards.window(start, stop)))
    assert len(parts) > 1 and b"".join(part for _, part in parts) == packed_ids(
        stream[start:stop]
    )


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    shards = write_token_shards(
        make_corpus(spark, [(1, "text")]), str(tmp_path), TextTokenizer(spark), 2
    )
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_corpus(spark, []), str(tmp_path), TextTokenizer(spark), 2
        )
    # Deliberately corrupt the shard file.
    (shard_path,) = (tmp_path / "shards").iterdir()
    shard_path.write_bytes(shard_path.read_bytes()[:-2] + b"\1\0")
    with pytest.raises(Exception, match="is damaged"):
        shards.documents().collect()


def test_empty_input_produces_empty_stream(spark, tmp_path):
    assert (
        collect_tuples(
            write_token_shards(
                make_corpus(spark, []), str(tmp_path), TextTokenizer(spark), 2
            ).documents()
        )
        == []
    )


def test_medium_dataset_round_trips_through_compressed_shards(spark, medium, tmp_path):
    tokens_by_doc = dict(
        sorted(
            (row.doc_id, [*token_ids(row.text), 2]) for row in medium.rows("documents")
        )
    )
    offsets = list(accumulate(map(len, tokens_by_doc.values()), initial=0))
    expected = [
        (doc_id, start, len(doc_tokens), zlib.crc32(packed_ids(doc_tokens)))
        for (doc_id, doc_tokens), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert_same_rows(
        token_shard_round_trip(spark, medium.folder, str(tmp_path)), expected
    )
    assert (
        sum(shard_path.stat().st_size for shard_path in (tmp_path / "shards").iterdir())
        < 0.7 * 2 * offsets[-1]
    )
