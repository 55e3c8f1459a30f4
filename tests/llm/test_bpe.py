import random
import string
import sys

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from counterpart.llm.bpe import (
    Tokenizer,
    decode_lists,
    encode_texts,
    find_split_offsets,
)
from counterpart.llm.pretokenizer import split_words
from counterpart.llm.queries import VOCABULARY_FILE
from counterpart.llm.vocabulary import load_vocabulary, vocabulary_path
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import (
    assert_other_columns_pass_through,
    get_physical_plan,
    random_text,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　'stmdaé1½中!🙂\0",
    "re",
    "ve",
    "ll",
    "'S",
    "<|endoftext|>",
    "<|",
    "the",
    "aaa",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, vocabulary_path(VOCABULARY_FILE))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=6,
    ),
    st.integers(1, 99),
)
def test_encoding_matches_tokenizers_library_for_any_chunk_size(
    vocabulary, library, texts, chunk_size
):
    encoded = encode_texts(vocabulary, pa.array(texts, pa.binary()), chunk_size)
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_lists(vocabulary, encoded).to_pylist() == texts


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_000, 50_300), max_size=12),
        max_size=4,
    )
)
def test_decoding_matches_tokenizers_library_for_arbitrary_ids(
    vocabulary, library, id_lists
):
    decoded = decode_lists(vocabulary, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_pretokenization_matches_tokenizers_library_at_character_class_boundaries(
    vocabulary, library
):
    classes = vocabulary.character_classes
    boundaries = {
        code_point + offset
        for code_point in (classes[1:] != classes[:-1]).nonzero()[0].tolist()
        for offset in (0, 1)
    }
    code_points = (boundaries | set(range(0, sys.maxunicode, 257))) - set(
        range(0xD800, 0xE000)
    )
    texts = [
        "a{0}a 1{0}1{0}1 !{0}!{0}!{0}!".format(chr(code_point))
        for code_point in sorted(code_points)
    ]
    _, offsets = split_words(classes, texts, ())
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(library.pre_tokenizer.pre_tokenize_str(text)) for text in texts
    ]


def test_splits_very_long_word_into_short_chunks_for_merging(vocabulary, library):
    word = "".join(random.Random(4).choices(string.ascii_lowercase, k=1_000_000))
    split_offsets = find_split_offsets(
        vocabulary, np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)])
    )
    assert np.diff(split_offsets).max() < 1000
    assert encode_texts(vocabulary, pa.array([word], pa.binary())).to_pylist() == [
        library.encode(word).ids
    ]


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, library):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a" * 300_001,
        random_text(rng, 60_000),
        random_text(rng, 900).replace(" ", ""),
    ]
    decoded_df = tokenizer.decode(
        tokenizer.encode(
            create_small_df(spark, [(text,) for text in texts], "text string")
        )
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert_same_rows(
        decoded_df,
        [(text, library.encode(text or "").ids, text or "") for text in texts],
    )


def test_handles_invalid_utf8_and_null_or_unknown_ids(spark, tokenizer):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    decoded_df = tokenizer.decode(
        tokenizer.encode(create_small_df(spark, [(b"a\xffb",)], "text binary"))
    )
    assert decoded_df.first().decoded == "a�b"
    token_ids_df = create_small_df(
        spark, [(None,), ([],), ([64, None, -1, 65],)], "token_ids array<bigint>"
    )
    assert_same_rows(
        tokenizer.decode(token_ids_df).select("decoded"), [("",), ("",), ("ab",)]
    )


def test_preserves_other_columns_and_handles_empty_input(spark, tokenizer):
    docs = create_small_df(spark, [("Some text",)], "text string")
    assert_other_columns_pass_through(
        lambda df: tokenizer.decode(tokenizer.encode(df)), docs
    )
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).collect() == []


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="supported"):
        load_vocabulary(vocabulary_path("word_bpe_49k.json"))
