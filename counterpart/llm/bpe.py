"""Byte-level BPE encoding and decoding, with merges vectorized across words in numpy.

Texts are split into words, and the distinct words of a chunk are concatenated into one symbol array. In each
merge round, every unfinished word merges its lowest-ranked pair. Ranks come from a binary search over the
vocabulary's sorted pair keys, and only pairs adjacent to a merge are looked up again. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpart.functions.names import column
from counterpart.llm.arrays import (
    binary_array,
    flatten_binary,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from counterpart.llm.columns import utf8_or_empty
from counterpart.llm.pretokenizer import iter_piece_chunks, split_words
from counterpart.llm.vocabulary import Vocabulary, load_vocabulary, pair_key

_CHARS_PER_CHUNK = 3 << 20
_IDS_PER_CHUNK = 1 << 19
_NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """BPE tokenizer that loads its vocabulary once and broadcasts it. The broadcast size is independent of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(tuple(load_vocabulary(path)))

    def encode(
        self, docs: DataFrame, text: str = "text", ids: str = "token_ids"
    ) -> DataFrame:
        """Add a column with the token ids of each full text. Null or empty text yields an empty array.

        No special tokens are inserted, but a special token's literal text is encoded as that token. Invalid UTF-8
        bytes are read as U+FFFD. Rows are encoded independently, so duplicate rows get identical ids.
        """
        broadcast_vocabulary = self._shared

        @F.arrow_udf("array<int>")
        def encode_bpe(texts: pa.Array) -> pa.Array:
            return encode_texts(Vocabulary(*broadcast_vocabulary.value), texts)

        return docs.withColumn(ids, encode_bpe(utf8_or_empty(text)))

    def decode(
        self, docs: DataFrame, ids: str = "token_ids", text: str = "decoded"
    ) -> DataFrame:
        """Add a column with the text decoded from the token ids, including special tokens.

        A null or empty array yields an empty string. Null and unknown ids are skipped, and incomplete UTF-8
        sequences decode to U+FFFD.
        """
        return docs.withColumn(text, self.decoded(column(ids)))

    def decoded(self, ids: Column) -> Column:
        """Return the column expression equivalent of :meth:`decode`."""
        broadcast_vocabulary = self._shared

        @F.arrow_udf("string")
        def decode_bpe(id_lists: pa.Array) -> pa.Array:
            return decode_lists(Vocabulary(*broadcast_vocabulary.value), id_lists)

        return decode_bpe(ids)


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array, chunk_size: int = _CHARS_PER_CHUNK
) -> pa.Array:
    """Encode UTF-8 byte strings as lists of token ids, processing about ``chunk_size`` characters at a time."""
    encoded = []
    token_counts = np.zeros(len(texts), np.int64)
    for pieces, row_indices in iter_piece_chunks(
        texts, vocabulary.added_ids, chunk_size
    ):
        words, piece_offsets = split_words(
            vocabulary.character_classes, pieces, vocabulary.added_ids
        )
        ids, offsets = _encode_words(vocabulary, words)
        encoded.append(ids)
        np.add.at(token_counts, row_indices, np.diff(offsets[piece_offsets]))
    return list_array(
        np.concatenate(encoded or [np.empty(0, np.int32)]),
        lengths_to_offsets(token_counts),
    )


def decode_lists(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode an array of token id lists into strings."""
    decoded = [pa.array([], pa.string())]
    for chunk in chunk_slices(np.diff(flatten_lists(id_lists)[1]), _IDS_PER_CHUNK):
        values, offsets = flatten_lists(id_lists[chunk])
        ids = values.fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(vocabulary.token_bytes))
        data, token_offsets = flatten_binary(vocabulary.token_bytes.take(ids[is_valid]))
        text_bytes = binary_array(
            data, token_offsets[lengths_to_offsets(is_valid)[offsets]]
        )
        try:
            decoded.append(text_bytes.cast(pa.string()))
        except pa.ArrowInvalid:
            decoded.append(
                pa.array(
                    [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
                    pa.string(),
                )
            )
    return pa.concat_arrays(decoded)


def find_split_offsets(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the word boundary offsets, plus the offsets within words that no token can span.

    A word needs one merge round per distinct rank, which can mean thousands of rounds for a long run of random
    letters. Splitting it at these offsets yields the same tokens and lets the parts merge in parallel.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def merge_symbols(
    vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to concatenated, non-empty words. Return the flat token ids and token count per word."""
    word_offsets = lengths_to_offsets(lengths)
    # Store each final token at the position of its first byte to preserve word order.
    tokens = np.full(len(symbols), -1, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    ranks = _pair_ranks(vocabulary, symbols, positions)
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        target_ranks = np.repeat(min_ranks, lengths)
        is_active = target_ranks != _NO_MERGE
        finished_indices = np.flatnonzero(~is_active)
        tokens[positions[finished_indices]] = symbols[finished_indices]

        merge_indices = _drop_overlaps(
            np.flatnonzero((ranks == target_ranks) & is_active)
        )
        symbols[merge_indices] = vocabulary.merged_ids[ranks[merge_indices]]
        ranks[merge_indices] = ranks[merge_indices - 1] = -1
        is_active[merge_indices + 1] = False
        lengths = np.diff(lengths_to_offsets(is_active)[offsets])[
            min_ranks != _NO_MERGE
        ]
        active_indices = np.flatnonzero(is_active)
        symbols = symbols[active_indices]
        positions = positions[active_indices]
        ranks = ranks[active_indices]
        stale_indices = np.flatnonzero(ranks < 0)
        ranks[stale_indices] = _pair_ranks(vocabulary, symbols, stale_indices)
    return tokens[tokens >= 0], np.diff(lengths_to_offsets(tokens >= 0)[word_offsets])


def _pair_ranks(
    vocabulary: Vocabulary, symbols: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the merge rank of the symbol pair starting at each position, looking up each distinct pair once."""
    if not len(vocabulary.pair_keys):
        return np.full(len(positions), _NO_MERGE)
    pairs = pa.array(
        pair_key(symbols[positions], symbols.take(positions + 1, mode="clip"))
    ).dictionary_encode()
    keys = pairs.dictionary.to_numpy()
    key_indices = np.searchsorted(vocabulary.pair_keys[:-1], keys)
    ranks = np.where(
        vocabulary.pair_keys[key_indices] == keys,
        vocabulary.pair_ranks[key_indices],
        _NO_MERGE,
    )
    return ranks.take(pairs.indices.to_numpy())


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges caused by repeated symbols, keeping the first, third, etc. of each consecutive run."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _encode_words(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and their word boundary offsets. Each distinct word is encoded once."""
    distinct = words.dictionary_encode()
    data, offsets = flatten_binary(distinct.dictionary)
    split_offsets = find_split_offsets(vocabulary, data, offsets)
    ids, part_lengths = merge_symbols(
        vocabulary, vocabulary.byte_ids[data], np.diff(split_offsets)
    )
    id_offsets = lengths_to_offsets(part_lengths)[
        np.searchsorted(split_offsets, offsets)
    ]
    starts = id_offsets[:-1]
    lengths = np.diff(id_offsets)
    added_indices = pc.index_in(
        pa.array(list(vocabulary.added_ids), pa.binary()), distinct.dictionary
    )
    for word_index, token_id in zip(
        added_indices.to_pylist(), vocabulary.added_ids.values()
    ):
        if word_index is not None:
            ids[starts[word_index]], lengths[word_index] = token_id, 1
    word_indices = distinct.indices.to_numpy()
    return ids[
        concat_ranges(starts[word_indices], lengths[word_indices])
    ], lengths_to_offsets(lengths[word_indices])
