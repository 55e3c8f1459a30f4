"""Pre-tokenization for byte-level BPE: split text into words by comparing the classes of adjacent characters.

A word is an English contraction, a run of letters, digits or symbols with an optional leading space, or a run
of whitespace. A whitespace run excludes its last character when more text follows.
"""

import sys
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex

from counterpart.llm.arrays import (
    binary_array,
    change_mask,
    lengths_to_offsets,
    concat_ranges,
)

_SIGN, _LETTER, _DIGIT, _WHITE_SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and digits added after Unicode 16. The tokenizers library still classifies them as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# No word crosses the start of a whitespace run, so long texts can be split there safely.
_SAFE_SPLIT_PATTERN = r"(?<=\S)\s"


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.full(len(all_chars), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_WHITE_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    for bounds in (hex_range.split("-") for hex_range in _NEWER_UNICODE_RANGES.split()):
        class_table[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _SIGN
    return class_table


def iter_piece_chunks(
    texts: pa.Array, added_tokens: Collection[str], chunk_size: int
) -> Iterator[tuple[list[str], list[int]]]:
    """Yield text pieces and their row indices, about ``chunk_size`` characters at a time. Each added token is one piece."""
    longest_first = "|".join(
        map(regex.escape, sorted(added_tokens, key=len, reverse=True))
    )
    added_token_re = regex.compile(f"({longest_first or '(?!)'})")
    safe_split_re = regex.compile(_SAFE_SPLIT_PATTERN)
    pieces, row_indices, buffered_chars = [], [], 0
    for row_index, text in enumerate(texts):
        for part in added_token_re.split(text.as_py().decode(errors="replace")):
            start = 0
            while start < len(part):
                match = (
                    len(part) - start > chunk_size
                    and part not in added_tokens
                    and safe_split_re.search(part, start + chunk_size)
                )
                end = match.start() if match else len(part)
                pieces.append(part[start:end])
                row_indices.append(row_index)
                buffered_chars = buffered_chars + end - start
                start = end
                if buffered_chars >= chunk_size:
                    yield pieces, row_indices
                    pieces, row_indices, buffered_chars = [], [], 0
    if pieces:
        yield pieces, row_indices


def split_words(
    class_table: np.ndarray, pieces: Sequence[str], added_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split non-empty pieces into UTF-8 words. Return the words and the offsets that delimit each piece's words."""
    text = "".join(pieces)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(piece) for piece in pieces])
    is_word_start = _word_starts(class_table.take(code_points), code_points, offsets)
    added_token_indices = np.flatnonzero([piece in added_tokens for piece in pieces])
    is_word_start[
        concat_ranges(
            offsets[added_token_indices] + 1, np.diff(offsets)[added_token_indices] - 1
        )
    ] = False

    word_offsets = np.flatnonzero(is_word_start)
    utf8_bytes = np.frombuffer(text.encode() + b"\0", np.uint8)
    byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
    return binary_array(utf8_bytes, byte_offsets[word_offsets]), np.searchsorted(
        word_offsets, offsets
    )


def _word_starts(
    char_classes: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the characters that start a word, with a trailing sentinel marking the end."""
    is_piece_boundary = np.zeros(len(code_points) + 1, bool)
    is_piece_boundary[offsets] = True
    is_word_start = np.append(change_mask(char_classes), True) | is_piece_boundary
    precedes_word = (
        (char_classes[:-1] == _WHITE_SPACE)
        & (char_classes[1:] != _WHITE_SPACE)
        & ~is_piece_boundary[1:-1]
    )
    is_word_start[:-2] |= precedes_word
    is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_piece_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(contraction)] = True
    return is_word_start
