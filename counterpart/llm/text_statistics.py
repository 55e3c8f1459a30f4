"""Document-level text statistics, computed as a single Spark expression with no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from counterpart.functions.barriers import let
from counterpart.functions.names import named_struct
from counterpart.llm.columns import index_range

WINDOW_WORDS = 3

_SPACES = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_PLAIN_TEXT_PATTERN = rf"[a-z{_SPACES}\p{{Ll}}\p{{Lm}}\p{{Lo}}\p{{M}}]+"
_POSITION_MASK = (1 << 31) - 1


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are separated by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_signs`` (other non-letter characters in words)
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once
    """

    def compute_counts(words: Column, lines: Column, special_chars: Column) -> Column:
        n_symbols, n_capitals = (
            F.regexp_count(special_chars, F.lit(pattern))
            for pattern in (_SYMBOL_PATTERN, r"\p{L}")
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": n_symbols,
            "n_capitals": n_capitals,
            "n_signs": F.length(
                F.regexp_replace(special_chars, rf"[\p{{L}}{_SYMBOL_PATTERN}]+", "")
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return named_struct(
            {name: value.cast("long") for name, value in counts.items()}
        )

    parts = {
        "words": F.regexp_extract_all(text, F.lit(f"[^{_SPACES}]+"), 0),
        "lines": F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACES}]")
        ),
        "remarkable": F.regexp_replace(text, _PLAIN_TEXT_PATTERN, ""),
    }
    return let(
        named_struct(parts),
        lambda parsed: compute_counts(*(parsed[name] for name in parts)),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sort by hash to find candidates, then by text to verify them."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_hash_and_position(start: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashed = F.transform(
        index_range(F.size(words) - (WINDOW_WORDS - 1)), pack_hash_and_position
    )
    candidates = F.array_distinct(
        _filter_duplicate_keys(hashed, lambda packed: F.shiftright(packed, 31))
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    word_indices = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + (WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key, each once or twice. Items must sort primarily by that key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        match_indices = F.filter(
            index_range(F.size(sorted_items) - 1),
            lambda i: key(sorted_items[i]) == key(sorted_items[i + 1]),
        )
        return F.flatten(
            F.transform(
                match_indices, lambda i: F.array(sorted_items[i], sorted_items[i + 1])
            )
        )

    return let(F.sort_array(items), find_adjacent_duplicates)
