"""Load a byte-level BPE vocabulary from the tokenizers library's JSON format into flat arrays."""

import json
import os
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from counterpart.llm.pretokenizer import character_classes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Settings that affect token ids, mapped to the only value the encoder supports. A missing setting counts as disabled.
_SUPPORTED_SETTINGS = {
    ("model", "type"): "BPE",
    ("model", "dropout"): None,
    ("model", "continuing_subword_prefix"): None,
    ("model", "end_of_word_suffix"): None,
    ("model", "ignore_merges"): None,
    ("normalizer", "type"): None,
    ("pre_tokenizer", "type"): "ByteLevel",
    ("pre_tokenizer", "add_prefix_space"): None,
    ("pre_tokenizer", "use_regex"): True,
}


class Vocabulary(NamedTuple):
    """BPE lookup tables. ``pair_keys`` is sorted and aligned with ``pair_ranks``; ``merged_ids`` is indexed by rank.

    ``joinable[a, b]`` is true if any merge joins a token ending in byte a to one starting with byte b.
    """

    character_classes: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    added_ids: dict[str, int]
    token_bytes: pa.Array


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two adjacent token ids into a single 64-bit key."""
    return left.astype(np.int64) << 32 | right


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary file, rejecting settings the encoder does not support. Truncation and padding are ignored."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    _require_supported(spec)
    ids = spec["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32)
        .reshape(-1, 3)
        .T
    )
    keys = pair_key(left, right)
    ranks = np.argsort(keys).astype(np.int32)

    alphabet = _byte_alphabet()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        ids[token]: token.translate(char_to_byte).encode("latin-1")
        for token in ids.keys() - added.keys()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added.items()}
    joinable = np.zeros((256, 256), bool)
    for a, b in merges:
        joinable[char_to_byte[ord(a[-1])], char_to_byte[ord(b[0])]] = True
    return Vocabulary(
        character_classes=character_classes(),
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        pair_keys=keys[ranks],
        pair_ranks=ranks,
        merged_ids=merged.copy(),
        joinable=joinable,
        added_ids=added,
        token_bytes=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
    )


def _require_supported(spec: Mapping) -> None:
    for (section, setting), supported in _SUPPORTED_SETTINGS.items():
        if ((spec.get(section) or {}).get(setting) or None) != supported:
            raise ValueError(
                f"only vocabularies with {section}.{setting} = {supported} are supported"
            )
    if any(
        token.get(flag)
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(
            "added tokens that depend on their surroundings are not supported"
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
