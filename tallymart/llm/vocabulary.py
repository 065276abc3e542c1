"""Parsing of BPE tokenizer files: vocabulary, merges and pre-tokenization rules.

Two byte-level configurations are supported. One leaves the text unchanged and attaches a space to
the following word. The other lowercases the text, drops whitespace and adds an end-of-word suffix.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tallymart.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets

NO_MERGE = np.iinfo(np.int32).max

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Pairs of character class pattern and representative character.
_CLASSES = ((r"\p{L}", "a"), (r"\p{N}", "0"), (r"\s", " "), (r"[^a0 ]", "."))
_ASCII_FOLDING = np.frombuffer(
    bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ").lower(), np.uint8
)

# The normaliser and pre-tokenizer settings of each supported configuration.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_VERBATIM_PREPROCESSING = (None, {**_BYTE_LEVEL, "use_regex": True})
_NORMALISED_PREPROCESSING = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables. Their size depends on the tokenizer, not on the data."""

    marks_word_ends: bool
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_data: np.ndarray
    token_offsets: np.ndarray
    special_ids: dict[bytes, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. `pair_keys` is sorted and ends in a maximal sentinel."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[positions] == keys, self.pair_ranks[positions], NO_MERGE
        )
        return ranks[pairs.indices.to_numpy()]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: printable bytes map to themselves, others to U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    preprocessing = (
        _NORMALISED_PREPROCESSING
        if model.get("end_of_word_suffix")
        else _VERBATIM_PREPROCESSING
    )
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model.get("type") == "BPE"
        and (config["normalizer"], config["pre_tokenizer"]) == preprocessing
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Parse `tokenizers` JSON. Raise `ValueError` if the tokenizer can't be reproduced exactly."""
    config = json.loads(tokenizer_json)
    if not _is_supported(config):
        raise ValueError(
            "The tokenizer is not one of the two supported kinds of byte-level BPE"
        )
    model = config["model"]
    alphabet = _byte_alphabet()
    ids = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    if any(
        merge_ranks.get(part, -1) > rank
        for rank, pair in enumerate(pairs)
        for part in pair
    ):
        raise ValueError("The tokenizer has a merge before one that makes its parts")

    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}

    def token_to_bytes(token: str) -> bytes:
        stem = token.removesuffix(word_suffix)
        return stem.translate(byte_decoder).encode("latin-1", "replace") + b" " * (
            stem != token
        )

    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_token = {i: token_to_bytes(token) for token, i in ids.items()}
    id_to_token |= {i: token for token, i in special_ids.items()}
    tokens = [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)]
    keys = np.array(
        [*(ids[a] << 32 | ids[b] for a, b in pairs), np.iinfo(np.int64).max]
    )
    order = np.argsort(keys)
    return Vocabulary(
        marks_word_ends=bool(word_suffix),
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        last_byte_ids=np.array(
            [ids[char + word_suffix] for char in alphabet], np.int32
        ),
        pair_keys=keys[order],
        pair_ranks=order.astype(np.int32),
        merged_ids=np.array([ids[left + right] for left, right in pairs], np.int32),
        token_data=np.frombuffer(b"".join(tokens), np.uint8),
        token_offsets=lengths_to_offsets([len(token) for token in tokens]),
        special_ids=special_ids,
    )


def _character_classes(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point using the same Unicode tables as the `tokenizers` library."""
    unique_points = np.flatnonzero(np.bincount(code_points))
    classifier = normalizers.Sequence(
        [normalizers.Replace(Regex(p), c) for p, c in _CLASSES]
    )
    lookup = np.zeros(unique_points[-1] + 1, np.uint8)
    lookup[unique_points] = list(
        classifier.normalize_str("".join(map(chr, unique_points))).encode()
    )
    return lookup[code_points]


def normalise_utf8(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise UTF-8 texts to lowercase NFC, replacing each whitespace character with a space."""
    texts = binary_array(_ASCII_FOLDING[data], offsets).cast(pa.large_string())
    is_non_ascii = pc.invert(pc.string_is_ascii(texts))
    replace_whitespace = normalizers.Replace(Regex(r"[^\S\n ]"), " ")
    normaliser = normalizers.Sequence(
        [normalizers.NFC(), replace_whitespace, normalizers.Lowercase()]
    )
    lines = normaliser.normalize_str(
        "\n".join(texts.filter(is_non_ascii).to_numpy(False))
    )
    replacements = pa.array(lines.split("\n"), texts.type)
    return flatten_bytes(pc.replace_with_mask(texts, is_non_ascii, replacements))


def word_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the byte offsets of words in UTF-8 texts: contractions and same-class character runs.

    If the vocabulary has an end-of-word suffix, each digit is a word. Otherwise the last whitespace
    character before a word is split from its run, and is attached to the word if it is a space.
    """
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    classes = _character_classes(code_points)
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[char_offsets.searchsorted(offsets)] = True

    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]
    if vocabulary.marks_word_ends:
        is_word_boundary[:-1] |= classes == ord("0")
    else:
        is_space = classes == ord(" ")
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        )
        is_word_boundary[last_spaces] = True
        is_word_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, char in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(char)]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + 1 + len(suffix)] = True
    return char_offsets[is_word_boundary]
