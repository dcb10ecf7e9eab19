"""Load a byte-level BPE tokenizer file into arrays for encoding and decoding on executors."""

import json
import os
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Tokenizer files map these bytes to the same code points, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_SYMBOL_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# Default byte-level pre-tokenizer pattern, used when the file does not define its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The only supported normaliser sequence. Files without a normaliser are also accepted.
_NORMALISER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Up to the end of Cyrillic, character properties are the same in all Unicode versions in use.
_LAST_STABLE_CHARACTER = "\u052f"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and settings for a byte-level BPE tokenizer.

    Token ids decode to ``pieces``, joined by ``separator``. ``byte_ids`` holds each byte's token
    id: row 0 within a word, row 1 at the end of a word. ``merges`` holds (left id, right id,
    merged id) rows in priority order. ``joinable`` marks the byte pairs that are adjacent in at
    least one token. ``folds`` enables NFC normalisation and lowercasing.
    """

    pieces: Sequence[bytes]
    separator: bytes
    special_ids: Mapping[str, int]
    byte_ids: np.ndarray
    merges: np.ndarray
    joinable: np.ndarray
    word_pattern: str
    folds: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Executors don't need the file. Truncation and padding settings are ignored, and files with
        unsupported steps are rejected. Without a decoder, ids decode to their tokens joined by
        spaces.
        """
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        word_pattern = _get_pretokenizer_pattern(spec)
        model = spec["model"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids

        pieces = [b""] * (max(ids.values()) + 1)
        joinable = np.zeros((256, 256), bool)
        for token, token_id in ids.items():
            pieces[token_id] = token.encode()
            if token not in special_ids:
                token_bytes = token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
                for pair in pairwise(token_bytes.removesuffix(word_suffix.encode())):
                    joinable[pair] = True
                if spec["decoder"]:
                    pieces[token_id] = token_bytes

        symbols = [
            chr(symbol) for symbol in sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)
        ]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            pieces=pieces,
            separator=b"" if spec["decoder"] else b" ",
            special_ids=special_ids,
            byte_ids=np.array(
                [[ids[s + suffix] for s in symbols] for suffix in ("", word_suffix)],
                "i4",
            ),
            merges=np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in merge_pairs], "i4"
            ),
            joinable=joinable,
            word_pattern=word_pattern,
            folds=spec["normalizer"] is not None,
        )

    def word_splitter(self) -> Callable[[str], list[str]]:
        """Return a function that normalises text and splits it into words and special tokens.

        Text whose character properties depend on the Unicode version falls back to the
        ``tokenizers`` library. This is several times slower, but matches its output exactly.
        """
        find_words = regex.compile(self.word_pattern).findall
        should_normalise = self.folds
        normalise = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        splitter = pre_tokenizers.Split(
            Regex(self.word_pattern), "removed", invert=True
        )
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        split_on_special_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens))})"
        ).split
        has_no_special_prefix = {token[0] for token in special_tokens}.isdisjoint

        def split_plain_text(text: str) -> list[str]:
            if text.isascii():
                return find_words(text.lower() if should_normalise else text)
            # Unlike tokenizers, Python applies a special lowercasing rule to a word-final sigma.
            if max(text) <= _LAST_STABLE_CHARACTER and "Σ" not in text:
                return find_words(
                    unicodedata.normalize("NFC", text).lower()
                    if should_normalise
                    else text
                )
            return [
                word
                for word, _ in splitter.pre_tokenize_str(
                    normalise(text) if should_normalise else text
                )
            ]

        def split_text(text: str) -> list[str]:
            if has_no_special_prefix(text):
                return split_plain_text(text)
            parts = enumerate(split_on_special_tokens(text))
            groups = (
                [part] if index % 2 else split_plain_text(part) for index, part in parts
            )
            return [word for group in groups for word in group]

        return split_text


def _get_pretokenizer_pattern(spec: dict) -> str:
    """Return the pre-tokenizer's word pattern. Raise ValueError if the spec is unsupported."""
    pretokenizer = spec["pre_tokenizer"] or {}
    match pretokenizer.get("pretokenizers", [pretokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            pass
        case _:
            raise ValueError("the tokenizer must split by a pattern and work on bytes")

    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    normaliser = spec["normalizer"]
    decoder = spec["decoder"]
    added_tokens = spec["added_tokens"]
    if spec["model"]["type"] != "BPE" or any(
        map(spec["model"].get, unsupported_options)
    ):
        raise ValueError("the tokenizer's model must be plain BPE")
    # Skipping the whitespace-collapsing step is safe only if words cannot contain whitespace.
    if normaliser and (
        normaliser.get("normalizers") != _NORMALISER_STEPS or regex.match(pattern, " a")
    ):
        raise ValueError("the tokenizer's normaliser is not supported")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError("the tokenizer's decoder is not supported")
    for token in added_tokens:
        if any(map(token.get, unsupported_flags)) or regex.fullmatch(
            rf"{pattern}|.*\s.*", token["content"]
        ):
            raise ValueError(
                "special tokens must be matched literally and be unlike any word"
            )
    return pattern
