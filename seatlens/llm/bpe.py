"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that re-encoding the pair yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Each prefix therefore has one possible last token: the suffix
that is compatible with the last token of the remaining prefix. No merges need to be replayed.
"""

import json
import math
import re
from array import array
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.llm.columns import sanitize_text, with_struct_fields
from seatlens.llm.tasks import apply_struct_udf, share

# Pre-tokenization pattern for byte-level tokenizers. Merges never cross piece boundaries.
PIECE_FORM = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"

# Letters and digits added after Unicode 16, which `tokenizers` treats as punctuation.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
RECENT = re.compile(
    "["
    + re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), RECENT_CODE_POINTS)
    + "]"
)
# Runs of code points at or above the lowest recent one. Only these need the slow `RECENT` search.
HIGH_RUN = re.compile(f"[{RECENT.pattern[1]}-\U0010ffff]+")
PIECE = regex.compile(
    PIECE_FORM.format(
        letter=rf"[\pL--{RECENT.pattern}]", digit=rf"[\pN--{RECENT.pattern}]"
    ),
    regex.VERSION1,
)
# Faster equivalent of `PIECE` for text without recent code points.
PLAIN_PIECE = regex.compile(PIECE_FORM.format(letter=r"\pL", digit=r"\pN"))

# Vocabulary files store these bytes as is and map the rest to code points starting at 256.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Maximum entry count and key length for the per-worker caches. These only affect performance.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 48

UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Tokenizer:
    """Byte-level BPE tokenizer. Bytes are stored as Latin-1 strings, one character per byte."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[tuple[str, str]],
        special_tokens: dict[str, int],
    ):
        self._special = special_tokens
        special_patterns = map(
            regex.escape, sorted(special_tokens, key=len, reverse=True)
        )
        self._special_cutter = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        )
        self._bytes = {
            token_id: token.encode("latin-1") for token, token_id in ids.items()
        }
        self._bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        # Maps each token that encoding can produce to its (merge rank, left id, right id).
        self._origins = {ids[chr(byte)]: (-1, None, None) for byte in range(256)}
        seen_ids = set(self._origins)
        for rank, (left, right) in enumerate(merges):
            pair, merged_id = (ids[left], ids[right]), ids[left + right]
            if not seen_ids.issuperset(pair) or merged_id in seen_ids:
                raise ValueError(
                    f"merge {rank} must make a new token of two earlier ones"
                )
            seen_ids.add(merged_id)
            if all(token_id in self._origins for token_id in pair) and self._stay_apart(
                pair, rank
            ):
                self._origins[merged_id] = (rank, *pair)

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a `tokenizers` JSON file on the driver. Raise ValueError if it is unsupported."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token.translate(byte_decoder): token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (left.translate(byte_decoder), right.translate(byte_decoder))
                for left, right in pairs
            ],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special token strings map directly to their ids."""
        packed_ids = []
        for index, part in enumerate(self._special_cutter.split(text)):
            if index % 2:
                packed_ids.append(array("i", [self._special[part]]).tobytes())
            else:
                packed_ids.extend(map(self._encoded.__getitem__, pretokenize(part)))
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def decode(self, ids: list[int | None]) -> str:
        """Decode token ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        return b"".join(filter(None, map(self._bytes.get, ids))).decode(
            errors="replace"
        )

    def __getstate__(self) -> dict:
        """Exclude the automaton and caches from pickling; each worker rebuilds them."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        compatible = self._compatible
        last_token = [None] * len(data)
        for end, (token_id, size) in self._suffixes.iter(data):
            if last_token[end] is None and (
                size > end or compatible[last_token[end - size], token_id]
            ):
                last_token[end] = token_id
        ids, end = array("i"), len(data) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= len(self._bytes[last_token[end]])
        return ids[::-1].tobytes()

    def _stay_apart(self, pair: tuple[int, int], rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the boundary between two tokens.

        Undoes their merges in reverse order and looks up each pair adjacent to the boundary.
        """
        left, right = pair
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                # When overlapping merges have the same rank, the leftmost takes precedence.
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False

    @cached_property
    def _suffixes(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds all tokens ending at each position."""
        automaton = ahocorasick.Automaton()
        for token_id in self._origins:
            token = self._bytes[token_id].decode("latin-1")
            automaton.add_word(token, (token_id, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _encoded(self) -> dict[str, bytes]:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _compatible(self) -> dict[tuple[int, int], bool]:
        return _BoundedCache(self._stay_apart)


def pretokenize(text: str) -> list[str]:
    """Split text into pieces that are tokenized independently."""
    high_chars = "" if text.isascii() else "".join(HIGH_RUN.findall(text))
    pattern = PIECE if RECENT.search(high_chars) else PLAIN_PIECE
    return pattern.findall(text, concurrent=False)


class _BoundedCache(dict):
    """Memoization cache that only stores results for short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add a `token_ids` column. Runtime is linear in the text length.

    Null or empty text yields no tokens. Duplicate rows are each encoded, empty input gives empty
    output, and an existing `token_ids` column is replaced.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)
    schema = "token_ids array<int>"
    return with_struct_fields(
        docs,
        apply_struct_udf(
            sanitize_text(text), schema, lambda x: (shared_tokenizer.value.encode(x),)
        ),
    )


def decode(df: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids") -> DataFrame:
    """Add or replace `decoded`. Null and unknown ids are skipped; a null array gives empty text."""
    shared_tokenizer = share(df.sparkSession, tokenizer)
    decoded = apply_struct_udf(
        F.col(ids),
        "decoded string",
        lambda x: (shared_tokenizer.value.decode(x or []),),
    )
    return with_struct_fields(df, decoded)


def round_trip(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Compute `decode(encode(docs))` with one Python worker per task instead of two."""
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_and_decode(value: str) -> tuple[np.ndarray, str]:
        ids = shared_tokenizer.value.encode(value)
        return ids, shared_tokenizer.value.decode(ids.tolist())

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs, apply_struct_udf(sanitize_text(text), schema, encode_and_decode)
    )
