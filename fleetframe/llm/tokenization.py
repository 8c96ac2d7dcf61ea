"""Produce exactly the same token ids as the ``tokenizers`` library, calling it only once per distinct pre-token.

A BPE model merges only within a pre-token: a word, a number, or a run of punctuation or whitespace. Texts are split
at those boundaries with vectorised operations. Ambiguous boundaries, such as those next to a combining mark or a
special token, are left unsplit, so the library receives both sides together. If a tokenizer's rules are not
recognised, texts are passed to it whole.
"""

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetframe.llm.arrays import (
    from_utf8_buffers,
    segment_sums,
    translate,
    to_utf8_buffers,
)
from fleetframe.llm.sharing import broadcast_worker_singleton

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

_PRE_TOKEN_CACHE_SIZE = 300_000  # about 45 MB
_MAX_CACHED_PRE_TOKEN_BYTES = 48

# Character classes: a transition between any two of the first four marks a pre-token boundary.
_LETTER, _NUMBER, _SYMBOL, _SPACE, _DOUBTFUL = range(5)
_CATEGORY_TO_CLASS = {"L": _LETTER, "N": _NUMBER, "P": _SYMBOL, "S": _SYMBOL}

# Normaliser and pre-tokenizer steps for byte-level BPE and end-of-word BPE, as serialised in tokenizer files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_RULES = [{**_BYTE_LEVEL, "use_regex": True}]
_WORD_RULES = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]

# A byte-level vocabulary maps bytes that are non-printable in Latin-1 to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def _rules(config: dict) -> list[dict] | None:
    """Return a tokenizer's preprocessing steps, or None if matching its added tokens is context-dependent."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in config["added_tokens"] for option in options):
        return None
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config.get(stage):
            steps += config[stage].get(steps_key, [config[stage]])
    return steps


def _as_list(pre_tokens: pa.Array) -> list[bytes]:
    return pre_tokens.to_numpy(zero_copy_only=False).tolist()


def _classify_character(character: str) -> int:
    """Return a character's class, or ``_DOUBTFUL`` if Unicode version, normalisation or lowercasing can change it."""
    if character in " \t\n\r":
        return _SPACE
    category = unicodedata.ucd_3_2_0.category(character)[0]
    folded = unicodedata.normalize("NFC", character).lower()
    if any(unicodedata.category(form)[0] != category for form in character + folded):
        return _DOUBTFUL
    return _CATEGORY_TO_CLASS.get(category, _DOUBTFUL)


class Encoder:
    """A tokenizer that does not pad, truncate or add special tokens. Special tokens in the text map to their ids."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._rules = _rules(json.loads(tokenizer_json))
        self._special = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._class_of = np.array(
            [_classify_character(chr(code_point)) for code_point in range(0x10000)],
            np.uint8,
        )
        self._remembered: dict[bytes, bytes] = {}

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        classes = translate(
            data, self._class_of[:128].tobytes() + bytes([_DOUBTFUL]) * 128
        )
        lead_indices = np.flatnonzero(data >= 0xC0)
        for width, prefix, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F)):
            starts = lead_indices[
                (data[lead_indices] & (0xFF - mask) == prefix)
                & (lead_indices + width <= len(data))
            ]
            code_points = (data[starts] & mask).astype(np.int32)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            classes[starts[:, None] + np.arange(width)] = self._class_of[
                code_points, None
            ]
        for special_token in self._special:
            for match in re.finditer(re.escape(special_token), data.data):
                classes[match.start() : match.end()] = _DOUBTFUL
        return classes

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as unnormalised bytes, along with per-text offsets."""
        data, text_starts = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._rules in (_BYTE_RULES, _WORD_RULES) and len(data):
            classes = self._classes(data)
            prev_class, next_class = classes[:-1], classes[1:]
            is_run_start = (
                (prev_class != next_class)
                & (prev_class != _DOUBTFUL)
                & (next_class != _DOUBTFUL)
            )
            # A space belongs to the following run, and an apostrophe may start a contraction.
            is_boundary[1:-1] = (
                is_run_start & (data[:-1] != ord(" ")) & (data[:-1] != ord("'"))
            )
            is_last_space = is_run_start & (prev_class == _SPACE)
            is_last_space[
                text_starts[(text_starts > 0) & (text_starts < len(data))] - 1
            ] = False
            is_boundary[:-2] |= is_last_space
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8_buffers(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_starts
        )

    def piece_ids(self, pre_tokens: pa.Array) -> Iterator[list[int]]:
        """Yield the subword ids of each pre-token, calling the model directly when no preprocessing is needed."""
        data, byte_offsets = to_utf8_buffers(pre_tokens)
        is_ambiguous = segment_sums(
            (self._classes(data) == _DOUBTFUL) | (data == ord("'")), byte_offsets
        )
        fast_path_mask = ~is_ambiguous & (self._rules == _BYTE_RULES)
        model = self._tokenizer.model
        for pre_token, use_fast_path in zip(
            _as_list(pre_tokens), fast_path_mask.tolist(), strict=True
        ):
            if use_fast_path:
                yield [
                    piece.id
                    for piece in model.tokenize(
                        pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
            else:
                yield self._tokenizer.encode(
                    pre_token.decode(errors="replace"), add_special_tokens=False
                ).ids

    def _packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        if len(self._remembered) > _PRE_TOKEN_CACHE_SIZE:
            # Evict the newest cache entries, since frequent pre-tokens tend to be inserted first.
            self._remembered = dict(
                islice(self._remembered.items(), _PRE_TOKEN_CACHE_SIZE // 2)
            )
        cache_keys = _as_list(pre_tokens)
        packed = list(map(self._remembered.get, cache_keys))
        misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            misses,
            self.piece_ids(pre_tokens.take(np.array(misses, np.int64))),
            strict=True,
        ):
            packed[index] = array("I", ids).tobytes()
            if len(cache_keys[index]) <= _MAX_CACHED_PRE_TOKEN_BYTES:
                self._remembered[cache_keys[index]] = packed[index]
        return pa.array(packed, pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, with ``end_id`` appended to each, along with per-text offsets."""
        pre_tokens, offsets = self.pre_tokens(texts)
        packed, byte_offsets = to_utf8_buffers(
            self._packed_ids(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        offsets = byte_offsets[offsets] // ID_TYPE.itemsize
        return np.insert(
            packed.view(ID_TYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not tokenizer_dir:
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_VARIABLE}"
        )
    return str(Path(tokenizer_dir) / name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder. The tokenizer file only needs to exist on the driver."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return broadcast_worker_singleton(spark, lambda: Encoder(tokenizer_json))
