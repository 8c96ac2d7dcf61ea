"""Tests that pre-tokenization yields the same token IDs as running the reference tokenizer on the full text."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fleetframe.llm.tokenization import Encoder, resolve_tokenizer_path

EOS_TOKEN_ID = 7
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)

# Synthetic fragments that exercise error-prone pre-token boundaries.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,!<|>=_09aJIséßİΣ²中、।̸́̌क़가K😀\x00",
    *(
        "  ",
        "\n\n",
        "'s",
        "'re",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    config_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(config_json), Tokenizer.from_str(config_json)


def assert_matches_reference_tokenizer(
    encoder: Encoder, reference: Tokenizer, texts: list[str | None]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), EOS_TOKEN_ID)
    for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert actual_ids.tolist() == [
            *reference.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ], ascii(text)


@parametrize_tokenizers
@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_edge_case_texts_match_reference(name, texts):
    assert_matches_reference_tokenizer(*loaded(name), texts)


@parametrize_tokenizers
def test_unicode_adjacent_to_letters_digits_and_symbols_matches_reference(name):
    characters = [
        chr(code)
        for code in range(0x10000)
        if code < 0x3400 or code >= 0xF900 or code % 61 == 0
    ]
    texts = [
        f"a{char}.{char}1{char} {char}e"
        for char in characters
        if not "\ud800" <= char <= "\udfff"
    ]
    assert_matches_reference_tokenizer(*loaded(name), texts)


def test_splits_texts_into_expected_pre_tokens():
    pre_tokens, offsets = loaded(BYTE_TOKENIZER)[0].pre_tokens(
        pa.array(["It's 42 années,  ok\n\nEnd", "", "ok"])
    )
    expected = ["It", "'s", " 42", " années", ",", " ", " ok", "\n", "\n", "End", "ok"]
    assert [pre_token.decode() for pre_token in pre_tokens.to_pylist()] == expected
    assert offsets.tolist() == [0, 10, 10, 11]


def test_unsupported_pre_tokenizer_falls_back_to_full_text():
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    assert_matches_reference_tokenizer(
        Encoder(config_json),
        Tokenizer.from_str(config_json),
        ["one,two three", "", "four"],
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(BYTE_TOKENIZER)
