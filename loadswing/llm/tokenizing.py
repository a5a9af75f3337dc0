"""Encode full texts as token IDs using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
from contextlib import suppress

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder:
    """Encodes text as `tokenizers` does, without adding special tokens, truncating or padding.

    Plain byte-level BPE uses `tiktoken`, which produces the same IDs several times faster.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added_tokens]
        ranks = _get_mergeable_ranks(self._tokenizer)
        self._by_rank = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        if self._by_rank and not any(token in text for token in self._added):
            # tiktoken's regex engine fails on megabytes of consecutive whitespace, so fall back.
            with suppress(ValueError):
                return self._by_rank.encode_to_numpy(text, disallowed_special=())
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)


def _get_mergeable_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None if merging by lowest ID may differ from the merge list.

    The two are equivalent when the merges produce tokens in ID order and every token's bytes merge
    back into that token.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or not required.items() <= pre_tokenizer.items()
    ):
        return None
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}

    merged = ["".join(pair) for pair in model["merges"]]
    tokens = [*char_to_byte, *merged]
    vocab = model["vocab"]
    is_ordered = all(
        vocab[first] < vocab[second] for first, second in zip(merged, merged[1:])
    )
    tokenize = tokenizer.model.tokenize
    if not is_ordered or any(
        [subword.value for subword in tokenize(token)] != [token] for token in tokens
    ):
        return None
    return {bytes(map(char_to_byte.get, token)): vocab[token] for token in tokens}
