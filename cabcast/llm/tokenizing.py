"""Tokenize text of any length, producing the same token IDs as the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_TYPE = np.dtype("<u4")
# Regex the byte-level pre-tokenizer uses to split text before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern above never attaches whitespace to the preceding word, so word ends are safe chunk boundaries.
_WORD_END = re.compile(r"\S(?=[ \n])")
_CHUNK_CHARS = 1 << 15


class TokenEncoder:
    """Encodes text without adding special tokens. Special tokens already in the text map to their IDs.

    Plain byte-level BPE tokenizers use ``tiktoken``, which produces the same IDs five times as fast.
    All others fall back to ``tokenizers``. Instances are picklable, so the tokenizer file is only
    needed on the machine that creates the encoder.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._ranked = _to_tiktoken_encoding(json.loads(self._definition))
        self._general: Tokenizer | None = None

    def encode(self, text: str) -> bytes:
        """Return the token IDs packed as little-endian uint32 values."""
        if self._ranked is None:
            return self._encode_general(text)
        # An oversized chunk contains a long run with no word boundary, which can overflow tiktoken's regex stack.
        return b"".join(
            (
                self._encode_general(chunk)
                if len(chunk) > 2 * _CHUNK_CHARS
                else self._encode_ranked(chunk)
            )
            for chunk in _split_into_chunks(text)
        )

    def _encode_ranked(self, text: str) -> bytes:
        return (
            self._ranked.encode_to_numpy(text, allowed_special="all")
            .astype(TOKEN_TYPE, copy=False)
            .tobytes()
        )

    def _encode_general(self, text: str) -> bytes:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
        ).tobytes()


def _split_into_chunks(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        word_end = _WORD_END.search(text, start + _CHUNK_CHARS)
        end = word_end.end() if word_end else len(text)
        yield text[start:end]
        start = end


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with IDs in merge order to a ``tiktoken`` encoding, otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in added_tokens),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    vocab = model["vocab"]
    char_to_byte = _byte_alphabet()
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    merged_ids = [vocab[token] for token in merged_tokens]
    if merged_ids != sorted(set(merged_ids)) or not char_to_byte.keys() <= vocab.keys():
        return None
    ranks = {
        bytes(map(char_to_byte.__getitem__, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "ranked",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_ids,
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
