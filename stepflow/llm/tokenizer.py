"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches anything outside Latin, Greek, Cyrillic, punctuation, kana, common Han and Hangul.
# tiktoken and tokenizers may classify recently added Unicode characters differently.
_UNSTABLE_UNICODE_CHAR = re.compile(
    "[^\x00-\u052f\u1e00-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)
# Byte-level tokens never cross the end of a word, so long texts are encoded in chunks split at
# word ends. An unbroken run of twice this length could overflow the fast encoder's stack.
_STRETCH = 100_000
_WORD_END = re.compile(r"(?<=\S)[ \n]")


class TextEncoder:
    """Encodes text to the same ids as ``tokenizers``, without a template's special tokens.

    The file is read at construction and its contents are serialized with the job. For a standard
    byte-level BPE vocabulary, compatible texts use ``tiktoken``, which produces the same ids about
    six times as fast.

    With ``plain_specials``, special token strings in the input are encoded as regular text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        config = json.loads(self._definition)
        self._ranks = _merge_ranks(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._can_cut = self._ranks is not None and not any(
            token["rstrip"] or _WORD_END.search(token["content"])
            for token in config["added_tokens"]
        )
        self._general: Tokenizer | None = None
        self._fast: tiktoken.Encoding | None = None
        self.vocabulary_size = self._general_encoder().get_vocab_size()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_general": None, "_fast": None}

    def encode(self, text: str | None) -> np.ndarray:
        """Return the token ids of ``text``, or an empty array if it is null."""
        encoded_chunks = [
            self._encode_stretch(chunk) for chunk in self._stretches(text or "")
        ]
        return np.concatenate(encoded_chunks, dtype=ID_TYPE)

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while self._can_cut and (word_end := _WORD_END.search(text, start + _STRETCH)):
            yield text[start : word_end.start()]
            start = word_end.start()
        yield text[start:]

    def _encode_stretch(self, text: str) -> np.ndarray:
        if text and self._is_ordinary(text):
            return self._fast_encoder().encode_to_numpy(text, disallowed_special=())
        ids = (
            self._general_encoder().encode(text, add_special_tokens=False).ids
            if text
            else []
        )
        return np.array(ids, ID_TYPE)

    def _is_ordinary(self, text: str) -> bool:
        return (
            self._ranks is not None
            and len(text) <= 2 * _STRETCH
            and (text.isascii() or not _UNSTABLE_UNICODE_CHAR.search(text))
            and not any(token in text for token in self._added)
        )

    def _fast_encoder(self) -> tiktoken.Encoding:
        if self._fast is None:
            self._fast = tiktoken.Encoding(
                "corpus",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._fast

    def _general_encoder(self) -> Tokenizer:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
            self._general.encode_special_tokens = self._plain_specials
        return self._general


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for standard byte-level BPE with ids in merge order; else ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    decoder = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    decoder |= {chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)}
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids) or not decoder.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(decoder.get, token)): model["vocab"][token]
        for token in (*decoder, *merged)
    }
