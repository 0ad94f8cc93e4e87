"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import re
import string
import struct
from collections.abc import Sequence
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4
MAX_CACHED_WORDS = 750_000
MAX_CACHED_WORD_BYTES = 64

_PUNCTUATION = string.punctuation.encode()
_LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE = "  The Größte café,\tisn't it?!\n\nUNHEARD-of 42 words; (naïvely) ÉTÉ... 世界 é.### "


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes UTF-8 text without truncation or special tokens. The vocabulary is serialized with the tasks.

    Most words in a corpus are repeats. If a probe shows that the tokenizer ignores case and whitespace and splits off
    punctuation, each word is encoded once and cached, which is several times faster and produces the same ids.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._words: _WordIdCache | None = None
        self._goes_by_word = False

    def __call__(self, text: bytes) -> bytes:
        if self._words is None:
            self._words = _WordIdCache(self._definition)
            self._goes_by_word = self._words.joined(
                _PROBE.encode()
            ) == self._words.uncached(_PROBE.encode())
        return (
            self._words.joined(text)
            if self._goes_by_word
            else self._words.uncached(text)
        )


class _WordIdCache(dict):
    """Lazily populated cache of packed token ids, keyed by word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._splitter = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )

    def joined(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def uncached(self, text: bytes) -> bytes:
        return pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        decoded = stripped.decode(errors="replace")
        if self._splitter is None or not _LATIN_LETTERS.fullmatch(decoded):
            ids = self.uncached(word)
        elif word != (normalized := decoded.lower().encode()):
            ids = self[normalized] + self[word[len(stripped) :]]
        else:
            pre_tokenized = (
                decoded
                if word.isascii()
                else self._splitter.pre_tokenize_str(decoded)[0][0]
            )
            ids = pack_ids([token.id for token in self._model.tokenize(pre_tokenized)])
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
