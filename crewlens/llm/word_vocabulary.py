"""Token ids under vocabularies of lower-case words that mark the end of each word."""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import groupby

#: How such a vocabulary cuts text; white space is dropped.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

# The same cut for lower-case Latin text, whose letters, digits and spaces can be listed.
_LETTERS, _DIGITS, _SPACES = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_SPACES}{_LETTERS}{_DIGITS}]+")
_BEYOND_LATIN = re.compile("[^\0-ſ]")

# Byte-level vocabularies write each byte as a visible character.
_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTES = {chr(b): b for b in _VISIBLE} | {
    chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    The ids are those that the ``tokenizers`` file gives.  No token spans white
    space, so Latin text takes a faster way: its words are written with one blank
    behind each, which stands for the end of the word, and the same merges are
    applied as ranks.  Words with other characters, and vocabularies cut by another
    pattern, go through the file itself.
    """

    _loaded: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            about = json.load(file)
        self.ranks = None
        if about["model"].get("end_of_word_suffix") == WORD_END and PATTERN in json.dumps(
                about["pre_tokenizer"]).replace("\\\\", "\\"):
            special = {token["content"] for token in about["added_tokens"]}
            ranks = {bytes(_BYTES[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): rank
                     for token, rank in about["model"]["vocab"].items() if token not in special}
            self.ranks = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, path: str) -> "WordEncoder":
        """The encoder of this process for a vocabulary file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _any(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _latin(self, text: str) -> bytes:
        pieces = _PIECES.findall(text.lower())
        pieces.append("")
        return array("I", self.ranks.encode_ordinary(" ".join(pieces))).tobytes()

    def encode(self, text: str) -> bytes:
        if self.ranks is None:
            return self._any(text)
        if not _BEYOND_LATIN.search(text):
            return self._latin(text)
        return b"".join([(self._any if other else self._latin)(" ".join(words)) for other, words in
                         groupby(text.split(" "), lambda word: bool(_BEYOND_LATIN.search(word)))])


__all__ = ["WordEncoder"]
