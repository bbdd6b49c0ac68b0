"""Byte-pair vocabularies kept as rank files."""

from __future__ import annotations

import base64
from functools import lru_cache

#: How text is cut before byte pairs merge: contractions, then letters, digits and
#: other signs with at most one blank before them, then white space.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@lru_cache(maxsize=2)
def rank_encoding(path: str):
    """The tiktoken encoding of a rank file: a base64 token and its rank on each line."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
