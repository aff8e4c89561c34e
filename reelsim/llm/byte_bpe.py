"""Byte-level BPE of whole texts, white space of any length included."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

END_OF_TEXT = "<|endoftext|>"
#: How texts are split before merging: contractions, letters, digits, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of Unicode's white space that are too long for the pattern above.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks ``path`` lists, one per Python worker; its end-of-text string is a token too."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids (unsigned 32-bit) of one text. A very long run of white space is a word of its own, but for its last sign if a word follows."""
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 100000 else ():
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        parts += [bpe.encode_to_numpy(text[at:run.start()], allowed_special="all"), np.array(bpe._encode_single_piece(text[run.start():end]), np.uint32)]
        at = end
    return np.concatenate([*parts, bpe.encode_to_numpy(text[at:], allowed_special="all")])
