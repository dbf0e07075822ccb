"""Public tokenizers that remember the ids of words they have seen.

Byte-pair merges never cross the start of a word, so a text's ids are those of
its words in order. Most words of a corpus repeat, which makes a lookup per
word several times faster than encoding whole texts. Each executor process
keeps one tokenizer per file, and forgets its words when there are too many.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import sentencepiece
import tiktoken

#: How the byte-level vocabularies cut a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = re.compile(r" (?=\S)")
#: The one special token of the byte-level vocabularies.
END_NAME, END_ID = "<|endoftext|>", np.array([50256], "<u4").tobytes()
REMEMBERED_WORDS = 300_000
REMEMBERED_LENGTH = 64


def tokenizer_dir(given: str | None = None) -> str:
    """The folder with the tokenizer files: the argument, or else TOKENIZER_DIR."""
    return given or os.environ["TOKENIZER_DIR"]


class ByteVocabulary(dict):
    """Ids of a byte-level BPE vocabulary as little-endian unsigned 32-bit numbers.

    As a dict it maps a word to the ids of a space and that word.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN,
                                          mergeable_ranks=ranks, special_tokens={})

    def plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(f" {word}")
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def ordinary(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        first, *words = WORD_START.split(text)
        return self.plain(first) + b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text; the name of the special token stands for its own id."""
        return END_ID.join(map(self.ordinary, text.split(END_NAME)))


@cache
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


@cache
def piece_vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)
