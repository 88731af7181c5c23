"""Token ids of whole texts by a byte-level BPE tokenizer file.

A byte-level BPE tokenizer cuts a text into pieces before it merges bytes, and
no piece reaches from a visible character across the white space that follows
it. A text can therefore be encoded word by word, each word with the white space
before it, and the ids joined. Words recur, so each Python worker keeps the ids
of the words it has met; the ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Letters or digits up to ASCII punctuation, or all up to white space, with the white
#: space before them; or white space at the end. The characters U+001C to U+001F
#: are white space to Python, not to the tokenizer.
WORD = re.compile(r"[^\S\x1c-\x1f]*(?:[^\W_]+(?=[!-/:-@\[-`{-~])|[\S\x1c-\x1f]+)|\s+")
#: The vocabulary writes a byte that is no visible Latin-1 character as one from U+0100 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(HIDDEN)}
#: Words in each of the two generations that a worker remembers, at about 100 bytes a word: by
#: default, and in jobs that hold little else; and the longest word kept.
REMEMBERED_WORDS, MANY_WORDS = 150_000, 500_000
LONGEST_REMEMBERED = 48


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """Maps words to their ids as little-endian unsigned 32-bit integers.

    When it is full, its words become the older generation and it starts anew;
    words that recur move over from there, so frequent ones are never lost.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.remembered = remembered

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.removeprefix(" ").isalpha():  # one piece: it needs no splitting
                found = [t.id for t in self.model.tokenize(
                    word.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.remembered:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, WORD.findall(text)))


@lru_cache(maxsize=2)
def word_encoder(definition: str, remembered: int = REMEMBERED_WORDS) -> WordEncoder:
    """One encoder for each tokenizer in a Python worker, kept between tasks."""
    return WordEncoder(definition, remembered)
