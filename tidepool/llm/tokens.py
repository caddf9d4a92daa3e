"""Token ids of whole texts with a ``tokenizers`` vocabulary, word by word.

A byte-level or word-level BPE never joins text across a space that starts a word, so each
space-separated part of a text is encoded once per task and looked up afterwards. Texts that
have a part beginning with other white space are encoded whole.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Characters of the parts kept; each part also takes some 200 bytes.
CACHE_CHARACTERS = 4_000_000
END = b"\0\0\0\0"
#: The printable character that byte-level vocabularies write for each byte.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``.

    Read where the job is planned, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder(dict):
    """Texts to ids as little-endian 32-bit bytes, by the ``tokenizers`` library.

    As a dictionary it holds the ids of the parts seen so far that follow a space; ``starts``
    holds those of words at the start of a text or line. A text that may hold the string of a
    special token is encoded whole, so that the library finds it.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.special = {t.content[:2].lower() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special_letters = any(c.isalpha() for s in self.special for c in s)
        self.model = self.tokenizer.model
        settings = json.loads(content)
        self.lower = "Lowercase" in json.dumps(settings["normalizer"])
        self.space = _BYTE_CHARS[32] if settings["pre_tokenizer"]["type"] == "ByteLevel" else ""
        self.starts: dict[str, bytes] = {}
        self.held = 0
        self.ids = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.tails = {"": b"", "\n": self._whole("\n")}

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace():
            raise ValueError("white space that isn't one space between words")
        self.held += len(part)
        if self.held > CACHE_CHARACTERS:
            self._forget()
        self[part] = ids = self._part(part, True)
        return ids

    def _forget(self) -> None:
        self.clear()
        self.starts.clear()
        self.held = 0

    def encode(self, text: str) -> bytes:
        small = text.lower() if self.special_letters else text
        for s in self.special:
            if s in small:
                return self._whole(text)
        head, *rest = text.split(" ")
        try:
            return b"".join([self._start(head), *[self[p] for p in rest]])
        except ValueError:
            return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _start(self, part: str) -> bytes:
        if part not in self.starts:
            self.held += len(part)
            if self.held > CACHE_CHARACTERS:
                self._forget()
            self.starts[part] = self._part(part, False)
        return self.starts[part]

    def _part(self, part: str, leading: bool) -> bytes:
        """Ids of a part without white space at its start, after a space or not.

        A single line feed between words stands alone. A word of Latin letters goes to the
        merge model directly, which takes a fraction of the time of a call for a text.
        """
        if "\n" in part:
            first, *lines = part.split("\n")
            if part.split() == [first, *lines]:
                return b"".join([self[first] if leading else self._start(first), *[self.tails["\n"] + self._start(line) for line in lines]])
        word = part.rstrip(string.punctuation)
        if not word.isalpha() or not word.isascii() and max(word) > "\u00ff":
            return self._whole(" " + part if leading and self.space else part)
        if len(word) < len(part):
            tail = part[len(word):]
            if tail not in self.tails:
                self.tails[tail] = self._whole(tail)
            return (self[word] if leading else self._start(word)) + self.tails[tail]
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return b"".join([self.ids[t.id] for t in self.model.tokenize(self.space + word if leading else word)])


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """The encoder of a vocabulary, kept with its parts while the Python worker lives."""
    return Encoder(content)
