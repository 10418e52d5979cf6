"""Token ids of whole texts with a public vocabulary, each distinct word encoded once.

Byte-pair encoding works within a word, so a text's ids are its words' ids end to end.
Each Python worker keeps the ids of the words it has met; the ``tokenizers`` library
encodes only new ones.  The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
import struct

MOST_WORDS = 1_000_000

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_ENDED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)").fullmatch
_BROKEN = re.compile(r"(\S*[!-~])\n([!-~]\S*)").fullmatch
_encoders: dict[str, "WordEncoder"] = {}


def encoder(path: str) -> "WordEncoder":
    """The encoder of this Python process for the vocabulary file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    """Encodes texts with a vocabulary whose merges never cross a space.

    Texts are cut before every space.  That equals the library's own cut except where white
    space stands on both sides of a space; such texts are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        probe = self.library.encode("a b", add_special_tokens=False).tokens
        self.space_leads = probe[-1].startswith("Ġ")
        self.lead = " " if self.space_leads else ""
        self.model = self.library.model
        # Byte-level vocabularies spell the bytes that have no sign of their own (0x00-0x20,
        # 0x7F-0xA0 and 0xAD) with the characters from U+0100 on, in order.
        unseen = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self.spelling = {b: chr(0x100 + k) for k, b in enumerate(unseen)}
        self.words: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {}
        self.line_break = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids) if (
            ids := self.library.encode(text, add_special_tokens=False).ids) else b""

    def _plain(self, word: str) -> bytes:
        """Ids of one word of Latin letters, straight from the merges: no rule can cut it."""
        if self.space_leads:
            word = "Ġ" + word if word.isascii() else "Ġ" + self._as_bytes(word)
        else:
            word = word.lower() if word.isascii() else self._as_bytes(word.lower())
        ids = [t.id for t in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _as_bytes(self, word: str) -> str:
        """The word as byte-level vocabularies spell it, one character per byte."""
        return word.encode().decode("latin-1").translate(self.spelling)

    def _bare(self, word: str) -> bytes:
        """Ids of a word that follows a line break or stands first in its text."""
        ids = self.bare.get(word)
        if ids is None:
            ids = self.bare[word] = self._whole(word)
        return ids

    def _new(self, word: str) -> bytes | None:
        """Ids of a word met for the first time; None where its cut depends on its neighbours."""
        if _LETTERS(word):
            ids = self._plain(word)
        elif ended := _ENDED(word):
            stem, marks = ended.groups()
            ids = (self.words.get(stem) or self._plain(stem)) + self._bare(marks)
        elif self.space_leads and (not word or word[0].isspace() or word[-1].isspace()):
            return None
        elif broken := _BROKEN(word):
            before, after = broken.groups()
            ids = (self.words.get(before) or self._new(before)) + self.line_break + self._bare(after)
        else:
            ids = self._whole(self.lead + word)
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; an empty text has none."""
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        if len(self.bare) > MOST_WORDS // 4:
            self.bare.clear()
        words = text.split(" ")
        first = self._bare(words.pop(0)) if self.space_leads else b""
        ids = list(map(self.words.get, words))
        if None in ids:
            for k, found in enumerate(ids):
                if found is None:
                    ids[k] = self.words.get(words[k]) or self._new(words[k])
                    if ids[k] is None:
                        return self._whole(text)
        return first + b"".join(ids)
