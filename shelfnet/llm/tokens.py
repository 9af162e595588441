"""Encoding of whole texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re

import numpy as np

#: Letters whose lower case and normal form are plain: ASCII and the Latin letters up to U+024F but for the dotted I.
_LETTERS = re.compile("[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

#: ASCII marks that may follow a word; an apostrophe may belong to it.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    It is for vocabularies that ignore letter case and white space, whose
    pieces never reach over white space: the ids of a text are then those of
    its words in turn. Words repeat so often that few of them reach the
    tokenizer. At most ``remember`` words are kept in memory.
    """

    def __init__(self, path: str, remember: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

        self._whole = Tokenizer.from_file(path)
        self._letters = Tokenizer(self._whole.model)
        self._letters.pre_tokenizer = WhitespaceSplit()
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self._visible = {b: alphabet.pre_tokenize_str(chr(b))[0][0][-1] for b in range(0x80, 0xC0)}
        self._visible |= {0xC0 + b: alphabet.pre_tokenize_str(chr(b << 6))[0][0][0] for b in range(2, 32)}
        self._remember = remember
        self._ids: dict[bytes, bytes] = {}
        self._zero = self._whole.encode("0", add_special_tokens=False).ids[0]

    def _learn(self, new: set[bytes]) -> None:
        """Encode unknown words. Those of letters only go together, with zeros in between: a digit is always a piece of its own."""
        plain, accented, marked = set(), set(), []
        for word in new:
            stem = word.rstrip(_MARKS)
            if stem.isalpha():
                plain.add(stem)
            elif stem and _LETTERS.fullmatch(stem.decode("utf-8", "replace")):
                accented.add(stem)
            else:
                self._ids[word] = self._encode(word)
                continue
            if len(stem) < len(word):  # marks after a letter are a piece of their own, too
                marked.append((word, stem, word[len(stem) :]))
        plain, accented = list(plain.difference(self._ids)), list(accented.difference(self._ids))
        self._store(plain, b" 0 ".join(plain).decode())
        self._store(accented, b" 0 ".join(accented).decode().lower().encode().decode("latin-1").translate(self._visible))
        for word, stem, marks in marked:
            if marks not in self._ids:
                self._ids[marks] = self._encode(marks)
            self._ids[word] = self._ids[stem] + self._ids[marks]

    def _encode(self, word: bytes) -> bytes:
        ids = self._whole.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _store(self, words: list[bytes], spelled: str) -> None:
        if words:
            ids = np.array(self._letters.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, dtype="<u4")
            stops = (4 * np.flatnonzero(ids == self._zero)).tolist()
            data, start = ids.tobytes(), 0
            for word, stop in zip(words, [*stops, len(data)]):
                self._ids[word] = data[start:stop]
                start = stop + 4

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        words = text.lower().replace(b"\n", b" ").split(b" ")
        new = set(words).difference(self._ids)
        if new:
            if len(self._ids) > self._remember:
                self._ids, new = {}, set(words)
            self._learn(new)
        return b"".join(map(self._ids.__getitem__, words))
