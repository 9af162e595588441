"""Two tokenizations of the same texts, cut into groups at the bytes where tokens of both end."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: How a byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with a word of this many characters, or so much white space, go to the tokenizer whose time grows in proportion to them.
LONG_WORD = 512
_LONG_BLANK = re.compile(rf"\s{{{LONG_WORD}}}")
#: Groups of more links than this are linked by distinct ids.
LARGE_GROUP = 4096


class Groups(NamedTuple):
    """Groups of a list of texts, in order; tokens of all texts in turn."""

    first: np.ndarray
    second: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    text: np.ndarray


class Links(NamedTuple):
    """Linked tokens: position of the text, both ids, and how often."""

    text: np.ndarray
    first: np.ndarray
    second: np.ndarray
    times: np.ndarray


class _Vocabulary:
    """Bytes of every id, for spelling many ids at once."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self._start = np.cumsum(self.size) - self.size
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.size[ids]
        return self._bytes[np.repeat(self._start[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the letters from U+0100 on."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level vocabulary (tokenizers library) beside pieces that fall back to bytes (sentencepiece).

    ``second_of`` maps every id of the first to the id of the second with the
    same bytes, or to -1. ``id_types`` are the smallest types that hold the ids.
    """

    def __init__(self, first: str, second: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_file(first)
        self._first.encode_special_tokens = True  # their names in a text are plain text
        special, letters = self._first.get_added_tokens_decoder(), _byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in self._first.get_vocab().items() if i not in special}
        # Ids follow the order of merges, so they serve as ranks.
        self._short_words = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._second = pieces = SentencePieceProcessor(model_file=second)
        spelled = []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            no_text = pieces.is_control(i) or pieces.is_unknown(i)
            spelled.append(b"" if no_text else bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
        names = [b""] * self._first.get_vocab_size()
        for token, i in ranks.items():
            names[i] = token
        self.first, self.second = _Vocabulary(names), _Vocabulary(spelled)
        ids = {t: i for i, t in enumerate(spelled) if pieces.is_byte(i)} | {t: i for i, t in enumerate(spelled) if t and not pieces.is_byte(i)}
        self.second_of = np.array([ids.get(t, -1) if t else -1 for t in names], dtype=np.int64)
        size = (len(names), len(spelled))
        self.id_types = [np.min_scalar_type(n) for n in size]
        self._written = np.array([f"{i}{mark}" for n, ends in zip(size, (",|", ",;")) for i in range(n) for mark in ends], dtype=object)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of a blank and each text on both sides; none for null, empty, and texts that the tokens of either side don't spell."""
        seconds = iter(self._second.encode([t for t in texts if t], num_threads=1))  # puts a blank before each text
        out = []
        for text in texts:
            ids: tuple[list[int], list[int]] = ([], [])
            if text:
                long = max(map(len, text.split()), default=0) >= LONG_WORD or _LONG_BLANK.search(text)
                first = self._first.encode(f" {text}", add_special_tokens=False).ids if long else self._short_words.encode_ordinary(f" {text}")
                ids = first, next(seconds)
                data = np.frombuffer(f" {text}".encode(), dtype=np.uint8)
            both = tuple(np.array(side, dtype=np.int64) for side in ids)
            if text and not all(np.array_equal(v.spell(side), data) for v, side in zip((self.first, self.second), both)):
                both = both[0][:0], both[1][:0]
            out.append(both)
        return out

    def groups(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> Groups:
        """Groups of encoded texts."""
        none = np.zeros(0, dtype=np.int64)
        sides = [np.concatenate([none, *(ids[side] for ids in encoded)]) for side in (0, 1)]
        ends = [np.cumsum(v.size[ids]) for v, ids in zip((self.first, self.second), sides)]
        marks = np.zeros(ends[0][-1] + 1 if len(ends[0]) else 1, dtype=np.int8)
        for e in ends:
            marks[e] += 1
        stops = [np.flatnonzero(marks[e] == 2) + 1 for e in ends]
        last_of_text = np.cumsum([len(ids[0]) for ids in encoded])
        n_first, n_second = (np.diff(s, prepend=0) for s in stops)
        return Groups(*sides, n_first, n_second, np.searchsorted(last_of_text, stops[0]))

    def written(self, groups: Groups, n_texts: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        stops = np.cumsum(groups.n_first), np.cumsum(groups.n_second)
        own = np.arange(len(stops[0]))
        codes = np.zeros(len(groups.first) + len(groups.second), dtype=np.int64)
        for ids, sizes, last, before, base in (
            (groups.first, groups.n_first, stops[0], stops[1] - groups.n_second, 0),
            (groups.second, groups.n_second, stops[1], stops[0], 2 * len(self.first.size)),
        ):
            code = base + 2 * ids
            code[last - 1] += 1
            codes[np.arange(len(ids)) + before[np.repeat(own, sizes)]] = code
        parts = self._written[codes].tolist()
        ends = np.cumsum(np.bincount(groups.text, weights=groups.n_first + groups.n_second, minlength=n_texts)).astype(int).tolist()
        return ["".join(parts[a:b])[:-1] for a, b in zip([0, *ends], ends)]


def links(groups: Groups) -> Links:
    """All pairs of tokens that share a group."""
    size = groups.n_first * groups.n_second
    starts = np.cumsum(groups.n_first) - groups.n_first, np.cumsum(groups.n_second) - groups.n_second
    small = np.flatnonzero(size <= LARGE_GROUP)
    own = np.repeat(small, size[small])
    at = np.arange(len(own)) - np.repeat(np.cumsum(size[small]) - size[small], size[small])
    row, column = np.divmod(at, groups.n_second[own])
    found = [(groups.text[own], groups.first[starts[0][own] + row], groups.second[starts[1][own] + column], np.ones(len(own), dtype=np.int64))]
    for g in np.flatnonzero(size > LARGE_GROUP):
        sides = [ids[s[g] : s[g] + n[g]] for ids, s, n in zip(groups[:2], starts, groups[2:4])]
        (a, n), (b, m) = (np.unique(s, return_counts=True) for s in sides)
        found.append((np.full(len(a) * len(b), groups.text[g]), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(n, m).ravel()))
    return Links(*map(np.concatenate, zip(*found)))


@lru_cache(maxsize=1)
def tokenizer_pair(first: str, second: str) -> TokenizerPair:
    """The vocabularies of a Python worker, kept from task to task."""
    return TokenizerPair(first, second)
