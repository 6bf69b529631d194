"""Token ids of whole texts, with known words looked up instead of encoded anew."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Places where a byte-level tokenizer always starts anew: before white space, and
# between a Latin letter and ASCII punctuation.  White space stays with what follows.
_PIECE = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[\s!-/:-@\[-`{-~]|\Z)|\s*\S+|\s+")
#: Different pieces that a process remembers, at some 200 bytes each.
KNOWN_PIECES = 400_000
#: Characters looked up in one step; longer texts are cut where a piece ends.
BLOCK_CHARS = 1_000_000
_BLOCK = re.compile(rf"(?s).{{{BLOCK_CHARS}}}.*?\S(?=\s)|.+")


# A single word of Latin letters, which a tokenizer's model takes as it is.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+\Z")
_SAMPLE = ["word", " Word", " camelCase", " ABCdef", " Straße", "élève", " Ǆǆȁ"]


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write bytes: as themselves where they print,
    the others as letters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer.

    The ids equal those of encoding each whole text.  Words are remembered, so
    that frequent ones are encoded about once per process.
    """

    def __init__(self, definition: str, known_pieces: int = KNOWN_PIECES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known_pieces = known_pieces
        self.index: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(max(self.known_pieces, BLOCK_CHARS) + 1, np.int64)
        self.met_again = np.zeros(len(self.ends), bool)
        # Tokenizers that change or divide words first must see them whole.
        self.direct = all(self._model_ids(word) == self.tokenizer.encode(word, add_special_tokens=False).ids for word in _SAMPLE)

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]

    def _forget(self) -> None:
        """Forget the words that were met only once, or all if most were met again."""
        kept = [(piece, i) for piece, i in self.index.items() if self.met_again[i]]
        if len(kept) > self.known_pieces // 2:
            kept = []
        at = np.fromiter((i for _, i in kept), np.int64, len(kept))
        ids, sizes = self._ids_of(at)
        self.ids[: len(ids)] = ids
        self.ends[1 : len(at) + 1] = np.cumsum(sizes)
        self.index = {piece: i for i, (piece, _) in enumerate(kept)}
        self.met_again[:] = False

    def _ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered pieces in a row, and how many each has."""
        begins, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(begins - ends + sizes, sizes)], sizes

    def _learn(self, pieces: list[str]) -> None:
        words = [piece for piece in pieces if _WORD.match(piece)] if self.direct else []
        found = [self._model_ids(word) for word in words]
        if len(words) < len(pieces):
            others = list(set(pieces).difference(words))
            pieces = words + others
            found += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        n, sizes = len(self.index), np.fromiter(map(len, found), np.int64, len(found))
        ends = self.ends[n] + np.cumsum(sizes)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1]), np.uint32)])
        self.ids[self.ends[n] : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
        self.ends[n + 1 : n + 1 + len(found)] = ends
        self.index.update(zip(pieces, range(n, n + len(found))))

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        split = [_PIECE.findall(text) for text in texts]
        pieces = list(chain.from_iterable(split))
        new = list(set(pieces).difference(self.index))
        if len(self.index) + len(new) > self.known_pieces:
            self._forget()
            new = list(set(pieces).difference(self.index))
        if len(self.index) + len(new) >= len(self.ends):
            self.index = {}
            new = list(set(pieces))
        n_known = len(self.index)
        if new:
            self._learn(new)
        at = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        self.met_again[at[at < n_known]] = True
        ids, sizes = self._ids_of(at)
        return np.split(ids, np.r_[0, np.cumsum(sizes)][np.cumsum([len(s) for s in split])[:-1]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        done: list[np.ndarray] = []
        waiting, chars = [], 0
        for text in texts:
            if len(text) > BLOCK_CHARS:
                done += self._encode_block(waiting) if waiting else []
                done.append(np.concatenate([self._encode_block([b])[0] for b in _BLOCK.findall(text)]))
                waiting, chars = [], 0
                continue
            waiting.append(text)
            chars += len(text)
            if chars > BLOCK_CHARS:
                done += self._encode_block(waiting)
                waiting, chars = [], 0
        return done + (self._encode_block(waiting) if waiting else [])


@lru_cache(maxsize=1)
def word_encoder(definition: str, known_pieces: int = KNOWN_PIECES) -> WordEncoder:
    """The process's encoder for a tokenizer's JSON definition."""
    return WordEncoder(definition, known_pieces)
