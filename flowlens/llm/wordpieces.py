"""Encoding texts with a lower-casing word vocabulary, remembering words that were seen before.

The vocabulary drops white space and never joins characters across it, so a text's ids are the ids
of its white-space separated chunks in order. Words repeat far more often than texts, so each worker
keeps the ids of chunks it has met. New chunks are encoded together by a faster byte-pair encoder
over the same merges; the few that hold anything unusual go to the vocabulary's own tokenizer.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Chunks remembered per Python worker; beyond it the memory starts afresh.
MAX_CHUNKS = 1_200_000
# The vocabulary's own split of a chunk into words, single digits and runs of other characters,
# and the spaces between chunks.
_PARTS = regex.compile(r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python's split() takes these for white space, the vocabulary does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = regex.compile(r"[^\S\x1c-\x1f]+")
# Below this code point, lower-casing needs no context and characters are already composed.
_PLAIN = "ɐ"
_END = "</w>"


class _Numbers(dict):
    """Chunk to number; a new chunk gets the next number and is noted in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with space for ``size`` entries, at least doubled when it has to grow."""
    if size <= len(values):
        return values
    return np.append(values, np.zeros(max(size - len(values), len(values)), values.dtype))


def _bytes_by_letter() -> dict[str, int]:
    """The byte each letter of the vocabulary stands for: printable ones themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordPieces:
    """An encoder for whole texts."""

    def __init__(self, model: bytes):
        self.tokenizer = Tokenizer.from_buffer(model)
        content, letters = json.loads(model)["model"], _bytes_by_letter()

        def as_bytes(token: str) -> bytes:
            word, end = token.removesuffix(_END), token.endswith(_END)
            return bytes(letters[c] for c in word) + b"\0" * end

        # A zero byte marks the end of a word. A word's last byte takes it up before any merge.
        tokens = [bytes([b, 0]) for b in range(256)]
        tokens += [as_bytes("".join(m.split(" ") if isinstance(m, str) else m)) for m in content["merges"]]
        ranks = {t: i for i, t in enumerate(dict.fromkeys(tokens + [bytes([b]) for b in range(256)]))}
        ids = {as_bytes(t): i for t, i in content["vocab"].items() if all(c in letters for c in t.removesuffix(_END))}
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.fast_ids = np.array([ids.get(t, 0) for t in ranks], np.uint32)
        self.space = ranks[b" \0"]
        self._forget()

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def of(model: bytes) -> WordPieces:
        """The worker's encoder for this vocabulary, kept between tasks."""
        return WordPieces(model)

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.bounds = np.zeros(1 << 16, np.int64)  # chunk k has ids[bounds[k]:bounds[k + 1]]

    def _encode_plain(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks and where each chunk's end."""
        found = self.fast.encode_to_numpy("\0".join(_PARTS.findall(" ".join(chunks).lower())) + "\0")
        gaps = found == self.space
        ends = np.append(np.flatnonzero(gaps), len(found)) - np.arange(len(chunks))
        return self.fast_ids[found[~gaps]], ends

    def _learn(self) -> None:
        """Encode the new chunks, in the order of their numbers."""
        new, self.numbers.new = self.numbers.new, []
        text = "".join(new)
        if max(text) < _PLAIN and "<|" not in text and "\0" not in text:
            ids, ends = self._encode_plain(new)
        else:
            plain = [c for c in new if max(c) < _PLAIN and "<|" not in c and "\0" not in c]
            ids, ends = self._encode_plain(plain) if plain else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
            own = dict(zip(plain, np.split(ids, ends[:-1])))
            parts = [own[c] if c in own else np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, np.uint32) for c in new]
            ids, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        known = len(self.numbers) - len(new)
        start = self.bounds[known]
        self.ids = _room(self.ids, start + len(ids))
        self.bounds = _room(self.bounds, len(self.numbers) + 1)
        self.ids[start:start + len(ids)] = ids
        self.bounds[known + 1:len(self.numbers) + 1] = ends + start

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if len(self.numbers) > MAX_CHUNKS:
            self._forget()
        chunks = ([c for c in _SPACES.split(text) if c] if any(c in text for c in _SEPARATORS)
                  else text.split())
        which = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        if self.numbers.new:
            self._learn()
        starts = self.bounds[which]
        lengths = self.bounds[which + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]
