"""Exact token ids for text columns, with each distinct piece of text encoded once per worker.

The byte-pair vocabularies used here are applied within runs of letters, of digits and of other signs, never
across them, so the ids of a text are the ids of its pieces in a row. A worker keeps the ids of pieces it
has met and calls the tokenizers library only for others. Vocabularies that ignore case or white
space, as the first use shows, share pieces that differ only there.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from panelspark.llm.text_arrays import IS_SPACE, Texts, span_hashes

#: A worker remembers up to 2 ** SLOT_BITS pieces, one for each leading part of their hashes, and so many ids.
SLOT_BITS = 21
MAX_IDS = 4_000_000

# Lead bytes of white space outside ASCII, and the controls 0x1C-0x1F, which libraries class differently.
_RARE_LEAD = np.zeros(256, bool)
_RARE_LEAD[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_RARE_SPACES = map(chr, (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_RARE_CODES = np.array(sorted({int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in _RARE_SPACES}))

# Kinds of bytes; those of characters beyond U+00FF may be of any kind.
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
_KIND = np.full(256, SIGN, np.uint8)
_KIND[IS_SPACE] = SPACE
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KIND[0x30:0x3A] = DIGIT
_KIND[0x80:] = OTHER

_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Token ids of texts by a vocabulary file, remembering the ids of pieces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        a, capital, spaced = (self._ids([x])[0] for x in ("a", "A", " a"))
        self.caseless, self.spaceless = a == capital, a == spaced
        slots = 1 << SLOT_BITS
        self.keys, self.at, self.size = np.zeros(slots, np.uint64), np.zeros(slots, np.int32), np.zeros(slots, np.int32)
        self.ids, self.used = np.zeros(MAX_IDS, np.uint32), 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        starts, lengths, text = pieces(texts, self.spaceless)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        keys = span_hashes(texts.data, starts, lengths, fold_case=self.caseless)
        slot = keys >> np.uint64(64 - SLOT_BITS)
        new = np.flatnonzero(self.keys[slot] != keys)
        first, which = np.unique(keys[new], return_index=True, return_inverse=True)[1:]
        first = new[first]
        raw = texts.data.tobytes()
        found = self._ids([raw[a : a + n].decode() for a, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)])
        size_found = np.fromiter(map(len, found), np.int64, len(found))
        at_found = self._room(int(size_found.sum())) + np.cumsum(size_found) - size_found
        self.ids[self.used : self.used + int(size_found.sum())] = np.fromiter(chain.from_iterable(found), np.uint32)
        self.used += int(size_found.sum())
        at, size = self.at[slot].astype(np.int64), self.size[slot].astype(np.int64)
        at[new], size[new] = at_found[which], size_found[which]
        self.keys[slot[first]], self.at[slot[first]], self.size[slot[first]] = keys[first], at_found, size_found
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(at - (ends - size), size)]
        return ids, np.bincount(text, size, len(texts)).astype(np.int64)

    def _room(self, n: int) -> int:
        """Where the next ``n`` ids go; ids of pieces that others have replaced make room if need be."""
        if self.used + n > len(self.ids):
            begins = np.cumsum(self.size, dtype=np.int64) - self.size
            live = self.ids[np.arange(self.size.sum()) + np.repeat(self.at - begins, self.size)]
            self.at, self.used = begins.astype(np.int32), len(live)
            self.ids = np.concatenate((live, np.zeros(max(n, MAX_IDS - len(live)) + MAX_IDS // 4, np.uint32)))
        return self.used


def pieces(texts: Texts, spaceless: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of pieces that can be encoded alone, and the text of each.

    A piece is a run of letters, digits or signs with the white space before it, or without any if ``spaceless``.
    A lone apostrophe belongs to the letters behind it, as in "it's". A word with characters beyond U+00FF is
    one piece, and so is a text that holds white space outside ASCII.
    """
    data, offsets = texts.data, texts.offsets
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins_text = offsets[:-1][np.diff(offsets) > 0]
    kind = _KIND[data]
    latin = np.flatnonzero(data == 0xC3)  # leads U+00C0 to U+00FF, which are letters but for two signs
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kind[latin] = kind[latin + 1] = LETTER
    before = np.concatenate((kind[:1], kind[:-1]))
    before[begins_text] = SPACE
    begins = kind != before
    if not spaceless:
        begins &= before != SPACE
    quote = np.flatnonzero(data[:-1] == 0x27)
    quote = quote[(before[quote] != SIGN) & (kind[quote + 1] == LETTER)]
    begins[quote + 1] = False
    begins[begins_text] = True
    starts = np.flatnonzero(begins)
    other = np.flatnonzero(kind == OTHER)
    if len(other):
        words = np.flatnonzero((kind != SPACE) & (before == SPACE))
        whole = np.zeros(len(words) + 1, bool)
        whole[np.searchsorted(words, other, "right") - 1] = True
        word = np.searchsorted(words, starts, "right") - 1  # -1 before the first word
        starts = starts[~whole[word] | (starts == words[word]) | (kind[starts] == SPACE)]
    text = np.searchsorted(offsets, starts, "right") - 1
    odd = np.zeros(len(texts), bool)
    lead = np.flatnonzero(_RARE_LEAD[data])
    if len(lead):
        tail = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.int64)
        a, b, c = tail[lead], tail[lead + 1], tail[lead + 2]
        code = np.where(a < 0x80, a << 16, np.where(a < 0xE0, a << 16 | b << 8, a << 16 | b << 8 | c))
        odd[np.searchsorted(offsets, lead[np.isin(code, _RARE_CODES)], "right") - 1] = True
        keep = ~odd[text] | (starts == offsets[text])
        starts, text = starts[keep], text[keep]
    lengths = np.diff(np.concatenate((starts, [len(data)])))
    if spaceless:
        keep = (kind[starts] != SPACE) | odd[text]
        starts, lengths, text = starts[keep], lengths[keep], text[keep]
    return starts, lengths, text


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary file, shared by its tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
