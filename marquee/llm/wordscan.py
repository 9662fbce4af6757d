"""One pass over UTF-8 bytes that counts words, capitals, code points and symbols.

A transducer with two states, between words and inside one, reads the bytes of a
batch of texts.  Two tables drive it: one gives the class of a byte, one the
actions for a state and a class.  The state after a byte depends on that byte
alone, so numpy looks up all steps at once.  Where a word ends, its span goes into
a hash table whose entries are compared byte by byte, so the distinct words of a
text are counted exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash

# A byte that UTF-8 never uses parts the texts of a batch.
BREAK = 0xFF
_SPACE, _BREAK, _LETTER, _CAPITAL, _SYMBOL, _INNER = range(6)
SYMBOLS = b"#$%&*|"

START, END, POINT, CAPITAL, SYMBOL = (1 << i for i in range(5))
# Words of up to this many bytes are hashed and compared in steps of eight bytes, longer ones singly.
_SHORT = 64


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _LETTER, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = _SPACE
    classes[ord("A"):ord("Z") + 1] = _CAPITAL
    classes[list(SYMBOLS)] = _SYMBOL
    classes[0x80:0xC0] = _INNER  # the second and later bytes of a code point
    classes[BREAK] = _BREAK
    return classes


def _actions() -> np.ndarray:
    """What to do for ``[class of the byte before, class of this byte]``; the former is the state."""
    actions = np.zeros((6, 6), np.uint8)
    actions[:, _SPACE] = POINT
    actions[:, [_LETTER, _CAPITAL, _SYMBOL]] = POINT
    actions[:, _CAPITAL] |= CAPITAL
    actions[:, _SYMBOL] |= SYMBOL
    between, inside = [_SPACE, _BREAK], [_LETTER, _CAPITAL, _SYMBOL, _INNER]
    actions[np.ix_(between, inside)] |= START
    actions[np.ix_(inside, between)] |= END
    return actions


CLASSES, ACTIONS = _byte_classes(), _actions()


class _Spans:
    """Words of a byte array by start and length, with eight bytes at a time as a number."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.data, self.start, self.length = data, start, length

    def _eight(self, words: np.ndarray, at: int) -> np.ndarray:
        """Bytes ``at`` to ``at + 8`` of each word, zero beyond its end."""
        left = np.minimum(self.length[words] - at, 8).astype(np.uint64)
        return self.eights[self.start[words] + at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - left * np.uint64(8)))

    def text(self, word: int) -> bytes:
        return self.data[self.start[word]:self.start[word] + self.length[word]].tobytes()

    def hashes(self, seed: np.ndarray) -> np.ndarray:
        """A hash of each word that also depends on its ``seed``."""
        out = seed.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + self.length.astype(np.uint64)
        words = np.flatnonzero(self.length <= _SHORT)
        for at in range(0, _SHORT, 8):
            words = words[self.length[words] > at]
            mixed = (out[words] ^ self._eight(words, at)) * np.uint64(0xFF51AFD7ED558CCD)
            out[words] = mixed ^ (mixed >> np.uint64(32))
        for word in np.flatnonzero(self.length > _SHORT):
            out[word] ^= np.uint64(xxhash.xxh3_64_intdigest(self.text(word)))
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` have the same bytes, pair by pair."""
        same = self.length[a] == self.length[b]
        pairs = np.flatnonzero(same & (self.length[a] <= _SHORT))
        for at in range(0, _SHORT, 8):
            pairs = pairs[self.length[a[pairs]] > at]
            differ = self._eight(a[pairs], at) != self._eight(b[pairs], at)
            same[pairs[differ]] = False
            pairs = pairs[~differ]
        for pair in np.flatnonzero(same & (self.length[a] > _SHORT)):
            same[pair] = self.text(a[pair]) == self.text(b[pair])
        return same


def _first_of_each(spans: _Spans, text: np.ndarray) -> np.ndarray:
    """One word for each distinct pair of text and bytes, by inserting all words into a hash table.

    All words take a step at once: to a free slot, or on from a slot that holds another word.
    Equal words have equal hashes and move together, so only one of them gets a slot.
    """
    slots = 1 << max(1, 2 * len(text)).bit_length()
    table = np.full(slots, -1, np.int64)
    at = (spans.hashes(text) >> np.uint64(8)).astype(np.int64) & (slots - 1)
    words = np.arange(len(text))
    while len(words):
        free = table[at] < 0
        table[at[free]] = words[free]
        held = table[at]
        done = held == words
        other = np.flatnonzero(~done)
        done[other] = (text[held[other]] == text[words[other]]) & spans.equal(held[other], words[other])
        words, at = words[~done], (at[~done] + 1) & (slots - 1)
    return table[table >= 0]


def scan(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts for each text: words, distinct words, capitals A-Z, code points and symbols."""
    mark = bytes([BREAK])
    data = np.frombuffer(mark + b"".join(t + mark for t in texts), np.uint8)
    classes = CLASSES[data]
    actions = ACTIONS[classes[:-1], classes[1:]]
    ends = np.cumsum([len(t) + 1 for t in texts])

    def count(action: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(actions & action), ends), prepend=0)

    start = np.flatnonzero(actions & START) + 1
    length = np.flatnonzero(actions & END) + 1 - start
    text = np.searchsorted(ends, start, side="left")
    distinct = _first_of_each(_Spans(data, start, length), text)
    return {"n_words": np.bincount(text, minlength=len(texts)), "n_distinct": np.bincount(text[distinct], minlength=len(texts)),
            "n_capitals": count(CAPITAL), "n_points": count(POINT), "n_symbols": count(SYMBOL)}
