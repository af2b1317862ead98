"""Whole texts as parts that subword tokenizers treat apart, each distinct one encoded only once.

Subword tokenizers never join a word to the white space after it, and many not to the
signs after it. A text can therefore be cut there, its parts encoded one by one, and the
ids put together again: the result is the same as for the whole text. Most parts are words
met before, so the tokenizer itself sees few of them. Many texts are cut at once, on their bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text cut and encoded at once, more only if a single text has more.
AT_ONCE = 1 << 21
#: Parts remembered before the memory is emptied, and new ones that a tokenizer is given together.
REMEMBERED, TOGETHER = 1 << 20, 1 << 7
#: White space at which texts are cut.
BREAKS = b"\t\n\r "
#: ASCII signs, and letters and digits of Latin script, after which a sign begins a new part.
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɿ"
#: The other white space of Unicode in UTF-8, as numbers of two and three bytes.
_WHITE_2 = [0xC285, 0xC2A0]
_WHITE_3 = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
_IS_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several spans, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run of values; ``starts`` has one more number, where the last run ends."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[starts])


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables whose ``text`` has about ``size`` bytes, or more if one text has."""
    held, total = [], 0
    for batch in batches:
        first, ends = 0, np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
        while first < len(ends):
            before = int(ends[first - 1]) if first else 0
            last = min(int(np.searchsorted(ends, before + size - total)) + 1, len(ends))
            held.append(batch.slice(first, last - first))
            first, total = last, total + int(ends[last - 1]) - before
            if total >= size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def large_texts(column: pa.ChunkedArray) -> pa.LargeStringArray:
    """A column of texts as one array."""
    return pa.chunked_array(column.cast(pa.large_string()).chunks, pa.large_string()).combine_chunks()


def text_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts start and the last one ends, and the bytes of all."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return ends - ends[0], np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]


def texts_of(ends: np.ndarray, data: np.ndarray) -> pa.LargeStringArray:
    """Texts that stand one after the other in ``data``."""
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(np.ascontiguousarray(ends, np.int64)), pa.py_buffer(data))


@dataclass(frozen=True)
class Parts:
    """The distinct parts of some texts, the number of each part in turn, and where the parts of each text start."""

    distinct: pa.LargeStringArray
    number: np.ndarray
    starts: np.ndarray


def cut(texts: pa.LargeStringArray, breaks: bytes = BREAKS, signs: bytes = SIGNS, special: Sequence[str] = ()) -> Parts:
    """Cut texts before white space that follows a word, and before signs that follow Latin letters or digits.

    ``special`` are strings that the tokenizer finds before it looks at words; each is a part.
    """
    offsets, data = text_buffers(texts)
    opens = np.zeros(256, bool)
    opens[list(breaks + signs)] = True
    at = np.flatnonzero(opens[data])
    last = data[at - 1]
    two = (data[at - 2].astype(np.int32) << 8) | last
    sign = np.isin(data[at], list(signs))
    word = (two >= 0xC380) & (two < 0xCA00) & (two != 0xC397) & (two != 0xC3B7) & (last >= 0x80)
    white = last <= 0x20
    beyond = np.flatnonzero(last >= 0x80)
    three = (data[at[beyond] - 3].astype(np.int32) << 16) | two[beyond]
    white[beyond] = np.isin(two[beyond], _WHITE_2) | np.isin(three, _WHITE_3)
    starts = np.zeros(len(data) + 1, bool)
    starts[at[np.where(sign, word | _IS_ALNUM[last], ~white)]] = True
    starts[offsets] = True
    if special:
        names = re.compile(b"|".join(re.escape(s.encode()) for s in special))
        if names.search(data):
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for found in names.finditer(data, start, end):
                    starts[found.start() : found.end()] = False
                    starts[[found.start(), found.end()]] = True
    ends = np.flatnonzero(starts)
    parts = texts_of(ends, data).dictionary_encode()
    return Parts(parts.dictionary, parts.indices.to_numpy(), np.searchsorted(ends, offsets))


class PartCodes:
    """Maps texts to token ids, and remembers the ids of their parts.

    ``encode`` gives the ids of several parts, one after the other, and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[Sequence[int], Sequence[int]]], special: Sequence[str] = ()):
        self._encode, self._special = encode, special
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._sizes = array("i"), array("q")

    def ids(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of whole texts, one after the other, and how many each has."""
        parts = cut(texts, special=self._special)
        names = parts.distinct.to_pylist()
        new = [name for name in names if name not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._forget()
            new = names
        for first in range(0, len(new), TOGETHER):
            ids, sizes = self._encode(new[first : first + TOGETHER])
            self._ids.extend(ids)
            self._sizes.extend(sizes)
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        number = np.fromiter(map(self._known.__getitem__, names), np.int64, len(names))[parts.number]
        sizes = np.array(self._sizes, np.int64)
        starts = (np.cumsum(sizes) - sizes)[number]
        return np.array(self._ids, np.int32)[spans(starts, sizes[number])], sums(sizes[number], parts.starts)
