"""Words of texts as bytes and as 64-bit hashes.

A word is a run of bytes other than the ASCII white-space characters (space, tab, line feed, vertical
tab, form feed, carriage return), which is what ``bytes.split`` yields.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash


def text_bytes(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def few_rows(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that only a few texts are unpacked into Python objects at a time."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of words.  Finding one takes less time than looking it up among many that were seen before."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Recent:
    """What was ``found`` out about words.  With over ``most`` of them, those that weren't used lately are forgotten."""

    def __init__(self, most: int):
        self.most = most
        self.found: dict[Hashable, bytes] = {}
        self.older: dict[Hashable, bytes] = {}

    def missing(self, words: set[Hashable]) -> set[Hashable]:
        """Those of the words that have to be found out about; the others stay until the next call at least."""
        if len(self.found) > self.most:
            self.older, self.found = self.found, {}
        new = words.difference(self.found)
        again = {word: self.older[word] for word in new if word in self.older}
        self.found |= again
        return new.difference(again)


_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """What tasks of one kind leave to the next in the same Python process; one thing at a time is kept."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def giving_back(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], keeps: bool = False) -> Callable:
    """A function for ``mapInArrow`` that leaves no memory behind when its task ends, but for what it has :func:`kept`.

    Spark keeps Python processes for later tasks, and what a process has freed counts against the executor until
    it is given back to the machine.
    """
    @wraps(run)
    def run_and_give_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not keeps:
            _kept.clear()
        try:
            yield from run(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return run_and_give_back


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (a one-to-one finaliser)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes; position i covers words i to i + size - 1."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    found = np.zeros(count, np.uint64)
    for k in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
        if k % 8 == 7:
            found = mix(found)
    return mix(found)
