"""Rearrange texts for fill-in-the-middle training: a model sees both ends and writes what lies between.

A text is cut in two places that lie between words, into a prefix, a middle and a suffix.  The cuts are found
without splitting the text: its UTF-8 bytes are read eight at a time as 64-bit numbers, in which the bytes that
end a unit are marked with a few additions and bit operations.  Marks are counted per number, so a running
total tells which number holds a wanted cut, and dropping its lowest marks one by one tells the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import few_rows

REARRANGED = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"

_EACH = np.uint64(0x0101010101010101)
_HIGH = _EACH * np.uint64(0x80)


def _white_space(numbers: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or lies between tab (9) and carriage return (13)."""
    low = numbers & ~_HIGH
    from_tab = low + _EACH * np.uint64(0x80 - 9)
    past_return = low + _EACH * np.uint64(0x80 - 14)
    no_space = (low ^ _EACH * np.uint64(32)) + _EACH * np.uint64(0x7F)
    return ((from_tab & ~past_return) | ~no_space) & ~numbers & _HIGH


class UnitEnds:
    """Where units end in texts that lie one after another in a buffer; a unit is white space and a word.

    White space at the end of a text is a unit of its own.  ``starts`` has each text's first byte and, at its
    end, the length of the buffer.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        padded = np.full(len(data) // 8 * 8 + 16, 32, np.uint8)
        padded[:len(data)] = data
        spaces = _white_space(padded.view("<u8"))
        before_space = spaces >> np.uint64(8)
        before_space[:-1] |= spaces[1:] << np.uint64(56)
        self.marks = ~spaces & before_space & _HIGH
        last = (starts[1:] - 1)[starts[1:] > starts[:-1]]
        np.bitwise_or.at(self.marks, last >> 3, np.uint64(0x80) << ((last & 7) * 8).astype(np.uint64))
        self.upto = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def count_before(self, at: np.ndarray) -> np.ndarray:
        """How many units end before each byte."""
        number = at >> 3
        below = (np.uint64(1) << ((at & 7) * 8).astype(np.uint64)) - np.uint64(1)
        inside = np.bitwise_count(self.marks[number] & below).astype(np.int64)
        return np.where(number > 0, self.upto[number - 1], 0) + inside

    def end_of(self, unit: np.ndarray) -> np.ndarray:
        """The byte after each unit; units count from 1 over the whole buffer."""
        number = np.searchsorted(self.upto, unit)
        marks = self.marks[number]
        left = unit - np.where(number > 0, self.upto[number - 1], 0)
        for _ in range(7):
            marks = np.where(left > 1, marks & (marks - np.uint64(1)), marks)
            left = left - 1
        lowest = marks & (~marks + np.uint64(1))
        return number * 8 + (np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) >> 3) + 1


def random_numbers(seed: int, ids: list[int | None]) -> np.ndarray:
    """Four 32-bit numbers for each id, from the SHA-256 of ``seed:id``; a null id counts as empty text."""
    digests = b"".join(
        hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   marks: tuple[str, str, str] = ("<P>", "<S>", "<M>"), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rearrange about ``percent`` of the texts, drawn by their ids (columns :data:`REARRANGED`).

    ``marks`` stand before the prefix, the suffix and the middle.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain`` for a text that stays as it is; ``suffix_first_percent`` of the
    rearranged ones are ``spm``.  Empty texts and those that hold a mark are always plain.  A null text is taken
    as empty; a null id draws like any other.  Repeated rows give equal rows, other columns are ignored, and an
    empty table gives an empty one.
    """
    before_prefix, before_suffix, before_middle = (mark.encode() for mark in marks)

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole)):
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
            starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            buffer = texts.buffers()[2]
            held = np.frombuffer(buffer, np.uint8)[starts[0]:starts[-1]] if buffer else np.empty(0, np.uint8)
            starts = starts - starts[0]
            ends = UnitEnds(held, starts)
            first = ends.count_before(starts)
            units = np.diff(first)
            draws = random_numbers(seed, batch.column(0).to_pylist())
            cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
            bytes_to = np.where(cuts > 0, ends.end_of(np.maximum(first[:-1, None] + cuts, 1)), starts[:-1, None])
            whole, rows = held.tobytes(), []
            for start, end, (one, two), (_, _, chance, order) in zip(
                    starts[:-1].tolist(), starts[1:].tolist(), bytes_to.tolist(), draws.tolist(), strict=True):
                text = whole[start:end]
                if not text or chance % 100 >= percent or any(
                        mark in text for mark in (before_prefix, before_suffix, before_middle)):
                    rows.append(("plain", None, None, text))
                    continue
                prefix, middle, suffix = whole[start:one], whole[one:two], whole[two:end]
                ends_first = order % 100 < suffix_first_percent
                output = [before_prefix, prefix, before_suffix, suffix]
                output = output[2:] + output[:2] if ends_first else output
                rows.append(("spm" if ends_first else "psm", len(prefix.decode()), len(middle.decode()),
                             b"".join((*output, before_middle, middle))))
            form, prefixes, middles, outputs = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(units, pa.int64()), pa.array(form), pa.array(prefixes, pa.int64()),
                 pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(rearrange, REARRANGED)


def in_reading_order(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that :func:`fill_in_middle` made an output from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
