"""Pack tokenised documents into fixed-length training sequences with few empty places.

Documents are tokenised where they are read, and only the lengths and checksums of their pieces travel.
Pieces are then dealt out evenly and placed best-fit into a bounded number of open sequences per task.
A sequence's free space is one bit of an integer, so the tightest one that still fits is found with one
shift; when too many sequences are open, the fullest closes first.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.byte_pairs import byte_letters
from orderlens.llm.words import Recent, few_rows, giving_back, kept, text_bytes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"

#: Distinct words, and distinct parts of words, whose ids a process remembers for certain
#: (about 170 bytes each, and for up to twice as many).
REMEMBERED_WORDS, REMEMBERED_PARTS = 150_000, 150_000

#: Other characters than printable ASCII and Latin letters.  Libraries may know different versions of Unicode, but agree on these.
_UNCOMMON = regex.compile(r"[^ -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]")
_WORD_END = b"\xff" * 4


class WordParts:
    """Token ids of words in lower case by way of their parts, as a word and the same word before a comma share one.

    The tokenizer's own pattern splits words, and its model encodes each distinct part once.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str):
        self.tokenize = tokenizer.model.tokenize
        self.split = regex.compile(f"{pattern}| ").findall
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.four_bytes = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]
        self.known = Recent(REMEMBERED_PARTS)

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> WordParts | None:
        """None for a tokenizer that works in another way than by lower case, a pattern and byte-level pairs."""
        found = json.loads(tokenizer.to_str())
        normalizer, splits, model = found["normalizer"] or {}, found["pre_tokenizer"] or {}, found["model"]
        space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        split, letters = splits.get("pretokenizers", [])[:2] if len(splits.get("pretokenizers", [])) == 2 else ({}, {})
        usual = (
            normalizer.get("normalizers") == [{"type": "NFC"}, space, {"type": "Lowercase"}]
            and split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
            and letters.get("type") == "ByteLevel" and not letters["add_prefix_space"] and not letters["use_regex"]
            and model["type"] == "BPE" and not model["dropout"])
        return cls(tokenizer, split["pattern"]["Regex"]) if usual else None

    def encode(self, words: str) -> list[bytes]:
        """Ids of each of the words, which are set apart by one space."""
        parts = self.split(words.lower())
        new = self.known.missing(set(parts))
        for part in new:
            letters = part if part.isascii() else part.encode("utf-8").decode("latin-1").translate(self.letters)
            self.known.found[part] = b"".join([self.four_bytes[token.id] for token in self.tokenize(letters)])
        self.known.found[" "] = _WORD_END
        return b"".join(map(self.known.found.__getitem__, parts)).split(_WORD_END)


class WordEncoder:
    """Token ids of white-space-separated words, each distinct word encoded once.

    Exact for tokenizers that never merge across white space and drop it.  Many new words are encoded in
    one call: by their parts if the tokenizer allows, or else kept apart by one of its special tokens.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder().items()
        special = {t.content: i for i, t in added if t.special}
        self.marks = [mark.encode() for mark in special]
        self.between, self.between_id = next(iter(special.items()), (None, None))
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.parts = WordParts.of(self.tokenizer) if len(special) == len(added) else None
        self.known = Recent(REMEMBERED_WORDS)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for text in texts:
            lower = text.lower()
            # 0xCC begins the accents that may join a letter; there are letters that only join them in lower case
            plain = self.folds_case and b"\xcc" not in text and not any(mark.lower() in lower for mark in self.marks)
            words = (lower if plain else text).split()
            if new := self.known.missing(set(words)):
                self._learn(list(new), plain)
            yield b"".join(map(self.known.found.__getitem__, words))

    def _learn(self, words: list[bytes], plain: bool) -> None:
        if plain and self.parts:
            joined = b" ".join(words).decode("utf-8")
            if _UNCOMMON.search(joined):
                common = [word for word in joined.split(" ") if not _UNCOMMON.search(word)]
                joined = " ".join(common)
                usual = [word.encode("utf-8") for word in common]
                words = list(set(words).difference(usual))
            else:
                usual, words = words, []
            if usual:
                self.known.found.update(zip(usual, self.parts.encode(joined), strict=True))
        apart = [w for w in words if self.between is None or any(mark in w for mark in self.marks)]
        for word in apart:
            ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            self.known.found[word] = np.array(ids, "<u4").tobytes()
        together = words if not apart else list(set(words).difference(apart))
        if not together:
            return
        joined = self.between.join(w.decode("utf-8") for w in together)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(ids == self.between_id), len(ids)) * 4
        data, start = ids.tobytes(), 0
        for word, end in zip(together, ends.tolist(), strict=True):
            self.known.found[word] = data[start:end]
            start = end + 4


def cut_pieces(ids: bytes, max_tokens: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of consecutive pieces of at most ``max_tokens`` 4-byte ids."""
    step = 4 * max_tokens
    for piece, at in enumerate(range(0, len(ids), step)):
        part = ids[at:at + step]
        yield piece, at // 4, len(part) // 4, zlib.crc32(part)


class OpenSequences:
    """A bounded set of sequences that still have room, found by their free space."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free_bits = 0
        self.by_free: dict[int, list[int]] = {}
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free]
        sequence = found.pop()
        if not found:
            del self.by_free[free]
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece: the tightest open sequence that fits it, or else a new one."""
        fits = self.free_bits >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.started
            self.started += 1
        left = free - length
        if left:
            if self.open == self.most_open:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.by_free.setdefault(left, []).append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def document_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = 2048, separator: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every document's ids, which end with ``separator`` (columns :data:`PIECES`).

    A null or empty text is the separator alone.
    """
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("words", zlib.crc32(tokenizer_json.encode("utf-8"))), lambda: WordEncoder(tokenizer_json))
        for batch in (part for whole in batches for part in few_rows(whole)):
            rows = [
                (doc_id, *piece)
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(text_bytes(batch.column(1))), strict=True)
                for piece in cut_pieces(ids + end, max_tokens)
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(giving_back(cut, keeps=True), PIECES)


def pack_documents(docs: DataFrame, tokenizer_json: str, max_tokens: int = 2048, separator: int = 0,
                   most_open: int = 65_536, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``max_tokens`` tokens.

    Returns :data:`PACKED`: the pieces of :func:`document_pieces`, the sequence that holds each and its
    offset there.  Offsets in a sequence are gapless from 0.  Only documents longer than a sequence are
    cut.  Repeated rows are packed once each; an empty table gives no rows; other columns are ignored.

    Each task keeps at most ``most_open`` sequences open and takes its pieces in windows of as many,
    longest first, so memory doesn't grow with the data.
    """
    pieces = document_pieces(docs, tokenizer_json, max_tokens, separator, id_col, text_col)
    dealt = pieces.repartition(F.xxhash64("doc_id", "piece", "ids_crc32"))
    names = [field.name for field in T.StructType.fromDDL(PACKED)]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        sequences = OpenSequences(max_tokens, most_open)

        def placed(window: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(window).sort_by(
                [("length", "descending"), ("ids_crc32", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
            ).combine_chunks().to_batches()[0]
            where = [sequences.place(n) for n in rows.column(3).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([first + s for s, _ in where], pa.int64()),
                 pa.array([at for _, at in where], pa.int64())], names=names)

        window: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if batch.num_rows:
                window.append(batch)
                size += batch.num_rows
            if size >= most_open:
                yield placed(window)
                window, size = [], 0
        if size:
            yield placed(window)

    return dealt.mapInArrow(pack, PACKED)
