"""Encode texts as token ids of a byte-level byte-pair tokenizer, and decode ids to text.

Byte-pair encoding is local: every stretch of tokens in an encoding is also the encoding of the bytes it covers.
So the encoding of a word's first bytes is known from its last token and the encoding of the bytes before that
token, and a last token is right exactly if no merge would have crossed the border to the token before it.

New words are therefore put into a trie and visited depth-first, and each node takes its last token from the
nodes above it.  What words have in common at their beginning is encoded once.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.words import Recent, few_rows, giving_back, kept

#: How byte-level tokenizers of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts of the first 256 characters alone, whose kinds are listed, which is faster to look up.
_LETTER, _NUMBER, _SPACE = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_WORDS = (rf" ?[{_LETTER}]+| ?[{_NUMBER}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{_LETTER}{_NUMBER}{_SPACE}]+"
               rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BEYOND_LATIN = re.compile(r"[^\x00-\xff]")

#: Distinct words that a process remembers for certain, and pairs of tokens before it starts afresh (about 200 bytes each).
REMEMBERED = 250_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter to byte.

    Printable bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Merges:
    """The tokens and merges of a tokenizer file, and which tokens can follow each other in an encoding."""

    def __init__(self, tokenizer_json: str):
        found = json.loads(tokenizer_json)
        model, splits = found["model"], found["pre_tokenizer"]
        plain = not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        if splits["type"] != "ByteLevel" or splits["add_prefix_space"] or not splits["use_regex"] or found["normalizer"] or not plain:
            raise ValueError("not a plain byte-level tokenizer")
        letters = byte_letters()
        self.bytes_of = {i: bytes(map(letters.__getitem__, token)) for token, i in model["vocab"].items()}
        if any(t[k] for t in found["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must match exactly")
        self.added = {t["content"]: t["id"] for t in found["added_tokens"]}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        vocabulary = model["vocab"]
        #: (left token, right token) -> (rank, merged token), and back.
        self.merged = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.parts = {token: (*pair, rank) for pair, (rank, token) in self.merged.items()}
        if len(self.parts) != len(self.merged):
            raise ValueError("two merges make the same token")
        if not set(letters) <= set(vocabulary):
            raise ValueError("some bytes have no token")
        self.crossings = Crossings(self)

    @cached_property
    def beginnings(self) -> dict[bytes, int | None]:
        """Every beginning of a token's bytes -> the token it is, or None where it is just a beginning."""
        found = {text[:k]: None for text in self.bytes_of.values() for k in range(1, len(text))}
        return found | {text: token for token, text in self.bytes_of.items() if self._whole(token)}

    def _whole(self, token: int) -> bool:
        """Whether a token's own bytes encode to just that token."""
        if token not in self.parts:
            return True
        left, right, _ = self.parts[token]
        return self.crossing(left, right) == token

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one side of a token as merges build it up, each with the rank at which it grows."""
        grown: list[tuple[int, float]] = []
        rank = float("inf")
        while True:
            grown.append((token, rank))
            if token not in self.parts:
                return grown[::-1]
            rank = self.parts[token][2]
            token = self.parts[token][side]

    def crossing(self, left: int, right: int) -> int | None:
        """The token that merging the bytes of both tokens first makes across their border, if any."""
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = lefts[i], rights[j]
            rank, token = self.merged.get((a, b), (float("inf"), None))
            if token is not None and rank < a_grows and rank <= b_grows:
                return token
            if a_grows == b_grows == float("inf"):
                return None
            if a_grows <= b_grows:
                i += 1
            else:
                j += 1


class Crossings(dict):
    """What :meth:`Merges.crossing` says of pairs of tokens, remembered; None where one can follow the other."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, pair: tuple[int, int]) -> int | None:
        if len(self) > REMEMBERED:
            self.clear()
        self[pair] = token = self.merges.crossing(*pair)
        return token


class Ending(dict):
    """The longest end of the bytes read so far that begins a token, and by the next byte the ending after it.

    There are at most as many as :attr:`Merges.beginnings`, and each is made when it is first met.
    """

    __slots__ = ("made", "merges", "text", "tokens")

    def __init__(self, merges: Merges, text: bytes = b"", made: dict[bytes, Ending] | None = None):
        super().__init__()
        self.merges, self.text, self.made = merges, text, {} if made is None else made
        ends = ((len(text) - at, merges.beginnings.get(text[at:])) for at in range(len(text)))
        #: (length, token) of all tokens that may come last, longest first.
        self.tokens = tuple((length, token) for length, token in ends if token is not None)

    def __missing__(self, byte: int) -> Ending:
        text = self.text + bytes((byte,))
        while text not in self.merges.beginnings:
            text = text[1:]
        if text not in self.made:
            self.made[text] = Ending(self.merges, text, self.made)
        self[byte] = found = self.made[text]
        return found


def trie(words: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """The branches of a trie of words, depth-first: each word with the depth at which it leaves the one before."""
    before = b""
    for word in sorted(words):
        most = min(len(before), len(word))
        differing = int.from_bytes(before[:most]) ^ int.from_bytes(word[:most])
        yield most - (differing.bit_length() + 7) // 8, word
        before = word


class Encoder:
    """Token ids of texts; every distinct word is encoded once, as long as it is remembered."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.merges = Merges(tokenizer_json)
        self.nothing_read = Ending(self.merges)
        self.split_exactly = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.pattern, self.latin_pattern = regex.compile(WORDS), re.compile(LATIN_WORDS)
        self.added = regex.compile("(" + "|".join(map(regex.escape, self.merges.added)) + ")") if self.merges.added else None
        self.four_bytes = {i: i.to_bytes(4, "little") for i in (*self.merges.bytes_of, *self.merges.added.values())}
        #: The ids of words and of added tokens.
        self.known = Recent(REMEMBERED)
        #: Characters that the pattern and the tokenizer take for the same kind, and those that they don't.
        self.agreed, self.disputed = set(map(chr, range(128))), set()

    def _words(self, text: str) -> list[str]:
        """The words of a text without added tokens.

        Libraries know different versions of Unicode.  A text with a character that the pattern takes for
        another kind than the tokenizer does is split by the tokenizer itself, which is slower.
        """
        if text.isascii() or not _BEYOND_LATIN.search(text):
            return self.latin_pattern.findall(text)
        if not self.agreed.issuperset(text):
            for char in set(text) - self.agreed - self.disputed:
                sample = f"a{char}1{char}.{char} {char}"
                same = self.pattern.findall(sample) == [sample[a:b] for _, (a, b) in self.split_exactly(sample)]
                (self.agreed if same else self.disputed).add(char)
            if not self.disputed.isdisjoint(text):
                return [text[a:b] for _, (a, b) in self.split_exactly(text)]
        return self.pattern.findall(text)

    def _learn(self, words: Iterable[str]) -> None:
        crossings, four_bytes = self.merges.crossings, self.four_bytes
        tokens, borders, endings = [0], [0], [self.nothing_read]  # of each node on the way to the current one
        for shared, word in trie(word.encode() for word in words):
            del tokens[shared + 1:], borders[shared + 1:], endings[shared + 1:]
            ending = endings[-1]
            for depth, byte in enumerate(word[shared:], shared + 1):
                ending = ending[byte]
                for length, token in ending.tokens:
                    border = depth - length
                    if not border or crossings[tokens[border], token] is None:
                        break
                tokens.append(token)
                borders.append(border)
                endings.append(ending)
            ids, at = [], len(word)
            while at:
                ids.append(four_bytes[tokens[at]])
                at = borders[at]
            ids.reverse()
            self.known.found[word.decode()] = b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        split = []
        for text in texts:
            # With a group in the pattern, every second piece is an added token.
            pieces = self.added.split(text) if self.added else [text]
            split.append([word for k, piece in enumerate(pieces)
                          for word in ([self.merges.added[piece]] if k % 2 else self._words(piece))])
        new = self.known.missing(set().union(*split))
        self.known.found |= {i: self.four_bytes[i] for i in self.merges.added.values()}
        self._learn(new.difference(self.merges.added.values()))
        return [b"".join(map(self.known.found.__getitem__, words)) for words in split]


def _encoder(tokenizer_json: str) -> Encoder:
    return kept(("byte pairs", zlib.crc32(tokenizer_json.encode("utf-8"))), lambda: Encoder(tokenizer_json))


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's token ids, without tokens that the tokenizer adds around a text (columns doc_id, ids).

    The names of added tokens in a text become those tokens.  Null and empty texts have no ids (an empty array);
    null ids of documents stay null, repeated rows give equal rows, other columns are ignored and an empty table
    gives an empty one.  A text is encoded whole, however long it is.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in (part for whole in batches for part in few_rows(whole, 1000)):
            found = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(giving_back(encode, keeps=True), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The rows with a text in place of its ids, added tokens by name; null ids give a null text.

    Bytes that are no UTF-8, as where ids were cut, become replacement characters.  Other columns stay, but one
    that has the text's name is dropped.
    """
    rows = encoded.select(*(F.col(f"`{name}`") for name in encoded.columns if name not in (ids_col, text_col)), ids_col)
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(text_col, T.StringType())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _encoder(tokenizer_json).merges
        bytes_of = merges.bytes_of | {i: name.encode() for name, i in merges.added.items()}
        for batch in (part for whole in batches for part in few_rows(whole, 250)):
            *others, ids = batch.columns
            pieces = list(map(bytes_of.__getitem__, ids.flatten().tolist()))
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)).tolist()
            texts = [b"".join(pieces[start:end]).decode("utf-8", "replace") if there else None
                     for start, end, there in zip([0, *ends], ends, ids.is_valid().tolist())]
            yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(giving_back(decode, keeps=True), schema)
