"""Remove passages that occur more than once in a corpus, by factoring texts against all indexed texts.

Every run of ``window`` words has an anchor: the smallest hash among its short phrases.  Equal runs have
equal anchors, and neighbouring runs mostly share one, so a text needs an entry in the index only every
dozen words or so.  The index deals its entries out in blocks by phrase.  A text's entry that the index
holds again together with all words of its runs is the inside of a factor: everything there is repeated.  Where
only the phrase is repeated a factor may begin or end, and the runs there are compared one by one.  The
answer is exact: a word goes if and only if a repeated run covers it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.small_tables import stored
from orderlens.llm.words import few_rows, giving_back, mix, shingle_hashes, word_hashes

PHRASE = 8
_WORDS_AT_ONCE = 16_384
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


class Runs:
    """Hashes of any stretch of a text's words, in constant time for each."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words), _BASE, np.uint64)
        powers[:1] = 1
        self.sums = np.append(np.uint64(0), np.cumsum(mix(words) * np.cumprod(powers), dtype=np.uint64))
        back = np.full(len(words) + 1, _UNBASE, np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` consecutive values, the first of equal ones; by their high halves.

    Minima run forwards and backwards through blocks of ``width``; every stretch is the end of one block
    and the beginning of the next.
    """
    count = len(values) - width + 1
    placed = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    placed[:len(values)] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    blocks = placed.reshape(-1, width)
    onwards = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[:count], onwards[width - 1:width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(words: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor phrase's hash, first run, last run) of each stretch of runs with one anchor.

    The words are those of several texts in a row, of the given sizes.  No run reaches into the next text.
    """
    phrases = shingle_hashes(words, PHRASE)
    within = window - PHRASE + 1
    if len(phrases) < within:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    at = first_smallest(phrases, within)
    runs = np.flatnonzero(np.arange(len(at)) + window <= np.repeat(np.cumsum(sizes), sizes)[:len(at)])
    at = at[runs]
    change = np.flatnonzero(np.diff(at, prepend=-1))
    return phrases[at[change]], runs[change], runs[np.append(change[1:], len(at))[:len(change)] - 1]


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8").split())


def _several(texts: Iterable[tuple[int, str | None]]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Rows and words of a few texts at a time: of so many that they have about as many words as are handled at once."""
    rows, words, size = [], [], 0
    for row, text in texts:
        rows.append(row)
        words.append(_words(text))
        size += len(words[-1])
        if size >= _WORDS_AT_ONCE:
            yield np.array(rows), words
            rows, words, size = [], [], 0
    if rows:
        yield np.array(rows), words


def index_entries(texts: DataFrame, window: int) -> DataFrame:
    """(row, first, last, phrase, whole) of columns (row, text): one entry for each anchor of each text."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _several((row.as_py(), text.as_py()) for batch in batches for row, text in zip(*batch.columns, strict=True)):
            words, sizes = np.concatenate(found), np.array([len(w) for w in found])
            phrase, first, last = anchors(words, sizes, window)
            ends = np.cumsum(sizes)
            text = np.searchsorted(ends, first, side="right")
            start = (ends - sizes)[text]
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[text]), pa.array((first - start).astype(np.int32)), pa.array((last - start).astype(np.int32)),
                pa.array(phrase.view(np.int64)), pa.array(Runs(words).hashes(first, last + window).view(np.int64))],
                names=["row", "first", "last", "phrase", "whole"])

    return texts.mapInArrow(giving_back(index), "row long, first int, last int, phrase long, whole long")


def _packed(docs: DataFrame, text_col: str) -> DataFrame:
    """The same rows with the text compressed, for cheaper shuffles."""
    place = docs.columns.index(text_col)
    schema = T.StructType([T.StructField(f.name, T.BinaryType() if k == place else f.dataType) for k, f in enumerate(docs.schema)])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in (part for whole in batches for part in few_rows(whole)):
            texts = [None if (text := value.as_py()) is None else compress(text.encode("utf-8")) for value in batch.column(place)]
            columns = batch.columns
            columns[place] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(giving_back(pack), schema)


def _unpacked(values: pa.Array) -> Iterator[str | None]:
    decompress = zstandard.ZstdDecompressor().decompress
    for value in values:
        yield None if (data := value.as_py()) is None else decompress(data).decode("utf-8")


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """(row, spans) of columns (row, text): the [first, last] starts of repeated runs in each text that has any."""
    entries = index_entries(docs, window)
    phrases = entries.groupBy("phrase").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("phrase")
    again = stored(entries.join(phrases, "phrase"))
    # one entry stands for all that are equal as a whole; only phrases with several such need a closer look
    wholes = again.groupBy("phrase", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "first", "last")).alias("entry"))
    mixed = wholes.groupBy("phrase").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("phrase")
    looked_at = (wholes.join(mixed, "phrase").groupBy("entry.row")
                 .agg(F.collect_list(F.struct("entry.first", "entry.last", (F.col("copies") > 1).alias("inside"))).alias("edges")))

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole, 20)):
            found = []
            for row, text, edges in zip(batch.column(0).to_pylist(), _unpacked(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                starts = np.concatenate([np.arange(e["first"], e["last"] + 1, dtype=np.int32) for e in edges])
                inside = np.repeat([e["inside"] for e in edges], [e["last"] - e["first"] + 1 for e in edges])
                words = (text or "").encode("utf-8").split()
                compared = np.flatnonzero(covered(len(words), edges, window))
                hashes = np.zeros(len(words), np.uint64)
                hashes[compared] = word_hashes([words[k] for k in compared.tolist()])
                found.append((Runs(hashes).hashes(starts, starts + window).view(np.int64), np.full(len(starts), row), starts, inside))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], names=["run", "row", "start", "inside"])

    edge_runs = stored(
        _packed(docs, "text").join(looked_at, "row").select("row", "text", "edges")
        .mapInArrow(giving_back(runs), "run long, row long, start int, inside boolean"))
    places = F.xxhash64("row", "start")  # equal rows have equal places and count once
    repeated = edge_runs.groupBy("run").agg(F.min(places).alias("one"), F.max(places).alias("other")).where("one <> other").select("run")
    edges = edge_runs.where("not inside").join(repeated, "run").select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    insides = again.join(wholes.where("copies > 1").select("phrase", "whole"), ["phrase", "whole"]).select("row", "first", "last")
    return edges.union(insides).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def covered(size: int, spans: list[dict[str, int]], window: int) -> np.ndarray:
    """Which of ``size`` words lie in a run that starts in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, [s["first"] for s in spans], 1)
    np.add.at(change, [s["last"] + window for s in spans], -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 35, reflow: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, the text without repeated passages, and the columns n_words and n_removed.

    A word is removed if it lies in ``window`` consecutive words that also start anywhere else, in the same
    text or another.  The words left are joined by one space; ``reflow`` says whether that also goes for a
    document that loses none, which otherwise stays as it is.  A null text becomes empty.  Of repeated rows every one loses its passages.  Columns of ``docs`` named
    n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    spans = repeated_runs(keyed.select(F.col("_row").alias("row"), F.col(text_col).alias("text")), window)
    place = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole)):
            texts, sizes, removed = [], [], []
            for text, found in zip(_unpacked(batch.column(place)), batch.columns[-1].to_pylist(), strict=True):
                words = (text or "").encode("utf-8").split()
                sizes.append(len(words))
                if found:
                    words = [word for word, gone in zip(words, covered(len(words), found, window).tolist(), strict=True) if not gone]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8") if reflow or removed[-1] else text or "")
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    return (_packed(keyed, text_col).join(spans.withColumnRenamed("row", "_row"), "_row", "left")
            .select(*docs.columns, "spans").mapInArrow(giving_back(remove), schema))
