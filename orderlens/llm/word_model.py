"""Score texts under a word model smoothed by deleted interpolation.

A word's probability mixes three maximum-likelihood estimates: how often it follows the word before it, how
often it occurs at all, and an equal share for every word.  Mixture weights depend on how often the word
before was seen (in powers of two) and are learnt by expectation-maximisation on the counts of held-out texts.

All words and all pairs of neighbouring words are counted, and counts stay in Spark.  Texts are read once, in
blocks.  A block sends the hashes of its different words and pairs, sorted and cut into ranges; whoever adds
up a range answers each block with the corpus' counts in the order of its hashes, so that neither words nor
pairs travel back.  Only the few mixture weights go to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.small_tables import stored
from orderlens.llm.words import few_rows, mix, word_hashes

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_TOKENS_AT_ONCE = 1_500_000
_TEXTS_AT_ONCE = 256
_LEAST_RANGES = 64
_RANGE_CHARS = 16 * 1024 * 1024
_BUCKETS = 64
_NULL_ID = np.iinfo(np.int64).min
_ZSTD = "zstd"

_ASKED = "range long, block long, words binary, word_counts binary, pairs binary, pair_counts binary, docs binary, tokens binary"
_ASKED_ARROW = pa.schema([(name, pa.int64() if kind == "long" else pa.binary()) for name, kind in map(str.split, _ASKED.split(","))])
_TOTAL_NAMES = ["fit_tokens", "fit_words", "all_tokens", "all_words"]
_TOTALS = ", ".join(f"{name} long" for name in _TOTAL_NAMES)
_ANSWERED = f"range long, block long, words binary, word_counts binary, pair_counts binary, docs binary, tokens binary, {_TOTALS}"
_COUNTED = f"docs binary, tokens binary, word_n binary, pair_n binary, learn binary, {_TOTALS}"


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all their first bytes together, then all second ones, and so on."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, _ZSTD, asbytes=True)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), _ZSTD, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as steps from each to the next."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _added(places: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(places, counts, size).astype(np.int64)


class Pairs(NamedTuple):
    """Different pairs of neighbouring words in a block, by the words' places, and each token's pair."""

    before: np.ndarray
    word: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, words: int) -> Pairs:
        """The end of a text comes before the next text's first word, and before the block's first."""
        pairs, of_token = np.unique(np.append(tokens[-1], tokens[:-1]) * words + tokens, return_inverse=True)
        return cls(pairs // words, pairs % words, of_token)

    def hashes(self, words: np.ndarray) -> np.ndarray:
        return mix(words[self.before] * np.uint64(0x9E3779B97F4A7C15) + words[self.word])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts (columns doc_id, role, text): a row of id, role and length for each, and all their word hashes.

    Words are in lower case; the empty word ends every text.
    """
    docs: list[tuple[int, int, int]] = []
    words: list[np.ndarray] = []
    size = 0
    for batch in (part for whole in batches for part in few_rows(whole, _TEXTS_AT_ONCE)):
        for doc_id, role, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            words.append(word_hashes([*(text.as_py() or "").encode("utf-8").lower().split(), b""]))
            docs.append((_NULL_ID if doc_id is None else doc_id, role, len(words[-1])))
            size += len(words[-1])
            if size >= _TOKENS_AT_ONCE:
                yield np.array(docs, np.int64), np.concatenate(words)
                docs, words, size = [], [], 0
    if docs:
        yield np.array(docs, np.int64), np.concatenate(words)


def _ask(texts: DataFrame, ranges: int) -> DataFrame:
    """Every block's words and pairs with their counts in texts of role 0 and 1, a row for each range of hashes."""

    def cuts(hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (docs, hashes) in enumerate(_blocks(batches)):
            words, tokens = np.unique(hashes, return_inverse=True)
            pairs = Pairs.of(tokens, len(words))
            pair_hashes = pairs.hashes(words)
            order = np.argsort(pair_hashes)
            pair_hashes = pair_hashes[order]
            role = np.repeat(docs[:, 1], docs[:, 2])
            word_counts = np.stack([_added(tokens, role == k, len(words)) for k in (0, 1)])
            pair_counts = np.stack([_added(pairs.of_token, role == k, len(order))[order] for k in (0, 1)])
            word_cuts, pair_cuts = cuts(words).tolist(), cuts(pair_hashes).tolist()
            used = [k for k in range(ranges) if word_cuts[k] < word_cuts[k + 1] or pair_cuts[k] < pair_cuts[k + 1]]
            carrier = used[(task + number) % len(used)]
            rows = []
            for k in used:
                w, p = slice(word_cuts[k], word_cuts[k + 1]), slice(pair_cuts[k], pair_cuts[k + 1])
                rows.append({
                    "range": k, "block": (task << 32) + number,
                    "words": _packed_hashes(words[w]), "word_counts": _packed(word_counts[:, w]),
                    "pairs": _packed_hashes(pair_hashes[p]), "pair_counts": _packed(pair_counts[:, p]),
                    "docs": _packed(docs.T) if k == carrier else None, "tokens": _packed(tokens) if k == carrier else None})
            yield pa.RecordBatch.from_pylist(rows, schema=_ASKED_ARROW)

    return texts.mapInArrow(ask, _ASKED)


def _summed(hashes: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[list[bytes], list[int]]:
    """For each block its hashes' counts in all blocks (of role 0, and of role 1), and the numbers of tokens and words."""
    own = [_unpacked_hashes(data) for data in hashes.to_pylist()]
    different, places = np.unique(np.concatenate(own), return_inverse=True)
    fit, held = np.concatenate([_unpacked(data).reshape(2, -1) for data in counts.to_pylist()], axis=1)
    fit = _added(places, fit, len(different))
    held = _added(places, held, len(different))
    answers = np.split(np.stack([fit[places], held[places]]), np.cumsum([len(part) for part in own])[:-1], axis=1)
    return [_packed(part) for part in answers], [int(x) for n in (fit, fit + held) for x in (n.sum(), np.count_nonzero(n))]


def _answer(asked: pa.Table) -> pa.Table:
    words, totals = _summed(asked["words"], asked["word_counts"])
    pairs, _ = _summed(asked["pairs"], asked["pair_counts"])
    once = np.arange(len(asked)) == 0
    return pa.table({
        "range": asked["range"], "block": asked["block"], "words": asked["words"],
        "word_counts": pa.array(words, pa.binary()), "pair_counts": pa.array(pairs, pa.binary()),
        "docs": asked["docs"], "tokens": asked["tokens"],
        **{name: once * total for name, total in zip(_TOTAL_NAMES, totals, strict=True)}})


def _gather(answers: pa.Table) -> pa.Table:
    """A block with the counts of its words and pairs, and what its texts of role 1 teach about the weights."""
    answers = answers.sort_by("range")
    docs, tokens = (next(_unpacked(x) for x in answers[c].to_pylist() if x is not None) for c in ("docs", "tokens"))
    words = np.concatenate([_unpacked_hashes(data) for data in answers["words"].to_pylist()])
    word_fit, word_held = np.concatenate([_unpacked(x).reshape(2, -1) for x in answers["word_counts"].to_pylist()], axis=1)
    pairs = Pairs.of(tokens, len(words))
    counts = np.concatenate([_unpacked(x).reshape(2, -1) for x in answers["pair_counts"].to_pylist()], axis=1)
    order = np.argsort(pairs.hashes(words))
    by_pair = np.empty_like(counts)
    by_pair[:, order] = counts
    pair_fit, pair_held = by_pair
    _, role, size = docs.reshape(3, -1)
    held = _added(pairs.of_token, np.repeat(role == 1, size), len(order))
    at = np.flatnonzero(held)
    learn = np.stack([held[at], pair_fit[at], word_fit[pairs.word[at]], word_fit[pairs.before[at]]])
    return pa.table({
        **{name: pa.array([_packed(x)], pa.binary()) for name, x in
           (("docs", docs), ("tokens", tokens), ("word_n", word_fit + word_held), ("pair_n", pair_fit + pair_held), ("learn", learn))},
        **{name: [sum(answers[name].to_pylist())] for name in _TOTAL_NAMES}})


def count_words(texts: DataFrame) -> DataFrame:
    """Blocks of texts (columns doc_id, role, text) with the whole corpus' counts of their words and pairs.

    Texts of role 0 and 1 are counted.  Others add no counts, but their words and pairs are looked up.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    asked = _ask(texts, max(_LEAST_RANGES, chars // _RANGE_CHARS))
    return asked.groupBy("range").applyInArrow(_answer, _ANSWERED).groupBy("block").applyInArrow(_gather, _COUNTED)


class Mixture(NamedTuple):
    """Weights of the estimate by the word before, for each power of two of its count, and of the one by the word alone."""

    by_count: np.ndarray
    alone: float

    def parts(self, pair_n: np.ndarray, word_n: np.ndarray, before_n: np.ndarray, tokens: int, words: int) -> np.ndarray:
        """The three parts of each pair's probability; a word before that was never seen has no weight."""
        weight = np.where(before_n > 0, self.by_count[_bucket(before_n)], 0.0)
        rest = 1 - weight
        return np.stack([weight * pair_n / np.maximum(before_n, 1), rest * self.alone * word_n / max(tokens, 1),
                         rest * (1 - self.alone) / (words + 1)])


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.log2(count + 1).astype(np.int64)


def learn_weights(counted: DataFrame, tokens: int, words: int, rounds: int = 8) -> Mixture:
    """Weights under which the texts of role 1 are likeliest, given the counts of role 0."""
    mixture = Mixture(np.full(_BUCKETS, 0.5), 0.5)
    for _ in range(rounds if tokens else 0):

        def expect(batches: Iterable[pa.RecordBatch], mixture: Mixture = mixture) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((3, _BUCKETS))
            for data in (x.as_py() for batch in batches for x in batch.column(0)):
                held, pair_n, word_n, before_n = _unpacked(data).reshape(4, -1)
                parts = mixture.parts(pair_n, word_n, before_n, tokens, words)
                shares = held * parts / parts.sum(axis=0)
                sums += [np.bincount(_bucket(before_n), x, _BUCKETS) for x in (held, shares[0], shares[1])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS)), *map(pa.array, sums)], names=["bucket", "held", "near", "alone"])

        found = (counted.select("learn").mapInArrow(expect, "bucket long, held double, near double, alone double")
                 .groupBy("bucket").agg(F.sum("held"), F.sum("near"), F.sum("alone")).orderBy("bucket").collect())
        _, held, near, alone = np.array(found).T
        mixture = Mixture((near + 0.5) / (held + 1), (alone.sum() + 0.5) / ((held - near).sum() + 1))
    return mixture


def score_texts(docs: DataFrame, held_out: Column, rounds: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text (columns :data:`SCORES`), learnt from rows that ``held_out`` leaves.

    Tokens are the words in lower case (A to Z only) and an end, which also stands before the first word.
    ``base_score`` is the same under single words with one added to every count; both models give all unknown
    words one place.  A null or empty text is an end alone.  Rows where ``held_out`` is null (such as a null
    id) count as training texts.  Repeated rows are scored, and learnt from, each.  A tenth of the training
    texts, by hash, teaches the mixture weights; the final counts hold it too.
    """
    out = F.coalesce(held_out, F.lit(False))
    counted = stored(count_words(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.when(out, 2).when(F.pmod(F.xxhash64(id_col, text_col), F.lit(10)) == 0, 1).otherwise(0).alias("role"),
        F.col(text_col).alias("text"))))
    fit_tokens, fit_words, tokens, words = (n or 0 for n in counted.agg(*map(F.sum, _TOTAL_NAMES)).first())
    mixture = learn_weights(counted, fit_tokens, fit_words, rounds)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            rows, of_token, word_n, pair_n = (_unpacked(column[0].as_py()) for column in row.columns)
            ids, role, size = rows.reshape(3, -1)
            pairs = Pairs.of(of_token, len(word_n))
            parts = mixture.parts(pair_n, word_n[pairs.word], word_n[pairs.before], tokens, words)
            starts = np.cumsum(size) - size
            base = np.log10((word_n + 1) / (tokens + words + 1))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, mask=ids == _NULL_ID), pa.array(role == 2), pa.array(size),
                pa.array(np.add.reduceat((word_n > 0).astype(np.int64)[of_token], starts)), pa.array(np.full(len(ids), tokens)),
                pa.array(np.add.reduceat(base[of_token], starts)),
                pa.array(np.add.reduceat(np.log10(parts.sum(axis=0))[pairs.of_token], starts))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("docs", "tokens", "word_n", "pair_n").mapInArrow(score, SCORES)
