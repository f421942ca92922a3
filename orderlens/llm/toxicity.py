"""Score texts for toxicity after undoing spellings that hide words.

Writers hide insults with look-alike characters (``1d10t``), spacing (``i d i o t``) and repetition
(``idiooot``).  Such a spelling is read as the output of a noisy channel: every character may stand for
itself, for letters that it resembles, or for nothing, and the likeliest letters under a character trigram
model of the corpus are found by Viterbi decoding.  The restored words are then scored together with the
plain ones by word stems that mark toxic training texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import few_rows, giving_back

SCORES = "doc_id long, held_out boolean, score double, predicted int"

#: Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
_SIGNS = "".join(map(re.escape, LOOKALIKES))
#: What may hide a word: a sign that stands for a letter, separators between letters, or a doubled letter.
_ODD = re.compile(rf"[{_SIGNS}]|[^\W\d_][.\-_*]+[^\W\d_]|([^\W\d_])\1")
#: Four or more single characters set apart by up to three spaces each.
_APART = re.compile(r"(?<!\S)\S(?: {1,3}\S){3,}(?!\S)")
_WORD = re.compile(r"[^\W\d_]+")
_LONGEST_ODD = 64
_BORDER, _OTHER, _LETTERS = 0, 27, 28
_REMEMBERED = 50_000


def letter_codes(text: str) -> np.ndarray:
    """a to z as 1 to 26, other non-ASCII bytes as 27, the rest as word borders (0)."""
    codes = np.frombuffer(text.lower().encode("utf-8"), np.uint8)
    return _CODES[codes]


_CODES = np.array([c - 96 if 97 <= c <= 122 else _OTHER if c >= 128 else _BORDER for c in range(256)], np.int32)


def trigram_slots(text: str) -> np.ndarray:
    """Number of each letter trigram, as its place in a table of 28 x 28 x 28."""
    codes = np.concatenate([[_BORDER, _BORDER], letter_codes(text), [_BORDER]])
    return (codes[:-2] * _LETTERS + codes[1:-1]) * _LETTERS + codes[2:]


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else _OTHER


class Restorer:
    """Viterbi decoder of hidden spellings under log probabilities of a letter given the two before it."""

    kept, read_as, dropped = 0.0, -1.0, -9.0

    def __init__(self, log_probs: np.ndarray):
        self.log_probs = log_probs.reshape(_LETTERS, _LETTERS, _LETTERS).tolist()
        self.known: dict[str, str] = {}

    def _readings(self, spelling: str, at: int) -> Iterator[tuple[str, float]]:
        char = spelling[at]
        if char.isalpha():
            yield char, self.kept
            if at and spelling[at - 1] == char:
                yield "", self.kept
        elif char == " ":
            yield "", self.kept
            yield " ", self.kept
        else:
            yield "", self.dropped if char in LOOKALIKES else self.kept
            for letter in LOOKALIKES.get(char, ""):
                yield letter, self.read_as

    def restore(self, spelling: str) -> str:
        """The likeliest letters behind a spelling (in lower case); a space in it is a word border or nothing."""
        if (found := self.known.get(spelling)) is not None:
            return found
        paths: dict[tuple[int, int], tuple[float, str]] = {(_BORDER, _BORDER): (0.0, "")}
        for at in range(len(spelling)):
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, letters) in paths.items():
                for letter, cost in self._readings(spelling, at):
                    c = _code(letter) if letter else b
                    state = (b, c) if letter else (a, b)
                    total = score + cost + (self.log_probs[a][b][c] if letter else 0.0)
                    if state not in ahead or total > ahead[state][0]:
                        ahead[state] = total, letters + letter
            paths = ahead
        best = max((score + self.log_probs[a][b][_BORDER], letters) for (a, b), (score, letters) in paths.items())
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self.known[spelling] = best[1]
        return best[1]

    def words(self, token: str) -> list[str]:
        """Plain and restored words of a lower-case token, which has spaces only if these set its characters apart.

        An odd spelling of over 64 characters is read in overlapping parts of that length.  The first of characters
        that are set apart may be a word of its own (``a i d i o t``), which three letters at a time don't always
        show, so the others are also read without it.
        """
        found = _WORD.findall(token)
        if found and (" " in token or _ODD.search(token)):
            step = _LONGEST_ODD // 2
            for k in range(0, max(1, len(token) - step), step):
                found += self.restore(token[k:k + _LONGEST_ODD]).split()
            if " " in token:
                found += self.restore(token[2:2 + _LONGEST_ODD]).split()
        return found


def spaced_words(run: str) -> list[str]:
    """Characters set apart by spaces, divided where the gap is wider than the run's smallest, with single spaces."""
    least = min(map(len, re.findall(" +", run)))
    return [" ".join(word.split()) for word in re.split(f" {{{least + 1},}}", run)]


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case tokens of a text; characters set apart by spaces also make tokens, with these spaces."""
    lower = (text or "").lower()
    return {*lower.split(), *(word for match in _APART.finditer(lower) for word in spaced_words(match[0]))}


def stems(word: str, shortest: int = 4, longest: int = 7) -> list[str]:
    """The word itself and its beginnings (ending in ``*``)."""
    return [word, *(word[:n] + "*" for n in range(shortest, min(longest, len(word)) + 1))]


@dataclass
class ToxicityModel:
    """Share of toxic texts among those that have a marking stem, and among those without any."""

    restorer: Restorer
    marks: dict[str, float]
    otherwise: float
    known: dict[str, dict[str, float]] = field(default_factory=dict)

    def _marked(self, token: str) -> dict[str, float]:
        """The token's words that have a marking stem, each with the evidence of its strongest."""
        if (found := self.known.get(token)) is None:
            strongest = {word: max((self.marks.get(stem, 0.0) for stem in stems(word)), default=0.0)
                         for word in self.restorer.words(token)}
            found = {word: -math.log1p(-share) for word, share in strongest.items() if share}
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            self.known[token] = found
        return found

    def forget(self) -> None:
        """Free what was remembered of tokens and spellings."""
        self.known.clear()
        self.restorer.known.clear()

    def score(self, text: str | None) -> float:
        """One minus the chance that none of the text's marked words means toxicity."""
        marked: dict[str, float] = {}
        for found in map(self._marked, tokens(text)):
            if found:
                marked |= found
        return 1 - (1 - self.otherwise) * math.exp(-sum(marked.values()))


def fit_restorer(docs: DataFrame, text_col: str = "text") -> Restorer:
    """Letter trigram model of all texts of ``docs``; each task sends at most one row a trigram."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(trigram_slots(text.as_py() or ""), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(total[slots])], names=["slot", "n"])

    rows = docs.select(text_col).mapInArrow(giving_back(count), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts = np.full(_LETTERS ** 3, 0.01)
    for slot, n in rows:
        counts[slot] += n
    table = counts.reshape(-1, _LETTERS)
    return Restorer(np.log(table / table.sum(axis=1, keepdims=True)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sampled: int = 20_000, least: int = 3,
                 least_evidence: float = 12.0, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn marks from about ``sampled`` different labelled texts that ``learn`` allows.

    The letter model covers all texts of ``docs`` that ``learn`` allows.  A stem is a mark if at least
    ``least`` toxic texts have it, nine in ten texts that have it are toxic, and so many toxic texts
    wouldn't share one of that many stems by chance.  An id with several labels counts as toxic if any of
    them is; null labels are left out.
    """
    restorer = fit_restorer(docs.where(learn), text_col)
    marked = labels.where(F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("toxic"))
    learnable = docs.where(learn & F.col(text_col).isNotNull())
    share = sampled / max(1, marked.count())
    point = F.pmod(F.xxhash64("_id", F.lit("toxicity sample")), F.lit(1_000_000_007)) / 1_000_000_007
    rows = (learnable.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
            .join(marked.where(point < share), F.col("_doc") == F.col("_id"))
            .groupBy(F.xxhash64("text").alias("key")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")))

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = sorted({stem for token in tokens(text) for word in restorer.words(token) for stem in stems(word)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(own), pa.int64()), pa.array([toxic] * len(own), pa.int32()), pa.array(own, pa.string())],
                    names=["key", "toxic", "stem"])

    stems_of = rows.select("key", F.col("toxic").cast("int"), "text").mapInArrow(giving_back(found), "key long, toxic int, stem string")
    counts = stems_of.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    texts, toxic_texts = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    usual = (toxic_texts + 0.1) / (texts + 0.2)
    share = (F.col("toxic") + 0.1) / (F.col("toxic") + F.col("clean") + 0.2)
    evidence = F.col("toxic") * F.log(share / usual) + F.col("clean") * F.log((1 - share) / (1 - usual))
    found_marks = counts.where((F.col("toxic") >= least) & (share >= 0.9) & (evidence >= least_evidence)).select("stem", share.alias("share"))
    return ToxicityModel(restorer, {row["stem"]: row["share"] for row in found_marks.collect()}, 0.02)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, sampled: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text, learnt from labelled rows that ``held_out`` leaves (columns :data:`SCORES`).

    A null or empty text scores like one without any mark.  Rows where ``held_out`` is null (such as a null
    id) aren't learnt from.  Equal texts get equal scores.
    """
    model = fit_toxicity(docs, labels, ~held_out, sampled, id_col=id_col, text_col=text_col)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole)):
            scores = np.array([model.score(text.as_py()) for text in batch.column(2)], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])
        model.forget()

    return docs.select(F.col(id_col).cast("long"), F.coalesce(held_out, F.lit(False)), F.col(text_col)).mapInArrow(giving_back(score), SCORES)


def remove_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5, sampled: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose toxicity is under ``least``, with all their columns; learnt from all labels."""
    model = fit_toxicity(docs, labels, F.lit(True), sampled, id_col=id_col, text_col=text_col)
    place = docs.columns.index(text_col)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole)):
            yield batch.filter(pa.array([model.score(text.as_py()) < least for text in batch.column(place)], pa.bool_()))
        model.forget()

    return docs.mapInArrow(giving_back(clean), docs.schema)
