"""Find runs in texts, where a phrase is repeated back to back, and keep one copy of the phrase.

Every run is spelt by a Lyndon word, the smallest rotation of its phrase, and the longest Lyndon word at a
position ends where the next smaller suffix begins, under the order of words or its reverse.  So each position
gives two candidates, whose phrases are extended to both sides as far as the text agrees with itself one period
further on.  How far is asked of two suffix trees, of the words and of the words in reverse: it is the depth of the
node where the paths to two suffixes part, which an Euler tour of the tree answers in constant time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import few_rows, mix, text_bytes

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class SuffixTree:
    """Ukkonen's suffix tree of whole numbers from 0 on, with -1 after the last one.

    Node 0 is the root.  An edge to a node is the numbers from ``begins`` to ``ends``; leaves have no ``children``.
    """

    def __init__(self, numbers: list[int]):
        self.numbers = numbers = [*numbers, -1]
        self.begins, self.ends, self.children = [0], [0], [{}]
        links = [0]

        def add(begin: int, end: int, children: dict[int, int] | None) -> int:
            self.begins.append(begin)
            self.ends.append(end)
            self.children.append(children)
            links.append(0)
            return len(links) - 1

        # The longest suffix that isn't a leaf yet lies `length` numbers below `node`, towards numbers[edge].
        node = edge = length = waiting = 0
        for at, number in enumerate(numbers):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                child = self.children[node].get(numbers[edge])
                if child is None:
                    self.children[node][numbers[edge]] = add(at, len(numbers), None)
                    links[unlinked], unlinked = node if unlinked else 0, 0
                else:
                    begin = self.begins[child]
                    span = self.ends[child] - begin
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if numbers[begin + length] == number:
                        length += 1
                        links[unlinked] = node if unlinked else 0
                        break
                    split = add(begin, begin + length, {numbers[begin + length]: child})
                    self.children[split][number] = add(at, len(numbers), None)
                    self.children[node][numbers[edge]] = split
                    self.begins[child] = begin + length
                    links[unlinked] = split if unlinked else 0
                    unlinked = split
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length, edge = length - 1, at - waiting + 1

    def tour(self, sign: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Leaves in the order of an Euler tour, as the suffixes' first positions, which sorts the suffixes.

        Of the nodes between a leaf and the one before, only the shallowest counts; its depth comes second.
        ``sign`` -1 turns the order of numbers round; a suffix that is the beginning of another stays smaller.
        """
        suffixes, parted = [], []
        visits, lowest = [(0, 0)], 0
        while visits:
            node, above = visits.pop()
            lowest = above if lowest is None else lowest
            depth = above + self.ends[node] - self.begins[node]
            children = self.children[node]
            if children is None:
                suffixes.append(len(self.numbers) - depth)
                parted.append(lowest)
                lowest = None
            else:
                order = sorted(children, key=lambda number: sign * number if number >= 0 else -np.inf, reverse=True)
                visits.extend((children[number], depth) for number in order)
        return np.array(suffixes), np.array(parted)


class CommonBeginnings:
    """How many numbers two suffixes share from their beginning, in constant time."""

    def __init__(self, tree: SuffixTree):
        order, parted = tree.tour()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        #: Row k has the least depth of every 2 ** k neighbouring leaves.
        self.least = [parted.astype(np.int32)]
        while 2 ** len(self.least) <= len(order):
            row, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For pairs of different positions; the position after the last number shares nothing."""
        low, high = np.sort((self.rank[one], self.rank[other]), axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.least[k][low[own] + 1], self.least[k][high[own] - 2 ** k + 1])
        return found


def next_smaller(ranks: list[int]) -> list[int]:
    """For each position the next one with a smaller rank; the last position must have the smallest."""
    found, open_at = [0] * (len(ranks) - 1), []
    for at, rank in enumerate(ranks):
        while open_at and ranks[open_at[-1]] > rank:
            found[open_at.pop()] = at
        open_at.append(at)
    return found


def find_runs(numbers: list[int], least_length: int, least_repeats: int) -> np.ndarray:
    """All runs as rows (start, length, smallest period), by start and period."""
    size = len(numbers)
    tree = SuffixTree(numbers)
    forward = CommonBeginnings(tree)
    starts = np.tile(np.arange(size), 2)
    backwards = np.empty(size + 1, np.int64)
    backwards[tree.tour(-1)[0]] = np.arange(size + 1)
    ends = np.array(next_smaller(forward.rank.tolist()) + next_smaller(backwards.tolist()))
    del tree
    backward = CommonBeginnings(SuffixTree(numbers[::-1]))
    first = starts - backward(size - starts, size - ends)
    periods, lengths = ends - starts, ends + forward(starts, ends) - first
    long = lengths >= np.maximum(least_length, least_repeats * periods)
    return np.unique(np.stack((first, periods, lengths), axis=1)[long], axis=0)[:, [0, 2, 1]]


def repetitive_stretches(numbers: np.ndarray, least_length: int) -> Iterator[tuple[int, int]]:
    """Stretches of a text outside of which no phrase is repeated four times or more back to back.

    In such a run of at least six words, every three neighbouring words occur three times or more.  So do they,
    one after another, in all of a stretch.
    """
    seen = numbers.astype(np.uint64)
    threes = mix(mix(mix(seen[:-2]) + seen[1:-1]) + seen[2:])
    order = np.argsort(threes)
    border = np.flatnonzero(np.diff(threes[order], prepend=~threes[order[:1]], append=~threes[order[-1:]]))
    often = np.zeros(len(threes) + 2, bool)
    often[order + 1] = np.repeat(np.diff(border) >= 3, np.diff(border))
    edges = np.flatnonzero(often[1:] != often[:-1])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if end + 2 - start >= least_length:
            yield start, end + 2


def text_runs(words: list[bytes], least_length: int = 6, least_repeats: int = 4) -> np.ndarray:
    """All runs of a text's words as rows (start, length, smallest period), by start and period."""
    if least_length < 6 or least_repeats < 4:
        raise ValueError("runs have at least six words and four repeats")
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= least_length:
        known = {word: k for k, word in enumerate(dict.fromkeys(words))}
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        for start, end in repetitive_stretches(numbers, least_length):
            found.append(find_runs(numbers[start:end].tolist(), least_length, least_repeats) + (start, 0, 0))
    return np.concatenate(found)


def collapse_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every text's runs, and the text with one copy of each repeated phrase (columns :data:`RUNS`).

    A run is a stretch of words that repeats a phrase of ``period`` words ``least_repeats`` times or more, has
    ``least_length`` words or more and can't be extended; ``period`` is its smallest.  A repeat at the end may be
    incomplete.  Words are what white space separates, numbered from 0, and the text that stays has one space between
    them.  Words go if any run holds them after its first period.  Null and empty texts have no words and no runs;
    null ids stay null, repeated rows give equal rows, other columns are ignored, an empty table gives an empty one.
    """
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole)):
            counts, found, texts = [], [], []
            for text in text_bytes(batch.column(1)):
                words = text.split()
                runs = text_runs(words, least_length, least_repeats)
                counts.append(len(words))
                found.append(runs)
                if len(runs):
                    dropped = np.zeros(len(words) + 1, np.int64)
                    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
                texts.append(b" ".join(words))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            columns = [pa.array(column) for column in np.concatenate(found).T] if found else [pa.array([], pa.int64())] * 3
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), runs, pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(collapse, RUNS)


def strongest_run(runs: Column) -> Column:
    """The run with most repeats, counted exactly; of equals the first, then the one with the smaller period."""
    def stronger(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One line on each text of :func:`collapse_runs`: its number of runs, the strongest one, and two digests.

    ``exponent_milli`` is how often the strongest run repeats its phrase, in thousandths rounded down.
    ``runs_sha256`` covers all runs, one ``start,length,period`` a line, and ``collapsed_sha256`` the text that stays.
    """
    best = F.col("best")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return collapsed.withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
