"""Tell a text's language by the nearest of several centroids per language.

A text is a vector of its letter trigrams (of UTF-8 bytes, hashed to a fixed number of dimensions),
weighted by inverse document frequency and scaled to length one.  Each language's sample vectors are
clustered, so that a language with several kinds of text has a centroid for each.  A text gets the language
of the centroid with the largest cosine, and is marked as rejected where even that one is far away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 8192
PREDICTIONS = "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"

#: Upper-case ASCII letters to lower case, every other ASCII character that is no letter to a space.
_FOLD = bytes((c | 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_ROWS_AT_ONCE = 256


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Damped trigram counts, one row a text; runs of spaces count as one word border each."""
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        letters = b" " + b" ".join((text or "").encode("utf-8").translate(_FOLD).split()) + b" "
        codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
        if len(codes) > 2:
            hashed = ((codes[:-2] * 65_536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2_654_435_761)) >> np.uint32(19)
            counts[row] = np.bincount(hashed, minlength=DIMENSIONS)
    return np.sqrt(counts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, begun from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    nearest = vectors @ chosen[0]
    while len(chosen) <= min(clusters, len(vectors)):
        chosen.append(vectors[nearest.argmin()])
        nearest = np.maximum(nearest, vectors @ chosen[-1])
    centroids = _unit(np.array(chosen[1:]))
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([
            vectors[own == k].mean(axis=0) if (own == k).any() else centroids[k] for k in range(len(centroids))]))
    return centroids


@dataclass
class LanguageModel:
    """Centroids with their languages, and the weight of each dimension."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """(language, cosine) of each text; ``und`` and 0 where it has no letter or no language is known."""
        for at in range(0, len(texts), _ROWS_AT_ONCE):
            part = texts[at:at + _ROWS_AT_ONCE]
            if not self.languages:
                yield from ((UNDETERMINED, 0.0) for _ in part)
                continue
            near = _unit(trigram_counts(part) * self.weights) @ self.centroids.T
            for text, row, best in zip(part, near, near.argmax(axis=1), strict=True):
                if text and any(map(str.isalpha, text)):
                    yield self.languages[best], float(min(max(row[best], 0.0), 1.0))
                else:
                    yield UNDETERMINED, 0.0


def fit_languages(labelled: DataFrame, clusters: int = 4, sampled: int = 2000, text_col: str = "text",
                  lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn centroids from about ``sampled`` whole texts, equally many of each language where it has them.

    Rows without a text or language are left out.  The sample is drawn by a hash of the id, so it is the
    same on every run; its size doesn't depend on the table's.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {row[0]: row[1] for row in usable.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).take(sampled)}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32))
    share = max(1, sampled // len(sizes))
    point = F.pmod(F.xxhash64(F.col(id_col), F.lit("language sample")), F.lit(1_000_000_007)) / 1_000_000_007
    least = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, share / n)))), F.col(lang_col))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                found = trigram_counts(part.column(1).to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([row.tobytes() for row in found], pa.binary())], names=["lang", "vector"])

    rows = usable.where(point < least).select(lang_col, text_col).mapInArrow(vectors, "lang string, vector binary").collect()
    languages = np.array([row["lang"] for row in rows])
    counts = np.array([np.frombuffer(row["vector"], np.float16) for row in rows], np.float32).reshape(-1, DIMENSIONS)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.05)
    scaled = _unit(counts * weights)
    groups = {lang: cluster(scaled[languages == lang], clusters) for lang in sorted(set(languages.tolist()))}
    return LanguageModel(
        [lang for lang, found in groups.items() for _ in found],
        np.concatenate(list(groups.values())).astype(np.float32) if groups else counts, weights)


def identify_languages(docs: DataFrame, held_out: Column, clusters: int = 4, sampled: int = 2000,
                       least_similarity: float = 0.2, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Language of every text, learnt from the rows that ``held_out`` leaves (columns :data:`PREDICTIONS`).

    ``score`` is the cosine with the nearest centroid and ``rejected`` says that it is under
    ``least_similarity``, so the text is in none of the learnt languages.  A text that is null or has no
    letter gets ``und`` and 0, and so do all texts when nothing could be learnt.  Rows where ``held_out``
    is null (such as a null id) are neither learnt from nor held out.  Equal texts get equal answers.
    """
    model = fit_languages(docs.where(~held_out), clusters, sampled, text_col, lang_col, id_col)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.predict(batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([lang for lang, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
                pa.array([score < least_similarity for _, score in found], pa.bool_()),
            ], names=["doc_id", "held_out", "lang_pred", "score", "rejected"])

    return docs.select(
        F.col(id_col).cast("long"), F.coalesce(held_out, F.lit(False)), F.col(text_col)).mapInArrow(predict, PREDICTIONS)
