"""Find near-duplicate texts with b-bit MinHash and group them into components.

1. Every text becomes the set of its word shingles, and texts with equal sets are one node from then on.
2. A node's minima under many hash functions are cut into bands; nodes that agree on a whole band are
   candidates.  In a small bucket every pair is one.  A large bucket is first divided by the size of the
   sets, so that a short text isn't lost among long ones that quote it; in a part that is still large every
   member is paired with one of them, another in each part, so there are no more pairs than members.
3. Two bits of every minimum are kept, as bit planes.  Counting the places where two nodes' planes agree,
   less the agreement that chance gives, estimates their similarity and drops most false candidates.
4. The others are confirmed on the full sets: first the best candidate of every node, then those that
   would still join two components.
5. Members of a large part that are still in different components are compared in blocks: first their bit
   planes, then the full sets of those that may be similar.  A block returns only links that join components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components, joined_components
from orderlens.llm.small_tables import broadcast_if_small, stored
from orderlens.llm.words import few_rows, giving_back, shingle_hashes, text_bytes, word_hashes

BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
PLANES = 2 * MINIMA // 64
_FACTORS = np.random.default_rng(7).integers(1, 2 ** 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ELEMENTS_AT_ONCE = 4096


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles in lower case; a shorter text is one shingle."""
    words = word_hashes(text.lower().split())
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else words


def set_node(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a shingle set."""
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).view(np.int64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest 32-bit hash of a set under each hash function."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _ELEMENTS_AT_ONCE):
        least = np.minimum(least, (_FACTORS[:, None] * shingles[None, at:at + _ELEMENTS_AT_ONCE]).min(axis=1))
    return least >> np.uint64(32)


def signature(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes, and two low bits of each minimum packed as bit planes of 64-bit words."""
    bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) for k, band in enumerate(least.reshape(BANDS, ROWS))]
    planes = np.packbits(np.array([least & np.uint64(1), (least >> np.uint64(1)) & np.uint64(1)], np.uint8)).view(np.int64)
    return np.array(bands, np.uint64).view(np.int64), planes


def estimated_similarity(planes: Column, others: Column) -> Column:
    """Similarity from the share of minima whose two bits agree, corrected for agreement by chance (1 in 4)."""
    half = PLANES // 2
    differ = sum((F.bit_count(planes[k].bitwiseXOR(others[k]).bitwiseOR(planes[k + half].bitwiseXOR(others[k + half])))
                  for k in range(half)), F.lit(0))
    return ((1 - differ / MINIMA) - 0.25) / 0.75


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share ``percent`` of their union."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def sign_texts(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, row, n_shingles, node, bands, planes) of columns (doc_id, text, row); node is null without shingles."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole)):
            sizes, nodes, bands, planes = [], [], [], []
            for text in text_bytes(batch.column(1)):
                shingles = shingle_set(text, size)
                found = signature(minima(shingles)) if len(shingles) else (None, None)
                sizes.append(len(shingles))
                nodes.append(set_node(shingles) if len(shingles) else None)
                bands.append(found[0])
                planes.append(found[1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64()))],
                names=["doc_id", "row", "n_shingles", "node", "bands", "planes"])

    return docs.mapInArrow(giving_back(sign), "doc_id long, row long, n_shingles long, node long, bands array<long>, planes array<long>")


def in_buckets(members: DataFrame) -> DataFrame:
    """Columns (band, node, n_shingles) of buckets with several nodes, with each bucket's size and one member as its pivot."""
    buckets = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("members"),
        F.min_by("node", F.xxhash64("node", "band")).alias("pivot")
    ).where("members > 1")
    return stored(members.join(buckets, "band"))


def small_and_large_parts(nodes: DataFrame, percent: int, small_bucket: int = 16) -> tuple[DataFrame, DataFrame]:
    """Members of small buckets or parts of buckets, and those of parts that are still large."""
    shared = in_buckets(nodes.select(F.explode("bands").alias("band"), "node", "n_shingles"))
    # similar sets have similar sizes: at most one step apart, so they meet in one of two neighbouring steps
    step = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 0.001))
    by_size = in_buckets(
        shared.where(F.col("members") > small_bucket).select("band", "node", "n_shingles", F.explode(F.array(step, step + 1)).alias("step"))
        .select(F.xxhash64("band", "step").alias("band"), "node", "n_shingles"))
    return (shared.where(F.col("members") <= small_bucket).union(by_size.where(F.col("members") <= small_bucket)),
            by_size.where(F.col("members") > small_bucket))


def candidate_pairs(few: DataFrame, many: DataFrame) -> DataFrame:
    """Distinct pairs (a < b): all within each small part, and those of a large part's pivot with its other members."""
    within = few.select("band", F.col("node").alias("a")).join(few.select("band", F.col("node").alias("b")), "band").select("a", "b")
    starred = many.select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    return within.where("a < b").union(
        starred.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()


def full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the wanted nodes, read from one text of each."""
    holders = broadcast_if_small(nodes.join(wanted, "node").select("doc_id", F.col("node").alias("wanted")))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in few_rows(whole)):
            found = [(node, shingles.tobytes()) for node, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True)
                     if set_node(shingles := shingle_set(text, size)) == node]  # an id may stand for several texts
            yield pa.RecordBatch.from_arrays(
                [pa.array([node for node, _ in found], pa.int64()), pa.array([data for _, data in found], pa.binary())],
                names=["node", "shingles"])

    return docs.join(holders, "doc_id").select("wanted", "text").mapInArrow(giving_back(read), "node long, shingles binary").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs whose full shingle sets are similar enough."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs, size)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [similar(*(np.frombuffer(side.as_buffer(), np.uint64) for side in pair), percent)
                     for pair in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(found, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def with_parts(many: DataFrame, known: DataFrame) -> DataFrame:
    """Each node of ``known`` that is a member of large parts, once, with an array of those parts as ``keys``.

    A node is in two parts for each of its bands at most, and near copies share most of theirs.
    """
    return many.groupBy("node").agg(F.collect_list("band").alias("keys")).join(known, "node")


def in_blocks(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Deal out the members of every key to blocks (key, x, y) so that any two of different components meet.

    A member has one row, which lists its ``keys``.  Of a pair to meet at least one is outside the key's largest
    component.  Only those members ask, and all answer: x is the block of the one that asks and y that of the one
    that answers, each of a total weight of about ``most``.
    """
    groups = (members.select(F.explode("keys").alias("key"), "component", weight.alias("weight"))
              .groupBy("key", "component").agg(F.sum("weight").alias("weight")))
    parts = groups.groupBy("key").agg(
        F.max_by("component", F.struct("weight", "component")).alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / most).alias("xs"), F.ceil(F.sum("weight") / most).alias("ys")).where("xs > 0")
    place = F.xxhash64("node")

    def blocks(count: str, asks: bool) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), lambda k: F.struct(
            F.lit(asks).alias("asks"), (F.pmod(place, "xs") if asks else k).alias("x"), (k if asks else F.pmod(place, "ys")).alias("y")))

    answer = blocks("xs", False)
    return (members.withColumn("key", F.explode("keys")).drop("keys").join(parts, "key")
            .withColumn("block", F.explode(F.when(F.col("component") != F.col("main"), F.concat(blocks("ys", True), answer)).otherwise(answer)))
            .select("*", "block.*").drop("block", "main", "xs", "ys"))


class Side:
    """The members of a block that ask, or those that answer."""

    def __init__(self, block: pa.Table, asks: bool):
        rows = block.filter(pc.equal(block["asks"], asks))
        self.node, self.component, self.sizes = (rows[c].to_numpy() for c in ("node", "component", "n_shingles"))
        self.planes = np.array(rows["planes"].to_pylist(), np.int64).reshape(-1, PLANES).view(np.uint64)
        self.shingles = rows["shingles"].to_pylist() if "shingles" in rows.column_names else []

    def differing(self, k: int, others: Side) -> np.ndarray:
        """At how many minima the two bits of member ``k`` differ from those of each of the others."""
        differ, half = self.planes[k] ^ others.planes, PLANES // 2
        return np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1, dtype=np.int64)

    def may_link(self, k: int, others: Side, percent: int, least: float) -> np.ndarray:
        """Places of the others that are in another component and, by size and bit planes, may be similar to member ``k``."""
        small, large = np.minimum(self.sizes[k], others.sizes), np.maximum(self.sizes[k], others.sizes)
        near = self.differing(k, others) <= MINIMA * 0.75 * (1 - least)
        return np.flatnonzero(near & (100 * small >= percent * large) & (self.component[k] != others.component))


def links_in_large_parts(many: DataFrame, nodes: DataFrame, groups: DataFrame, docs: DataFrame, size: int, percent: int,
                         least: float) -> DataFrame:
    """Links between components that have members in one large part, enough of them to join all that are linked."""
    known = nodes.select("node", "n_shingles", "planes").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def may_meet(block: pa.Table) -> pa.Table:
        ask, answer = Side(block, True), Side(block, False)
        met = np.full(len(answer.node), -1)  # one that asks and stands for all that are joined through this member
        a, b = [], []
        for k, node in enumerate(ask.node):
            found = ask.may_link(k, answer, percent, least)
            if len(found):
                before, fresh = np.unique(met[found]), found[met[found] < 0]
                before = before[before >= 0]
                others = np.concatenate([answer.node[fresh], ask.node[before]])
                met[fresh] = k
                met[np.isin(met, before)] = k
                a.append(np.full(len(others), node))
                b.append(others)
        none = [np.empty(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    members = stored(with_parts(many, known))
    meeting = stored(in_blocks(members, F.lit(1), 2048).groupBy("key", "x", "y").applyInArrow(may_meet, "a long, b long"))
    clusters = stored(components(meeting).withColumnRenamed("component", "cluster"))

    def link(block: pa.Table) -> pa.Table:
        ask, answer = Side(block, True), Side(block, False)
        sets, a, b = [np.frombuffer(data, np.uint64) for data in answer.shingles], [], []
        for k, data in enumerate(ask.shingles):
            shingles, found = np.frombuffer(data, np.uint64), ask.may_link(k, answer, percent, least)
            for other in found[np.argsort(ask.differing(k, answer)[found], kind="stable")]:
                one, joined = ask.component[k], answer.component[other]
                if one != joined and similar(shingles, sets[other], percent):
                    a.append(ask.node[k])
                    b.append(answer.node[other])
                    for side in (ask, answer):
                        side.component = np.where(side.component == joined, one, side.component)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sets = full_sets(clusters.select("node"), nodes, docs, size)
    inside = clusters.select("node", F.array("cluster").alias("keys")).join(known, "node").join(sets, "node")
    return in_blocks(inside, F.col("n_shingles"), 1_000_000).groupBy("key", "x", "y").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or in steps.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest id in the group),
    kept (whether the row's id is that one) and row (a hash of id and text).  Texts that are null, empty or without words stand alone.
    A row without an id is linked like others but never names a group; it is kept only where no row of its
    group has an id.  Rows with equal ids are separate texts.
    """
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    signed = stored(sign_texts(read, size))
    nodes = stored(signed.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("planes").alias("planes")))
    # five standard errors below the wanted similarity
    agree = percent / 100 * 0.75 + 0.25
    least = percent / 100 - 5 * (agree * (1 - agree) / MINIMA) ** 0.5 / 0.75
    side = nodes.select("node", "n_shingles", "planes")
    few, many = small_and_large_parts(nodes, percent)
    pairs = stored(
        candidate_pairs(few, many)
        .join(side.toDF("a", "n_a", "planes_a"), "a").join(side.toDF("b", "n_b", "planes_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .select("a", "b", estimated_similarity(F.col("planes_a"), F.col("planes_b")).alias("similarity"))
        .where(F.col("similarity") >= least))
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("similarity", "a")).alias("a")).select("a", "b")
    # stored first: a task that compares and joins links at once needs two Python processes, and executors keep them for all later jobs
    groups = stored(components(stored(confirmed(best, nodes, read, size, percent))))
    rest = (pairs.join(best, ["a", "b"], "left_anti")
            .join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
            .where(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))).select("a", "b"))
    groups = stored(joined_components(groups, confirmed(stored(rest), nodes, read, size, percent)))
    groups = stored(joined_components(groups, links_in_large_parts(many, nodes, groups, read, size, percent, least)))
    named = nodes.join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("group_id"))
    names = nodes.join(groups, "node", "left").join(named, "component", "left").select(
        "node", F.coalesce("group_id", "doc_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "node", "row").join(names, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row")
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"), "row"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with one row left of each group of :func:`near_duplicates`, and all their columns.

    The row with the group's smallest id stays; of several with that id one is chosen by a hash.
    """
    kept = near_duplicates(docs, size, percent, id_col, text_col).where("kept")
    named = kept.where("component_id is not null").groupBy("component_id").agg(F.min("row").alias("_row")).select("_row")
    rows = named.union(kept.where("component_id is null").select("row")).distinct()
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    return keyed.join(rows, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
