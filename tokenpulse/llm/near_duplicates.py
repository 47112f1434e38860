"""Near-duplicate documents: an exact Jaccard join through parity sketches.

A document is the set of its five-word shingles. Its sketch deals the shingles over cells and
keeps the parity (XOR of hashes) of each cell. A shingle that only one of two documents has
changes one cell, so the number of cells that differ is at most the size of the symmetric
difference. Documents with a similarity of 0.8 differ in a quarter of their shingles at most, and
with a quarter of the occupied cells and one more, taken in an order all documents share, they
have at least one equal cell in common (pigeonhole). Equal cells bring documents together; their
shingle sets are then compared exactly.

How many cells a sketch has depends on the size band of the set. Documents near a band's lower
end also have a sketch of the band below. In the lowest band every shingle has its own cell.
Cells that hold only shingles which many documents share come last in the order, so that common
passages don't bring unlike documents together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.llm.components import components
from tokenpulse.llm.skew import join_summary
from tokenpulse.llm.storage import stored
from tokenpulse.llm.words import chunks, mix, read_words
from tokenpulse.llm.worker import release
from tokenpulse.session import run_folder

SHINGLE = 5
#: Linked from this many percent of common shingles on.
SIMILAR = 80
#: Smallest set whose sketch has fewer cells than shingles.
SMALLEST_BAND = 7  # 2 ** 7 shingles
#: Cells per shingle at the lower end of a band. At its upper end three shingles share a cell.
CELLS = 0.65
#: A shingle is common if one document in this many has it.
COMMON_DOCS = 2048
_TABLE_BITS = 22
#: Shingles in which common ones are counted at once.
COUNT_BLOCK = 2_000_000
#: Sketch cells in one bucket, about.
BUCKET_CELLS = 1_000_000
#: Documents compared with each other in one group; larger groups are split.
GROUP_DOCS = 2000
#: Shingles compared with each other in one group, so that long documents are in smaller groups.
GROUP_SHINGLES = 1_000_000
#: Members of groups that are sent to every task; more are joined by a shuffle of the texts.
BROADCAST_ROWS = 1_000_000
#: Texts of one part of a batch, as the number of a text takes 12 bits beside its shingles' 52.
_PART_ROWS = 4096
_HASH_BITS = np.uint64(52)
_HASH_MASK = np.uint64((1 << 52) - 1)


@dataclass
class Sets:
    """Distinct shingles of some texts: ``first[d]:first[d + 1]`` are those of text ``d``, rising."""

    shingle: np.ndarray
    first: np.ndarray

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.size)


def shingle_sets(texts: pa.Array) -> Sets:
    """The shingles of at most 4,096 texts. A text of fewer than five words is one shingle."""
    w = read_words(texts, lower=True)
    hashes, inside = w.windows(SHINGLE)
    keys = [w.doc[: len(hashes)][inside].astype(np.uint64) << _HASH_BITS | hashes[inside] >> np.uint64(12)]
    n = np.diff(w.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(n == size)
        h = np.full(len(short), size, np.uint64)
        for k in range(size):
            h = mix(h ^ w.hash[w.first[short] + k])
        keys.append(short.astype(np.uint64) << _HASH_BITS | h >> np.uint64(12))
    key = np.unique(np.concatenate(keys))
    return Sets(key & _HASH_MASK, np.searchsorted(key >> _HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint64)))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Sets]]:
    """Ids and shingle sets of a few texts at a time."""
    release()
    for batch in batches:
        for at in range(0, batch.num_rows, _PART_ROWS):
            for part in chunks(batch.slice(at, _PART_ROWS), "text"):
                yield part.column("doc_id").to_numpy(), shingle_sets(part.column("text"))


def _parity(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """XOR of ``values[first[d]:first[d + 1]]`` for each ``d``."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=total[1:])
    return total[first[1:]] ^ total[first[:-1]]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the size and parity of its whole set; without an id, common shingles."""
    names, kinds = ["doc_id", "n", "x", "y"], [pa.int64()] * 4
    held, docs, size = [], 0, 0

    def common() -> pa.RecordBatch:
        slots, times = np.unique(np.concatenate(held) & np.uint64((1 << _TABLE_BITS) - 1), return_counts=True)
        often = 2 * COMMON_DOCS * times >= docs
        often &= times > 2
        n = int(often.sum())
        columns = [[None] * n, times[often], slots[often].astype(np.int64), np.zeros(n, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    for ids, sets in _parts(batches):
        parity = [_parity(mix(sets.shingle + np.uint64(seed)), sets.first).view(np.int64) for seed in (1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((ids, sets.size, *parity), kinds, strict=True)], names)
        held.append(sets.shingle)
        docs, size = docs + len(ids), size + len(sets.shingle)
        if size >= COUNT_BLOCK:
            yield common()
            held, docs, size = [], 0, 0
    if held:
        yield common()


def _sketch(sets: Sets, rows: np.ndarray, band: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells by which the sets in ``rows`` can meet others of a band: their sets and keys."""
    chosen = np.zeros(len(sets.size), bool)
    chosen[rows] = True
    doc = sets.doc
    inside = chosen[doc]
    doc, shingle = doc[inside], sets.shingle[inside]
    often = common[shingle & np.uint64(len(common) - 1)]
    # One in four shingles may differ; where each has a cell, one in five of either document.
    most = sets.size // 4
    if band < SMALLEST_BAND:
        value, most = mix(shingle), sets.size // 5
    else:
        cells = int(CELLS * (1 << band))
        cell = doc * cells + ((shingle & np.uint64(0xFFFFFFFF)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        value = np.bitwise_xor.reduceat(mix(shingle)[order], starts) if len(order) else shingle
        often = np.bitwise_and.reduceat(often[order], starts) if len(order) else often
        doc = doc[order][starts]
        value = mix(value + (cell[order][starts] % cells).astype(np.uint64))
    # In the shared order common cells come last.
    rank = doc.astype(np.uint64) << _HASH_BITS | often.astype(np.uint64) << np.uint64(51) | value >> np.uint64(13)
    order = np.argsort(rank)
    doc, value = doc[order], value[order]
    place = np.arange(len(doc)) - np.searchsorted(doc, doc)
    first = place <= most[doc]
    return doc[first], mix(value[first] + np.uint64(band))


def _keys(ids: np.ndarray, sets: Sets, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cell keys of some documents, copies of an earlier one left out."""
    size = sets.size
    parity = np.stack([size.astype(np.uint64), *(_parity(mix(sets.shingle + np.uint64(s)), sets.first) for s in (1, 2))], 1)
    order = np.lexsort((ids, *parity.T))
    new = np.ones(len(ids), bool)
    new[1:] = np.any(parity[order][1:] != parity[order][:-1], axis=1)
    rows = order[new]
    rows = rows[size[rows] > 0]
    band = np.maximum(np.log2(np.maximum(size, 1)).astype(np.int64), SMALLEST_BAND - 1)
    docs, keys = [], []
    for own in np.unique(band[rows]).tolist():
        members = rows[band[rows] == own]
        visitors = members[(SIMILAR * size[members] < 100 * (1 << own)) & (own >= SMALLEST_BAND)]
        for some, level in ((members, own), (visitors, own - 1)):
            if len(some):
                doc, key = _sketch(sets, some, level, common)
                docs.append(ids[doc])
                keys.append(key)
    return (np.concatenate(docs), np.concatenate(keys)) if docs else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _deal(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Sketch cells by bucket, many in one row."""
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        docs, keys = (np.concatenate(c) for c in zip(*held, strict=True))
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        # Inside a bucket 32 bits are enough: a chance match is sorted out by the comparison.
        docs, keys, bucket = docs[order], (keys[order] >> np.uint64(32)).astype("<u4"), bucket[order]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
        ends = [*starts[1:], len(bucket)]
        columns = [
            pa.array(bucket[starts], pa.int64()),
            pa.array([docs[s:e].tobytes() for s, e in zip(starts, ends, strict=True)], pa.binary()),
            pa.array([keys[s:e].tobytes() for s, e in zip(starts, ends, strict=True)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "docs", "keys"])

    for ids, sets in _parts(batches):
        held.append(_keys(ids, sets, common))
        size += len(held[-1][0])
        if size >= BUCKET_CELLS:
            yield rows()
            held, size = [], 0
    if size:
        yield rows()


def _meet(table: pa.Table) -> pa.Table:
    """Documents with an equal cell, each paired with one of them that all agree on."""
    docs = np.frombuffer(b"".join(table["docs"].to_pylist()), "<i8")
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), "<u4")
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    docs, keys = docs[twice], keys[twice]
    order = np.lexsort((docs, mix(docs.view(np.uint64)), keys))
    docs, keys = docs[order], keys[order]
    new = np.diff(keys.astype(np.int64), prepend=-1) != 0
    leader = docs[new][np.cumsum(new) - 1]
    pairs = np.unique(np.stack([leader, docs], 1)[leader != docs], axis=0).reshape(-1, 2)
    return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["leader", "doc_id"])


def linked_pairs(sets: Sets) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which chains of similar sets connect.

    Starting from any set, its similar ones among those not yet reached are taken, then theirs.
    Each set is compared once with all that are left, so copies of one text take one step.
    """
    _, code = np.unique(sets.shingle, return_inverse=True)
    size, links = sets.size, []
    own = [code[a:b] for a, b in zip(sets.first[:-1], sets.first[1:], strict=True)]
    left = np.flatnonzero(size > 0)
    has = np.zeros(len(code) + 1, bool)
    queue: list[int] = []
    flat, starts = None, None
    while len(left):
        if not queue:
            queue, left, flat = [int(left[0])], left[1:], None
            if not len(left):
                break
        one = queue.pop()
        if flat is None:
            flat = np.concatenate([own[k] for k in left])
            starts = np.concatenate([[0], np.cumsum(size[left])[:-1]])
        has[own[one]] = True
        common = np.add.reduceat(has[flat], starts, dtype=np.int64)
        has[own[one]] = False
        similar = 100 * common >= SIMILAR * (size[one] + size[left] - common)
        if similar.any():
            found = left[similar].tolist()
            links += [(one, k) for k in found]
            queue += found
            left, flat = left[~similar], None
    return links


def _compare(table: pa.Table) -> pa.Table:
    """Links within each group of a bucket, and documents not connected with the group's leader."""
    table = table.combine_chunks().sort_by([("leader", "ascending"), ("part", "ascending")])
    leader, part = (table[c].to_numpy() for c in ("leader", "part"))
    new = np.ones(len(leader) + 1, bool)
    new[1:-1] = (leader[1:] != leader[:-1]) | (part[1:] != part[:-1])
    edges = np.flatnonzero(new).tolist()
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        head, ids = int(leader[a]), table["doc_id"].slice(a, b - a).to_pylist()
        texts = table["text"].slice(a, b - a).combine_chunks()
        pieces = [shingle_sets(texts.slice(k, _PART_ROWS)) for k in range(0, b - a, _PART_ROWS)]
        size = np.concatenate([p.size for p in pieces])
        links = linked_pairs(Sets(np.concatenate([p.shingle for p in pieces]), np.concatenate([[0], np.cumsum(size)])))
        out += [(head, ids[i], ids[k]) for i, k in links]
        if table["split"][a].as_py():
            root = list(range(len(ids)))
            for i, k in links:  # links come in the order in which sets are reached
                root[k] = root[i]
            main = root[ids.index(head)]
            out += [(head, doc, None) for k, doc in enumerate(ids) if root[k] != main]
    columns = zip(*out, strict=True) if out else ([], [], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["leader", "a", "b"])


def _links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Compare the documents of each (leader, part)."""
    spark = docs.sparkSession
    total = members.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("shingles")).first()
    buckets = max(total.docs // GROUP_DOCS, total.shingles // GROUP_SHINGLES) + spark.sparkContext.defaultParallelism * 4
    # Texts stay where they are while the list of members is small enough to send everywhere.
    rows = docs.join(bounded_broadcast(members.drop("n"), BROADCAST_ROWS), "doc_id").withColumn("bucket", F.pmod(F.xxhash64("leader", "part"), F.lit(buckets)))
    return rows.groupBy("bucket").applyInArrow(_compare, "leader bigint, a bigint, b bigint")


def _numbers(count: str) -> Column:
    """One row for each number below a count."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _groups(group_docs: int, group_shingles: int) -> Column:
    """Into how many groups documents are split, by their number and their shingles."""
    return F.greatest(F.ceil(F.count("*") / group_docs), F.ceil(F.sum("n") / group_shingles), F.lit(1)).cast("bigint")


def _all_links(docs: DataFrame, pairs: DataFrame, folder: str, group_docs: int, group_shingles: int) -> DataFrame:
    """Links between documents that meet at a leader, whatever the number of those.

    A group above ``group_docs`` or ``group_shingles`` is split into parts that each hold the leader. Links across parts
    matter only for documents that their own part doesn't connect with the leader. Those are dealt
    into blocks, and each block is compared with each part.
    """
    # A leader is about as long as the documents like it.
    typical = F.avg("n").cast("bigint").alias("typical")
    sizes = pairs.groupBy("leader").agg(_groups(group_docs, group_shingles).alias("parts"), typical)
    hashed = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    split = (F.col("parts") > 1).alias("split")
    leaders = sizes.select(F.col("leader").alias("doc_id"), "leader", _numbers("parts").alias("part"), split, F.col("typical").alias("n"))
    members = pairs.join(sizes, "leader").select("doc_id", "leader", hashed.alias("part"), split, "n").unionByName(leaders)
    members = stored(members, f"{folder}/members")
    found = stored(_links(docs, members), f"{folder}/links")
    links = found.where("b is not null").select("a", "b")
    apart = found.where("b is null").select("leader", F.col("a").alias("doc_id")).distinct()
    if not apart.isEmpty():
        apart = apart.join(members.where("split").select("leader", "doc_id", "n"), ["leader", "doc_id"])
        blocks = apart.groupBy("leader").agg(_groups(group_docs, group_shingles).alias("blocks"))
        parts = members.where("split").groupBy("leader").agg((F.max("part") + 1).alias("parts"))
        grid = blocks.join(parts, "leader")
        number = F.col("part") * F.col("blocks") + F.col("block")
        ours = members.where("split").join(grid, "leader").withColumn("block", _numbers("blocks"))
        theirs = apart.join(grid, "leader").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).withColumn("part", _numbers("parts"))
        both = [x.select("doc_id", "leader", number.alias("part"), F.lit(False).alias("split"), "n") for x in (ours, theirs)]
        more = stored(both[0].union(both[1]).distinct(), f"{folder}/apart")
        links = links.union(_links(docs, more).select("a", "b"))
    return links


def near_duplicates(docs: DataFrame, group_docs: int = GROUP_DOCS, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id that links lead to.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Texts without words are linked
    with nothing. Rows repeating an id with the same text are one document; rows without an id are
    left out. An empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    profile = stored(docs.mapInArrow(_profile, "doc_id bigint, n bigint, x bigint, y bigint"), f"{folder}/profile")
    own = profile.where("doc_id is not null").distinct()
    total = own.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("shingles")).first()

    often = profile.where("doc_id is null").groupBy("x").agg(F.sum("n").alias("n")).where(F.col("n") * COMMON_DOCS >= total.docs)
    common = np.zeros(1 << _TABLE_BITS, bool)
    common[[r.x for r in often.select("x").collect()]] = True  # at most one entry for each slot of the table

    copies = own.where("n > 0").groupBy("n", "x", "y").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    copies = join_summary(own, stored(copies, f"{folder}/copied"), ["n", "x", "y"]).where("doc_id > first").select("doc_id", "first")
    copies = stored(copies, f"{folder}/copies")

    buckets = total.shingles // (3 * BUCKET_CELLS) + spark.sparkContext.defaultParallelism * 4
    cells = docs.mapInArrow(lambda batches: _deal(batches, common, buckets), "bucket bigint, docs binary, keys binary")
    pairs = cells.groupBy("bucket").applyInArrow(_meet, "leader bigint, doc_id bigint").distinct()
    # Copies meet at every cell; the first of them stands for all.
    for end in ("leader", "doc_id"):
        first = copies.select(F.col("doc_id").alias(end), "first")
        pairs = pairs.join(first, end, "left").withColumn(end, F.coalesce("first", end)).drop("first")
    sizes = own.groupBy("doc_id").agg(F.max("n").alias("n"))
    pairs = stored(pairs.where("leader <> doc_id").distinct().join(sizes, "doc_id"), f"{folder}/pairs")

    links = _all_links(docs, pairs, folder, group_docs, group_shingles)
    found = components(links.union(copies))
    return (
        own.join(found, own.doc_id == found.node, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """The documents without those that links lead to a smaller id from, with all their columns."""
    repeated = near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(bounded_broadcast(repeated), "doc_id", "left_anti").select(docs.columns)
