"""Near-duplicate join of texts on the Jaccard similarity of their word shingles.

The join is exact.  Texts with equal shingle sets form one class, and only
classes are compared:

1. Two sets with the asked similarity share one of each set's rarest shingles
   (the share that could be missing from the partner, plus one).  Only those
   are shuffled, packed as binary runs, so a passage that many texts share
   never brings them together unless it makes up most of both texts.
2. Classes with a shingle in common meet in a tile, ordered by set size into
   bands; shingles with the same smallest class share one tile.  Inside a tile, hashed bitmaps of the sets are compared: each bit
   set in one but not the other proves a missing element, so bit counts bound
   the overlap from above and rule out nearly all pairs.
3. The pairs left are decided by intersecting the sorted shingle arrays.

Pairs are proposed in two rounds.  In the first, classes meet only at the few
shingles of each set with the smallest hashes, which near copies mostly share,
and each class is offered only its first and its most promising partner.  That
already connects large groups of copies without listing all their pairs.  In
the second, classes meet at all their rarest shingles, but only where different
components come together, and every pair whose ends still lie in different
components is offered, so no link that matters is lost.
A shingle shared by more classes than a tile holds is dealt over several
tiles; in the second round the members outside the shingle's largest component
visit all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.store import stored
from pitwall.llm.wordhash import NOT_SPACE, find_words, mix, shingle_sets, text_blocks

#: A shingle found this often in one task's stretch of texts is reported as common.
COMMON_IN_STRETCH = 8
#: Most common shingles whose counts order the rest; others count as rare. Affects speed, never the result.
COMMON_SHINGLES = 1 << 20
#: Shingles in one packed run, and classes in one tile.
RUN_SHINGLES = 400_000
#: Shingles of smallest hash at which a class meets others in the first round. Affects speed, never the result.
SAMPLE_SHINGLES = 4
TILE_CLASSES = 4096


def _least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest elements that a set of ``n`` shares with any partner."""
    return -(-n * percent // 100)


def _class_key(shingles: np.ndarray) -> int:
    """One integer for a shingle set: equal sets, equal keys."""
    with np.errstate(over="ignore"):
        places = np.arange(1, len(shingles) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return int(mix(np.bitwise_xor.reduce(mix(shingles + places), keepdims=True)).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> bytes:
    """A hashed bitmap of the set, with two to four bits of room for each element."""
    bits = 1 << max(6, int(len(shingles) - 1).bit_length() + 1)
    out = np.zeros(bits, dtype=bool)
    out[(shingles >> np.uint64(20)) & np.uint64(bits - 1)] = True
    return np.packbits(out, bitorder="little").tobytes()


def _sets(batches: Iterator[pa.RecordBatch], width: int, names: tuple[int, ...] = (0,)):
    """The shingle set of each text in column 1, with the values of the columns ``names``."""
    for batch in batches:
        ids = list(zip(*(batch.column(i).to_pylist() for i in names)))
        for texts in text_blocks(batch.column(1)):
            for i, shingles in enumerate(shingle_sets(find_words(texts, NOT_SPACE), width), texts.first):
                yield ids[i], shingles


_PROFILE = "doc_id long, text_hash long, n int, key long, bitmap binary, common boolean"


def _profile(width: int):
    """Rows for documents (size, class and bitmap of the set) and for shingles common in a stretch of distinct sets."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n", pa.int32()), ("key", pa.int64()),
                        ("bitmap", pa.binary()), ("common", pa.bool_())])

    def run(batches):
        rows, stretch, held, seen = [], [], 0, set()

        def documents():
            columns = [list(c) for c in zip(*rows)] if rows else [[]] * 5
            rows.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns + [[False] * len(columns[0])], schema)],
                                   schema=schema)

        def common():
            values, counts = np.unique(np.concatenate(stretch), return_counts=True)
            values, counts = values[counts >= COMMON_IN_STRETCH], counts[counts >= COMMON_IN_STRETCH]
            stretch.clear()
            nothing = pa.nulls(len(values))
            return pa.record_batch([nothing.cast(pa.int64()), nothing.cast(pa.int64()), pa.array(counts.astype(np.int32)),
                                    pa.array(values.view(np.int64)), nothing.cast(pa.binary()),
                                    pa.array(np.ones(len(values), dtype=bool))], schema=schema)

        for names, shingles in _sets(batches, width, names=(0, 2)):
            key = _class_key(shingles) if len(shingles) else None
            fresh = key is not None and key not in seen
            rows.append((*names, len(shingles), key, _bitmap(shingles) if fresh else None))
            if fresh:
                seen.add(key)
                stretch.append(shingles)
                held += len(shingles)
            if len(rows) >= 5000:
                yield documents()
            if held >= 3_000_000:
                yield common()
                held = 0
        yield documents()
        if stretch:
            yield common()
    return run


_MEETING = "key long, n int, sample binary, rare binary"


def _meeting_shingles(width: int, percent: int, common):
    """For each class in a task: its shingles of smallest hash and its rarest shingles."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int32()), ("sample", pa.binary()), ("rare", pa.binary())])

    def run(batches):
        tokens, counts = common.value
        rows, held, seen = [], 0, set()

        def out():
            batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return batch

        for _, shingles in _sets(batches, width):
            n = len(shingles)
            if not n or (key := _class_key(shingles)) in seen:
                continue
            seen.add(key)
            sample = shingles[:SAMPLE_SHINGLES]
            if len(tokens):
                at = np.minimum(np.searchsorted(tokens, shingles), len(tokens) - 1)
                often = np.where(tokens[at] == shingles, counts[at], 0)
                shingles = shingles[np.argsort(often, kind="stable")]
            rare = shingles[:n - int(_least_overlap(n, percent)) + 1]
            rows.append((key, n, sample.tobytes(), rare.tobytes()))
            held += len(rare)
            if held >= 1_000_000:
                yield out()
                held = 0
        if rows:
            yield out()
    return run


def _packed(common, buckets: int, percent: int | None = None):
    """Packed records of ``key, n, root, shingles`` rows, one for each shingle, by bucket of the shingle.

    The smaller of two sets with the asked similarity has the first shingle they share near its own start, or too few
    would be left to share.  ``leads`` marks the shingles that early; without ``percent`` all of them.
    """
    schema = pa.schema([("bucket", pa.int32()), ("records", pa.binary())])

    def run(batches):
        tokens, counts = common.value
        parts, held = [], 0

        def packed():
            records = np.concatenate(parts)
            parts.clear()
            if len(tokens):  # shingles of more classes than a tile holds are dealt over several tiles
                at = np.minimum(np.searchsorted(tokens, records["shingle"]), len(tokens) - 1)
                spread = np.where(tokens[at] == records["shingle"], counts[at] // TILE_CLASSES + 1, 1)
                records["tile"] = mix(records["key"].view(np.uint64)) % spread.astype(np.uint64)
                records["tiles"] = spread
            bucket = mix(records["shingle"] + records["tile"]) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            records, bucket = records[order], bucket[order]
            cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
            return pa.record_batch([pa.array(bucket[cuts].astype(np.int32)),
                                    pa.array([r.tobytes() for r in np.split(records, cuts[1:])], pa.binary())],
                                   schema=schema)

        for batch in batches:
            for key, n, root, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = np.frombuffer(shingles, dtype=np.uint64)
                records = np.zeros(len(shingles), dtype=_RECORD)
                records["shingle"], records["key"], records["n"], records["root"], records["tiles"] = shingles, key, n, root, 1
                records["leads"][:len(shingles) if percent is None else n + 1 + -2 * n * percent // (100 + percent)] = True
                parts.append(records)
                held += len(records)
                if held >= 1_000_000:
                    yield packed()
                    held = 0
        if parts:
            yield packed()
    return run


_RECORD = np.dtype([("shingle", "<u8"), ("key", "<i8"), ("root", "<i8"), ("n", "<i4"), ("tile", "<u4"), ("tiles", "<u4"), ("leads", "?")])


_TILE = "leader long, key long, shingle long, tile int, tiles int"


def _tiles(percent: int):
    """Classes that share a shingle with one of fitting size and come from several components, under the smallest key among them.

    Near copies share many shingles but few smallest keys, so they meet in few tiles.  The shingle is
    named only where its classes are dealt over several tiles.
    """
    schema = pa.schema([("leader", pa.int64()), ("key", pa.int64()), ("shingle", pa.int64()), ("tile", pa.int32()), ("tiles", pa.int32())])

    def run(table: pa.Table) -> pa.Table:
        records = np.concatenate([np.frombuffer(r, dtype=_RECORD) for r in table.column("records").to_pylist()])
        records = records[np.lexsort((records["key"], records["n"], records["tile"], records["shingle"]))]
        same = lambda *names: np.logical_and.reduce([records[c][1:] == records[c][:-1] for c in names])
        records = records[np.concatenate(([True], ~same("shingle", "tile", "key")))]
        n, place = records["n"].astype(np.int64), np.arange(len(records))
        first = np.maximum.accumulate(np.where(np.concatenate(([True], ~same("shingle", "tile"))), place, 0))
        smaller = np.maximum.accumulate(np.where(records["leads"], place, -1))[:-1]  # the last that leads, before each record
        larger = same("shingle", "tile") & (_least_overlap(n[1:], percent) <= n[:-1]) & records["leads"][:-1]
        fits = (smaller >= first[1:]) & (_least_overlap(n[1:], percent) <= n[smaller])
        keep = np.concatenate(([False], fits)) | np.concatenate((larger, [False])) | (records["tiles"] > 1)
        records = records[keep]
        leader = records["key"]
        if len(records):
            starts = np.flatnonzero(np.concatenate(([True], ~same("shingle", "tile"))))
            lengths = np.diff(np.append(starts, len(records)))
            mixed = np.minimum.reduceat(records["root"], starts) != np.maximum.reduceat(records["root"], starts)
            keep = np.repeat(mixed, lengths) | (records["tiles"] > 1)
            leader = np.repeat(np.minimum.reduceat(records["key"], starts), lengths)[keep]
            records = records[keep]
        split = records["tiles"] > 1
        whole = np.unique(np.stack((leader[~split], records["key"][~split]), axis=1), axis=0)
        none = np.zeros(len(whole), dtype=np.int64)
        join = lambda x, y: np.concatenate((x, y))
        shingle = pa.array(join(none, records["shingle"][split].view(np.int64)), mask=join(none == 0, np.zeros(split.sum(), dtype=bool)))
        return pa.table([pa.array(join(whole[:, 0], leader[split])), pa.array(join(whole[:, 1], records["key"][split])), shingle,
                         pa.array(join(none, records["tile"][split]).astype(np.int32)),
                         pa.array(join(none + 1, records["tiles"][split]).astype(np.int32))], schema=schema)
    return run


def _fold(bitmaps: np.ndarray, words: int) -> np.ndarray:
    """The same sets' bitmaps at a smaller width."""
    while bitmaps.shape[1] > words:
        half = bitmaps.shape[1] // 2
        bitmaps = bitmaps[:, :half] | bitmaps[:, half:]
    return bitmaps


def _possible_pairs(n, maps, group, percent: int, at_once: int = 1 << 20):
    """Index pairs ``i < j`` of a tile (sorted by size) in different groups whose bit counts allow the asked overlap."""
    size = np.array([len(m) for m in maps])
    bands = {int(s): np.frombuffer(b"".join(m for m, k in zip(maps, size) if k == s), dtype=np.uint64).reshape(-1, s // 8)
             for s in np.unique(size)}
    where = {s: np.flatnonzero(size == s) for s in bands}
    apart = max(1, (-(-100 // percent) - 1).bit_length())  # sizes that fit lie at most so many bands apart
    for s, small in bands.items():
        for t, large in bands.items():
            if not s <= t <= s << apart:
                continue
            large, other = _fold(large, s // 8), where[t]
            block = max(1, min(128, at_once // large.size))  # bounds the memory of the comparison below
            for at in range(0, len(small), block):
                i = where[s][at:at + block]
                top = np.searchsorted(n[other], n[i[-1]] * 100 // percent, side="right")
                low = np.searchsorted(other, i[0], side="right")
                if top <= low:
                    continue
                j = other[low:top]
                a, b = small[at:at + block, None, :], large[None, low:top, :]
                only_a = np.bitwise_count(a & ~b).sum(axis=2, dtype=np.int32)
                only_b = np.bitwise_count(b & ~a).sum(axis=2, dtype=np.int32)
                most = np.minimum(n[i][:, None] - only_a, n[j][None, :] - only_b)
                good = (100 + percent) * most >= percent * (n[i][:, None] + n[j][None, :])
                good &= (i[:, None] < j[None, :]) & (group[i][:, None] != group[j][None, :])
                x, y = np.nonzero(good)
                yield i[x], j[y], most[x, y] / (n[i[x]] + n[j[y]])


def _propose(percent: int, first_round: bool):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        leader, key, n, root = (table.column(c).to_numpy() for c in ("leader", "key", "n", "root"))
        maps = table.column("bitmap").to_pylist()
        order = np.lexsort((key, n, leader))
        found = [np.zeros((0, 2), dtype=np.int64)]
        for own in np.split(order, np.flatnonzero(np.diff(leader[order])) + 1):
            if len(own) < 2 or (root[own] == root[own[0]]).all():
                continue
            parts = list(_possible_pairs(n[own].astype(np.int64), [maps[i] for i in own], root[own], percent))
            if not parts:
                continue
            i, j, bound = (np.concatenate(p) for p in zip(*parts))
            if first_round and len(i):
                from_, to = np.concatenate((i, j)), np.concatenate((j, i))
                bound = np.concatenate((bound, bound))
                picks = [np.lexsort((to, from_)), np.lexsort((to, -bound, from_))]
                picks = [p[np.concatenate(([True], from_[p][1:] != from_[p][:-1]))] for p in picks]
                pick = np.concatenate(picks)
                i, j = from_[pick], to[pick]
            pairs = np.sort(np.stack((key[own[i]], key[own[j]]), axis=1), axis=1)
            found.append(np.unique(pairs, axis=0))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)
    return run


def _arrays(width: int):
    """Shingle arrays of the asked classes; a repeated id can bring another class's text along, which goes."""
    def run(batches):
        for batch in batches:
            out = [(k, s.tobytes()) for k, (_, s) in zip(batch.column(2).to_pylist(), _sets([batch], width))
                   if len(s) and _class_key(s) == k]
            yield pa.record_batch([pa.array([k for k, _ in out], pa.int64()), pa.array([s for _, s in out], pa.binary())],
                                  names=["key", "shingles"])
    return run


def _intersect(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent``/100; words are separated by ASCII white
    space and compared with A-Z lower-cased.  ``component_id`` is the smallest
    id reachable over links.  Null and blank texts have no shingles and link
    with nothing; rows with a null id keep their links and take the smallest
    id that is not null, if any.  Ids are integers and may repeat.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))  # finds one row of a class again where ids repeat or are null
    profile = stored(texts.mapInArrow(_profile(width), _PROFILE), "shingle-sets")
    rows = profile.filter("not common").select("doc_id", "n", "key")
    classes = stored(profile.filter("not common and key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_hash")).alias("at"), F.first("n").alias("n"), F.first("bitmap", ignorenulls=True).alias("bitmap")),
        "shingle-classes")
    common = profile.filter("common").groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(
        COMMON_SHINGLES).toPandas()
    tokens, counts = common["key"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    order = np.argsort(tokens)
    common = spark.sparkContext.broadcast((tokens[order], counts[order]))
    total = classes.agg(F.sum("n")).first()[0] or 0
    buckets = int(total * (100 - percent) // 100 // RUN_SHINGLES) + 1
    meeting = stored(texts.select("doc_id", "text").mapInArrow(_meeting_shingles(width, percent, common), _MEETING), "meeting-shingles")

    def tiles(meeting: DataFrame, ordered: bool) -> DataFrame:
        packed = meeting.mapInArrow(_packed(common, buckets, percent if ordered else None), "bucket int, records binary")
        return stored(packed.groupBy("bucket").applyInArrow(_tiles(percent), _TILE).distinct(), "shingle-tiles")

    near = tiles(meeting.select("key", "n", F.col("key").alias("root"), "sample"), ordered=False)
    links = _linked(near.withColumn("root", F.col("key")), classes, texts, width, percent, True)
    roots = connected_components(links).withColumnRenamed("vertex", "key")
    root = F.coalesce("root", "key")
    rest = tiles(meeting.join(roots, "key", "left").select("key", "n", root.alias("root"), "rare"), ordered=True)
    placed = rest.join(roots, "key", "left").withColumn("root", root)
    links = links.union(_linked(_with_visitors(placed), classes, texts, width, percent, False))
    roots = connected_components(links)
    named = classes.select("key", "doc_id").join(roots.withColumnRenamed("vertex", "key"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "root").select("key", "component_id")
    return rows.join(named, "key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _with_visitors(placed: DataFrame) -> DataFrame:
    """Members of shingles dealt over several tiles visit all of them, unless they are in the largest component there."""
    split = placed.filter("shingle is not null")
    largest = split.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"))
    leaders = split.select("shingle", "tile", "leader").distinct()
    visitors = split.join(largest, "shingle").filter("root != largest").select("shingle", "key", "root").distinct()
    return placed.select("leader", "key", "root").union(visitors.join(leaders, "shingle").select("leader", "key", "root"))


def _linked(tiles: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int,
            first_round: bool) -> DataFrame:
    """Verified links between classes that meet in a tile and lie under different roots."""
    members = tiles.select("leader", "key", "root").distinct().join(classes.select("key", "n", "bitmap"), "key")
    count = tiles.count() // 50_000 + 1
    pairs = stored(members.groupBy(F.pmod(F.xxhash64("leader"), F.lit(count)).alias("bucket")).applyInArrow(
        _propose(percent, first_round), "a long, b long").distinct(), "shingle-pairs")
    asked = pairs.select(F.col("a").alias("key")).union(pairs.select(F.col("b").alias("key"))).distinct()
    wanted = classes.join(asked, "key", "left_semi").select("key", "at")
    same = texts["doc_id"].eqNullSafe(F.col("at.doc_id")) & (texts["text_hash"] == F.col("at.text_hash"))
    arrays = stored(texts.join(wanted, same).select(
        texts["doc_id"], "text", "key").mapInArrow(_arrays(width), "key long, shingles binary"), "shingle-arrays")
    arrays = arrays.dropDuplicates(["key"])
    both = pairs.join(arrays.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a").join(
        arrays.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    return stored(both.mapInArrow(_intersect(percent), "a long, b long"), "shingle-links")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
