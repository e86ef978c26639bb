"""Groups of near items, found from keys that near items share.

Each item first meets one leader of its key, which joins most of a group. Where items of different
groups still share a key, they meet in blocks. Profiles tell which of them could not be near: counts
of an item's parts by hash, which never differ by more than the parts do. Items with a possible
partner then meet again with their parts, and are compared where they lie until groups are one or no
pair is left. So a block never gives more rows than it has items, and each pair is compared under
one key only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import saved
from motionframe.llm.components import connected
from motionframe.llm.url_filter import bloom_filter

#: Counters of a profile. Each holds up to 255.
COUNTERS = 256
#: Items of a key are dealt into blocks of about so many.
BLOCK = 1000

#: Whether items of the sizes could be near, from how many parts one has more and how many it has less.
Could = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
Near = Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]


def profile(parts: np.ndarray) -> bytes:
    counts = np.bincount((parts % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows, which come block by block, in tables that cut no block."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        start = int(_starts(held)[-1]) if len(held) else 0
        if start:
            yield held.slice(0, start).combine_chunks()
            held = held.slice(start)
    if held is not None and len(held):
        yield held.combine_chunks()


def _starts(rows: pa.Table) -> np.ndarray:
    key, place = rows["key"].to_numpy(), rows["place"].to_numpy()
    return np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (place[1:] != place[:-1])]))


def _cross_pairs(starts: np.ndarray, groups: np.ndarray, slots: np.ndarray, most: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all two members of different groups within each block, some thousands at a time.

    Members of one slot meet only in the block that has no other slot.
    """
    held, size = [], 0
    for start, end in zip(starts, np.append(starts[1:], len(groups)), strict=True):
        mixed = slots[start] != slots[start:end].max() or slots[start] != slots[start:end].min()
        step = max(1, 200_000 // (end - start))
        for at in range(start, end, step):
            x, y = np.arange(at, min(end, at + step))[:, None], np.arange(at, end)
            meet = (x < y) & (groups[x] != groups[y])
            if mixed:
                meet &= slots[x] != slots[y]
            i, j = np.nonzero(meet)
            held.append((at + i, at + j))
            size += len(i)
            if size > most:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def open_pairs(rows: pa.Table, groups: np.ndarray, profiles: np.ndarray, could: Could) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of different groups within each block that could be near, the closest first.

    ``before`` has the lesser keys of each row's item; pairs that share one of them are left to it.
    """
    before, sizes = [frozenset(k) for k in rows["before"].to_pylist()], rows["size"].to_numpy().astype(np.int64)
    found = [np.zeros((3, 0), np.int64)]
    for a, b in _cross_pairs(_starts(rows), groups, rows["slot"].to_numpy()):
        for at in range(0, len(a), 20_000):
            x, y = a[at : at + 20_000], b[at : at + 20_000]
            change = np.abs(sizes[x] - sizes[y])  # one of the two has at least so many parts more
            keep = could(sizes[x], sizes[y], change, np.zeros_like(change))
            x, y = x[keep], y[keep]
            change = profiles[y].astype(np.int16) - profiles[x]
            more, all_changes = np.maximum(change, 0).sum(axis=1), np.abs(change).sum(axis=1)
            keep = could(sizes[x], sizes[y], more, all_changes - more)
            x, y, apart = x[keep], y[keep], all_changes[keep]
            first = np.array([before[i].isdisjoint(before[j]) for i, j in zip(x.tolist(), y.tolist(), strict=True)], bool)
            found.append(np.stack([apart[first], x[first], y[first]]))
    apart, a, b = np.hstack(found)
    order = np.argsort(apart, kind="stable")
    return a[order], b[order]


def _codes(names: pa.ChunkedArray) -> np.ndarray:
    return names.combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)


def _with_partner(could: Could) -> Callable:
    """Those of the rows that could be near another one of their block."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            profiles = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.uint8).reshape(-1, COUNTERS)
            places = np.unique(np.concatenate(open_pairs(rows, _codes(rows["root"]), profiles, could)))
            yield from rows.drop_columns(["profile"]).take(pa.array(places)).to_batches()

    return kept


def _links(could: Could, near: Near, kind: type) -> Callable:
    """Pairs (a, b) of near items that join the groups of each block."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            bodies = [np.frombuffer(v, kind) for v in rows["body"].to_pylist()]
            profiles = np.frombuffer(b"".join(map(profile, bodies)), np.uint8).reshape(-1, COUNTERS)
            groups, links = _codes(rows["root"]), []
            a, b = open_pairs(rows, groups, profiles, could)
            while len(a):
                found = near([bodies[i] for i in a[:500]], [bodies[i] for i in b[:500]])
                for i, j in zip(a[:500][found], b[:500][found], strict=True):
                    if groups[i] != groups[j]:
                        groups[groups == groups[j]] = groups[i]
                        links.append((i, j))
                a, b = a[500:], b[500:]
                apart = groups[a] != groups[b]
                a, b = a[apart], b[apart]
            places = np.array(links, np.int64).reshape(-1, 2)
            nodes = rows["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(places[:, 0])), nodes.take(pa.array(places[:, 1]))], ["a", "b"])

    return joined


PLACED = "key long, place long, slot int, node binary, root binary, size int, before array<long>"


def _by_block(rows: DataFrame, n_tasks: int) -> DataFrame:
    """``rows`` block by block, dealt to so many tasks: comparing takes longer than moving."""
    return rows.repartition(n_tasks, "key", "place").sortWithinPartitions("key", "place")


def _left_items(shared: DataFrame, items: DataFrame, roots: DataFrame, could: Could) -> DataFrame:
    """Items that share a key with one of another group that could be near, block by block.

    Items of the key's main group needn't meet each other. They are dealt into blocks, and so are
    the others; every block of others meets every block.
    """
    placed = shared.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    counted = placed.groupBy("key", "root").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("leader")
    ).groupBy("key").agg(
        F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.bit_xor("who").alias("who"), F.min("leader").alias("leader"),
    )
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    # Two items alone have met. Of keys with the same nodes one is enough.
    once = counted.where("groups > 1 and n > 2").groupBy("who", "n").agg(F.min(F.struct("key", "main", "leader")).alias("one")).select("one.*", "n")
    split = once.select(
        "key", F.col("main.root").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("few"), blocks(F.col("main.n")).alias("many"),
        F.when(F.col("n") <= BLOCK, F.col("leader")).alias("met"),  # it has met all others
    )
    own = lambda n: F.pmod(F.xxhash64("node", "key"), F.col(n)).cast("int")
    is_main = F.col("root") == F.col("main")
    open_keys = saved(
        placed.join(split, "key").withColumn("slot", F.when(is_main, F.col("few") + own("many")).otherwise(own("few"))), "open-keys"
    )
    keys = open_keys.groupBy("node").agg(F.collect_list("key").alias("keys"))
    first = F.sequence(F.lit(0), F.col("few") - 1)
    partners = F.when(is_main, first).otherwise(F.sequence(F.lit(0), F.col("few") + F.col("many") - 1))
    place = F.shiftleft(F.least("slot", "partner").cast("long"), 31) + F.greatest("slot", "partner")
    rows = (
        open_keys.where("met is null or node <> met").join(keys, "node").join(items, "node")
        .select("*", F.explode(partners).alias("partner"))
        .select("key", place.alias("place"), "slot", "node", "root", F.col("size").cast("int"), F.filter("keys", lambda k: k < F.col("key")).alias("before"), "profile")
    )
    return saved(_by_block(rows, 8 + open_keys.count() // 10_000).mapInArrow(_with_partner(could), PLACED), "left-items")


def _near_pairs(near: Near, kind: type) -> Callable:
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v, kind) for v in batch[c].to_pylist()] for c in ("x", "y"))
            keep = pa.array(near(x, y), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])

    return kept


def _possible(could: Could) -> Callable:
    """Those of the pairs (a, b) that could be near by their profiles."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, COUNTERS).astype(np.int16) for c in ("x", "y"))
            change = y - x
            more = np.maximum(change, 0).sum(axis=1)
            keep = pa.array(could(batch["m"].to_numpy(), batch["n"].to_numpy(), more, more - change.sum(axis=1)), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])

    return kept


def linked_groups(
    shared: DataFrame, items: DataFrame, fetch: Callable[[DataFrame], DataFrame], could: Could, near: Near, kind: type
) -> DataFrame:
    """node and root (the least node of its group) of all items linked to others, but the roots.

    ``shared`` has key, node and n (how many nodes have the key), ``items`` node, size and profile.
    ``fetch`` gives node and body of some nodes: numbers of type ``kind``, which ``near`` compares.
    """

    def links(pairs: DataFrame) -> DataFrame:
        bodies = fetch(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
        joined = pairs.join(bodies.select(F.col("node").alias("a"), F.col("body").alias("x")), "a").join(
            bodies.select(F.col("node").alias("b"), F.col("body").alias("y")), "b"
        )
        spread = joined.select("a", "b", "x", "y").repartition(8 + pairs.count() // 2000, "a", "b")  # comparing takes longer than moving
        return saved(spread.mapInArrow(_near_pairs(near, kind), "a binary, b binary"), "near-pairs")

    block = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("n") / BLOCK)).alias("block")
    dealt = shared.select("key", block, "node")
    leaders = dealt.groupBy("key", "block").agg(F.min("node").alias("b"))
    led = dealt.join(leaders, ["key", "block"]).where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    small = items.select("node", "size", "profile")
    compared = saved(
        led.join(small.toDF("a", "m", "x"), "a").join(small.toDF("b", "n", "y"), "b").select("a", "b", "m", "n", "x", "y")
        .mapInArrow(_possible(could), "a binary, b binary"),
        "pairs",
    )
    roots = connected(links(compared))
    left = _left_items(shared, small, roots, could)
    n = left.count()
    if not n:
        return roots
    met = left.join(fetch(left.select("node").distinct()), "node").select(*left.columns, "body")
    more = saved(_by_block(met, 8 + n // 500).mapInArrow(_links(could, near, kind), "a binary, b binary"), "near-pairs")
    return connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))


def bodies_of(docs: DataFrame, items: DataFrame, made: Callable, nodes: DataFrame) -> DataFrame:
    """node and body of all ``nodes``, each made from the text of one document.

    ``items`` has node with the doc_id and mark (fingerprint of the text) of such a document.
    """
    place = F.xxhash64("doc_id", "mark").alias("key")
    wanted = saved(items.join(nodes, "node", "left_semi").select("node", "doc_id", "mark"), "wanted-texts")
    n = wanted.count()
    if n and (few := bloom_filter(wanted.select(place), n, 16 * n)):  # spares other texts the shuffle
        docs = docs.where(few.holds(place))
    texts = docs.join(wanted.toDF("node", "id", "of"), (F.col("mark") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")))
    return saved(texts.select("node", "text").mapInArrow(made, "node binary, body binary").dropDuplicates(["node"]), "bodies")
