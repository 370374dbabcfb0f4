"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A sketch has REGISTERS buckets. Each keeps the least hash that fell into it, as the
number of its leading zeros and the next few bits: 16 bits instead of 64. Documents
whose packed registers agree on a whole band are candidates; the share of agreeing
registers, corrected for chance collisions, estimates their similarity and rules most
of the wrong ones out; the rest are compared on their full shingle sets.

Equal sets are one node from the start. In a band that many nodes share, each is first
compared with one node of the band alone. What this leaves in different components is
then gathered where sketches are similar, and compared inside tasks. These return only
links that join two components, fewer than there are members, whatever a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.llm.arrow_text import mix, row_slices, text_bytes, word_hashes
from pyrorisk.operators.components import connected_components, staged

SHINGLE_WORDS = 5
MIN_PERCENT = 75
REGISTERS = 160
BAND = 4
MANTISSA_BITS = 10
#: Chance that two different least hashes leave the same register: equal leading zeros (1/3) and equal bits after them.
COLLISION = 2.0 ** -MANTISSA_BITS / 3
#: Standard deviations below the threshold at which an estimate still counts as a candidate.
DEVIATIONS = 6

#: Nodes that a member of many shared bands is compared with at first.
CENTRES = 6
#: Sketches of one band that meet in a task.
BLOCK = 2048
#: Text of one block of documents whose full sets meet those of another in a task.
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
_VALUE_BITS = 50
_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words has one shingle, one without words none."""
    data, offsets = text_bytes(column)
    words, starts, _ = word_hashes(data, offsets)
    counts = np.bincount(np.searchsorted(offsets, starts, "right") - 1, minlength=len(column))
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        hashes[:len(words) - k] += np.where(left[:len(words) - k] > k, words[k:], 0)
        hashes *= _STEP
    hashes = mix(hashes)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        some = np.sort(hashes[end - count:end - count + max(1, count - SHINGLE_WORDS + 1)]) if count else hashes[:0]
        sets.append(some[np.append(True, some[1:] != some[:-1])] if count else some)
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of REGISTERS 16-bit registers for each set, which must not be empty.

    All members are dealt to buckets in turns, hashed anew each time, and a bucket keeps
    what the first turn that fills it brings. So the buckets of small sets are full, too.
    """
    registers = np.zeros((len(sets), REGISTERS), np.uint16)
    empty = np.ones((len(sets), REGISTERS), bool)
    turn, turns = 0, 1
    while (open_rows := np.flatnonzero(empty.any(1))).size:
        sizes = np.array([len(sets[i]) for i in open_rows])
        members = np.concatenate([sets[i] for i in open_rows])
        rows = np.repeat(np.arange(len(open_rows)), sizes)
        best = np.full(len(open_rows) * REGISTERS, np.iinfo(np.uint64).max)
        for k in range(turns):
            hashes = mix(members + np.uint64((turn + k + 1) * int(_STEP) % (1 << 64)))
            slots = rows * REGISTERS + (hashes >> np.uint64(_VALUE_BITS)).astype(np.int64) % REGISTERS
            values = (hashes & np.uint64((1 << _VALUE_BITS) - 1)) | np.uint64(k << _VALUE_BITS)
            np.minimum.at(best, slots, values)
        best = best.reshape(-1, REGISTERS)
        fills = empty[open_rows] & (best != np.iinfo(np.uint64).max)
        fraction, exponent = np.frexp((best & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.float64))
        zeros = (_VALUE_BITS - exponent).astype(np.uint64)
        bits = (np.maximum(fraction - 0.5, 0) * (2 << MANTISSA_BITS)).astype(np.uint64)
        of_turn = ((best >> np.uint64(_VALUE_BITS)) + np.uint64(turn)) * np.uint64(0x9E37)
        packed = (((zeros << np.uint64(MANTISSA_BITS)) | bits) ^ of_turn).astype(np.uint16)
        registers[open_rows] = np.where(fills, packed, registers[open_rows])
        empty[open_rows] &= ~fills
        turn, turns = turn + turns, min(2 * turns, 1 << 10)
    return registers


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, set_id, n_shingles and registers of every row; set_id and registers are null without words.

    text_id and set_id are 64-bit hashes of the text and of its shingle set.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, end in row_slices(texts, SLICE_BYTES):
                sets = shingle_sets(texts.slice(start, end - start))
                full = [i for i, s in enumerate(sets) if len(s)]
                set_ids, registers = [None] * len(sets), [None] * len(sets)
                for i, row in zip(full, sketch([sets[i] for i in full])):
                    set_ids[i] = int(mix(np.array([mix(sets[i] + _STEP).sum(dtype=np.uint64)])).view(np.int64)[0])
                    registers[i] = row.tobytes()
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_id"), pa.array(set_ids, pa.int64()),
                     pa.array(map(len, sets), pa.int64()), pa.array(registers, pa.binary())],
                    ["doc_id", "text_id", "set_id", "n_shingles", "registers"])

    picked = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return picked.mapInArrow(sketched, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, text_id bigint, "
                                       "set_id bigint, n_shingles bigint, registers binary")


def _may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the estimated similarity of sketches may reach the threshold."""
    least = MIN_PERCENT / 100
    least -= DEVIATIONS * np.sqrt(least * (1 - least) / REGISTERS)
    return ((a == b).mean(-1) - COLLISION) / (1 - COLLISION) >= least


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (u, v) of nodes whose sketches are similar enough."""
    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["u", "v"]).filter(pa.array(_may_be_similar(_registers(batch.column("a")), _registers(batch.column("b")))))

    sides = (pairs.join(nodes.select(F.col("node").alias("u"), F.col("registers").alias("a")), "u")
             .join(nodes.select(F.col("node").alias("v"), F.col("registers").alias("b")), "v"))
    return sides.select("u", "v", "a", "b").mapInArrow(estimated, "u bigint, v bigint")


def _cells(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """The rows of each combination of ``names``, by which ``batches`` are sorted."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in names], axis=1)
        starts = np.flatnonzero(np.append(len(keys) > 0, (keys[1:] != keys[:-1]).any(1)))
        for start, end in zip(starts, np.append(starts[1:], len(keys))):
            cell = tuple(keys[start])
            if held and cell != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, end - start))
            last = cell
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _joined(roots: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """One of ``others`` for each of their roots; all of these become the root of i, in place."""
    joined, first = np.unique(roots[others], return_index=True)
    roots[np.isin(roots, joined)] = roots[i]
    return others[first]


def _similar_roots(members: DataFrame) -> DataFrame:
    """Pairs (u, v) of roots with similar sketches in one key, from ``members`` (key, node, root, registers).

    Members of a key are dealt to blocks of about BLOCK, and every two blocks meet in one
    task. Roots that are connected there already are not paired again.
    """
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    dealt = (members.join(sizes, "key").withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("key", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"), "root", "registers"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((2, 0), np.int64)]
        for cell in _cells(batches, ["key", "low", "high"]):
            before, registers = cell["root"].to_numpy(), _registers(cell["registers"])
            roots = before.copy()
            for i in range(len(roots) - 1):
                rest = i + 1 + np.flatnonzero(roots[i + 1:] != roots[i])
                rest = rest[_may_be_similar(registers[i], registers[rest])]
                if len(rest):
                    others = _joined(roots, i, rest)
                    found.append(np.stack([np.full(len(others), before[i]), before[others]]))
        u, v = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_pydict({"u": u, "v": v})

    return (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(compared, "u bigint, v bigint").distinct())


def joining_links(sets: list[np.ndarray], roots: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links between ``sets`` that connect all roots that any link between them connects.

    Sets of the same block are compared only if there is no other block.
    """
    sizes, roots, found = np.array([len(s) for s in sets]), roots.copy(), []
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingles, kind="stable")]
    counts = np.bincount(shingles)
    starts = np.cumsum(counts) - counts
    within = (blocks == blocks[0]).all()
    for i, own in enumerate(np.split(shingles, np.cumsum(sizes)[:-1])):
        open_ = (roots != roots[i]) & (within | (blocks != blocks[i]))
        open_[:i] = False
        if not open_.any():
            continue
        lengths = counts[own]
        places = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        linked = np.flatnonzero(open_ & (100 * shared >= MIN_PERCENT * (sizes[i] + sizes - shared)))
        if len(linked):
            found += [(i, int(j)) for j in _joined(roots, i, linked)]
    return found


def _links_within(members: DataFrame) -> DataFrame:
    """Links (u, v) between nodes of one cluster that join its roots, from ``members`` (cluster, node, root, text).

    The nodes of a cluster's largest root meet only the others, not each other.
    """
    roots = members.groupBy("cluster", "root").agg(F.sum(F.octet_length("text")).alias("n"))
    sizes = (roots.groupBy("cluster").agg(F.max(F.struct("n", "root")).alias("_most"), F.sum("n").alias("_n"))
             .select("cluster", F.col("_most.root").alias("_main"), F.ceil(F.col("_most.n") / BLOCK_BYTES).cast("int").alias("_first"),
                     F.ceil((F.col("_n") - F.col("_most.n")) / BLOCK_BYTES).cast("int").alias("_rest")))
    main, place = F.col("root") == F.col("_main"), F.xxhash64("node")
    own = F.when(main, F.pmod(place, "_first")).otherwise(F.col("_first") + F.pmod(place, "_rest")).cast("int")
    others = F.sequence(F.when(main, F.col("_first")).otherwise(0), F.col("_first") + F.col("_rest") - 1)
    dealt = (members.join(sizes, "cluster").withColumn("own", own).withColumn("_other", F.explode(others))
             .select("cluster", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"), "own", "node", "root", "text"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches, ["cluster", "low", "high"]):
            texts, node = cell["text"].combine_chunks(), cell["node"].to_numpy()
            sets = [s for start, end in row_slices(texts, SLICE_BYTES) for s in shingle_sets(texts.slice(start, end - start))]
            links = joining_links(sets, cell["root"].to_numpy(), cell["own"].to_numpy())
            if links:
                u, v = np.array(links).T
                yield pa.RecordBatch.from_pydict({"u": node[u], "v": node[v]})

    return (dealt.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
            .mapInArrow(compared, "u bigint, v bigint"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v) of nodes in ``texts`` (node, text) whose full shingle sets are similar enough."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = part.column("a").dictionary_encode()
                known = shingle_sets(texts.dictionary)
                similar = []
                for a, b in zip(texts.indices.to_pylist(), shingle_sets(part.column("b"))):
                    both = np.sort(np.concatenate([known[a], b]))
                    shared = int((both[1:] == both[:-1]).sum())
                    similar.append(100 * shared >= MIN_PERCENT * (len(both) - shared))
                yield part.select(["u", "v"]).filter(pa.array(similar, pa.bool_()))

    sides = (pairs.join(texts.select(F.col("node").alias("u"), F.col("text").alias("a")), "u")
             .join(texts.select(F.col("node").alias("v"), F.col("text").alias("b")), "v"))
    return sides.select("u", "v", "a", "b").mapInArrow(compared, "u bigint, v bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, text_id, root and kept of every row of ``docs`` (doc_id, text).

    Two rows are linked if their shingle sets share MIN_PERCENT of their union;
    component_id is the smallest doc_id reachable over links. Texts without words are
    linked with nothing and have no root. A row without a doc_id passes links on but
    names no component. ``kept`` holds for rows whose doc_id is the component_id, for
    each of them where such a row is repeated.
    """
    rows = staged(sketch_documents(docs), "sketches")
    nodes = staged(rows.filter("set_id is not null").groupBy("set_id")
                   .agg(F.min(F.struct("text_id", "registers")).alias("_least"), F.min("doc_id").alias("doc_id"))
                   .select("set_id", F.col("_least.text_id").alias("node"), "_least.registers", "doc_id"), "nodes")
    # Four 16-bit registers are one 64-bit key.
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND))))
    keys = nodes.select("node", F.explode(bands).alias("key"))
    # Bands take their least node in one of CENTRES orders, so that members of a large group meet several others.
    flip = F.xxhash64(F.pmod("key", F.lit(CENTRES)))
    least = (keys.groupBy("key").agg(F.min(F.col("node").bitwiseXOR(flip)).alias("v"), F.count("*").alias("n")).filter("n > 1")
             .select("key", F.col("v").bitwiseXOR(flip).alias("v")))
    shared = staged(keys.join(least, "key"), "bands")

    first = staged(_likely(shared.filter("node <> v").select(F.col("node").alias("u"), "v").distinct(), nodes), "pairs")
    texts = staged(docs.select(F.xxhash64("text").alias("node"), "text").join(shared.select("node").distinct(), "node", "left_semi")
                   .groupBy("node").agg(F.first("text").alias("text")), "texts")
    links = staged(_confirmed(first, texts), "links")
    roots = connected_components(links)

    # Bands whose nodes are not yet all in one component.
    placed = shared.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("key").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).filter("_a <> _b").select("key")
    apart = staged(placed.join(split, "key", "left_semi"), "apart")
    clusters = connected_components(_similar_roots(apart.join(nodes.select("node", "registers"), "node")))
    members = (apart.select("node", "root").distinct()
               .join(clusters.select(F.col("node").alias("root"), F.col("root").alias("cluster")), "root").join(texts, "node"))
    roots = connected_components(links.union(_links_within(members)))

    placed = nodes.join(roots, "node", "left").select("set_id", "doc_id", F.coalesce("root", "node").alias("root"))
    names = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, "root").select("set_id", "root", "component_id")
    return (rows.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_id", "root")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest doc_id.

    Texts without words belong to no group; of equal rows among them one stays, too.
    """
    key = [F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id")]
    groups = near_duplicate_groups(docs).filter("kept")
    grouped = groups.filter("root is not null").groupBy("root").agg(F.min(F.struct(*key)).alias("_one")).select("_one.*")
    chosen = grouped.union(groups.filter("root is null").select(*key).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_id"))
    return docs.join(chosen, same).dropDuplicates(["_doc_id", "_text_id"]).select(*docs.columns)
