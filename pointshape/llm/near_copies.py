"""Find documents that nearly copy each other: a set similarity join by chosen paths.

A document is the set of its distinct runs of five words.  Two documents are linked if their
sets have a Jaccard similarity of at least three quarters, and linked documents and what they
lead to form a component.

Each of several independent trees branches the documents by smallest hashes: at a node every
document follows a few randomly chosen hash functions, and documents with equal smallest hashes
go to the same child.  Similar documents share a path with high probability, others soon part.
Only nodes that are still too large branch again.  Small nodes are compared exhaustively: first
the smallest hashes tell which documents may be linked at all, then the full sets of these decide.
A node gives each document's component within it instead of all pairs.

Large nodes whose documents resemble each other are crowds of near copies, which branching would
only repeat.  Crowds that share documents form a group, and a
group is first compared with its hub, the document that most of its nodes hold.  Then every document
outside the group's largest component is compared with all others of the group, by pairs of blocks.

Documents with equal sets count once until the end, and so do nodes with equal documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pointshape.llm.shared import stored
from pointshape.llm.words import mix, raw_bytes, shingles, small_batches, words_of

LEAST = (75, 100)  # similarity as a fraction
_FUNCTIONS = 64  # smallest hashes kept for each document
_ALIKE = 32  # smallest hashes that linked documents share almost surely; 48 are expected at the least similarity
_TREES = 16
_NODE = 1000  # documents compared exhaustively
_DEPTH = 8
_BIN_BYTES = 1 << 24
_MARKS = 1 << 24  # bits that tell tasks which documents may be wanted
_SEEDS = mix(np.arange(1, _FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def paths(sketches: np.ndarray, nodes: np.ndarray, tree: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Children of documents at nodes: the document's position and the child's name.

    Function i is followed at a node with probability 1 / (0.75 * functions), drawn from the
    node's name, so all documents of a node follow the same functions.  A node that drew none
    follows one, so no document is lost on the way.
    """
    least = LEAST[0] / LEAST[1]
    names, place = np.unique(nodes ^ mix((tree * 64 + level).astype(np.uint64)), return_inverse=True)
    draws = mix(names[:, None] ^ _SEEDS[None, :])
    taken = draws < np.uint64(2**64 / (least * _FUNCTIONS))
    taken[np.arange(len(names)), draws.argmin(axis=1)] = True
    document, function = np.nonzero(taken[place])
    step = mix(sketches[document, function].astype(np.uint64) + (function.astype(np.uint64) << np.uint64(32)))
    return document, mix(step ^ mix(nodes[document] + tree[document].astype(np.uint64)))


def positions(among: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted array, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def descend(sketches: np.ndarray, branching: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All nodes that documents reach on the last level: the document's position and the node's name.

    ``branching`` has the sorted names of the nodes that branch on, for each level before the last.
    """
    document, tree = np.repeat(np.arange(len(sketches)), _TREES), np.tile(np.arange(_TREES), len(sketches))
    taken, node = paths(sketches[document], np.zeros(len(document), np.uint64), tree, 0)
    for level, names in enumerate(branching, 1):
        document, tree = document[taken], tree[taken]
        on = positions(names, node) >= 0
        document, tree = document[on], tree[on]
        taken, node = paths(sketches[document], node[on], tree, level)
    return document[taken], node


def components(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each one's component, found breadth first.

    ``linked`` takes one member and all that are not reached yet, and gives those it is linked to.
    """
    root, rest = np.full(n, -1), np.arange(n)
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        rest = rest[root[rest] < 0]
        while queue and len(rest):
            found = linked(queue.pop(), rest)
            root[found] = first
            queue += found.tolist()
            rest = rest[root[rest] < 0]
    return root


def sketch_components(sketches: np.ndarray) -> np.ndarray:
    """Components of documents that agree in so many smallest hashes that they may be linked."""
    return components(len(sketches), lambda one, rest: rest[(sketches[rest] == sketches[one]).sum(axis=1) >= _ALIKE])


def node_components(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Components of sets that are linked by their exact similarity."""
    sizes = np.diff(offsets)
    _, member = np.unique(hashes, return_inverse=True)
    mark = np.zeros(int(member.max()) + 1 if len(member) else 1, np.int32)

    def linked(one: int, rest: np.ndarray) -> np.ndarray:
        close = rest[(sizes[rest] * LEAST[1] >= sizes[one] * LEAST[0]) & (sizes[one] * LEAST[1] >= sizes[rest] * LEAST[0])]
        if not len(close):
            return close
        own, lengths = member[offsets[one] : offsets[one + 1]], sizes[close]
        mark[own] = 1
        at = np.repeat(offsets[close] - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
        common = np.add.reduceat(mark[member[at]], np.cumsum(lengths) - lengths)
        mark[own] = 0
        return close[common * LEAST[1] >= (lengths + sizes[one] - common) * LEAST[0]]

    return components(len(sizes), linked)


def connected(links: DataFrame) -> DataFrame:
    """The smallest document reachable from each linked one: columns ``doc`` and ``root``.

    ``links`` has ``doc`` and ``root``.  In turn, every document's larger neighbours and then its
    smaller ones are linked to the smallest neighbour, until each document has one link only, to a
    document that has none itself.
    """
    links = stored(links.where("doc != root").select(F.greatest("doc", "root").alias("a"), F.least("doc", "root").alias("b")), "links")
    repeated = True
    while True:
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.lit(None).cast("long")))
        ends = ends.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"), (F.count("*") > F.count("b")).alias("is_root"))
        if not ends.agg(F.max(F.expr("least < most or (is_root and least is not null)"))).first()[0]:
            found = links.select(F.col("a").alias("doc"), F.col("b").alias("root"))
            return found.distinct() if repeated else found
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, repeated = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links"), False


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two hashes that identify the set, and the smallest hash under each function."""
    for batch in small_batches(batches, "text"):
        hashes, offsets = shingles(words_of(batch["text"], lower=True))
        full = np.flatnonzero(np.diff(offsets))
        at, n = offsets[full], len(batch)
        names, sketch = np.zeros((2, n), np.uint64), np.zeros((n, _FUNCTIONS), "<u4")
        if len(full):
            names[0, full] = np.add.reduceat(hashes, at)
            names[1, full] = np.add.reduceat(mix(hashes ^ _SEEDS[0]), at)
            for i, seed in enumerate(_SEEDS):
                sketch[full, i] = np.minimum.reduceat(((hashes ^ seed) * seed) >> np.uint64(32), at)
        yield pa.record_batch(
            [batch["doc"], pa.array(np.diff(offsets)), *(pa.array(x.view(np.int64)) for x in names), pa.array([x.tobytes() for x in sketch], pa.binary())],
            names=["doc", "n_shingles", "name", "check", "sketch"],
        )


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full set of each wanted document: columns ``doc`` and ``shingles``.

    A bit for the hash of every wanted document travels to the tasks, so that they leave out most
    other texts where they are read.  The join drops the few whose bit was set by another document.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(_MARKS))
    bits = wanted.select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc), {_MARKS}) % 64 as int))").alias("bit"))
    bits = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(_MARKS // 64, np.int64)
    marks[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            slots = whole["slot"].to_numpy()
            marked = whole.filter(pa.array((shared.value[slots >> 6] >> (slots & 63) & 1).astype(bool)))
            for batch in small_batches(iter([marked]), "text"):
                hashes, offsets = shingles(words_of(batch["text"], lower=True))
                found = pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
                yield pa.record_batch([batch["doc"], found], names=["doc", "shingles"])

    found = docs.select("doc", "text", slot.alias("slot")).mapInArrow(sets, "doc long, shingles binary")
    return found.join(wanted, "doc").dropDuplicates(["doc"])


def _by_node(nodes: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """The table in the order of its nodes, and where each node's rows begin and end."""
    nodes = nodes.sort_by([("node", "ascending"), ("doc", "ascending")])
    edges = np.flatnonzero(np.diff(nodes["node"].to_numpy())) + 1
    return nodes, list(zip([0, *edges.tolist()], [*edges.tolist(), len(nodes)]))


def _alike(nodes: pa.Table) -> pa.Table:
    """Cut each node into parts of documents that resemble each other by their sketches; lone ones are left out."""
    nodes, ranges = _by_node(nodes)
    sketches = np.frombuffer(raw_bytes(nodes["sketch"].combine_chunks())[0].tobytes(), "<u4").reshape(len(nodes), -1)
    root = np.concatenate([a + sketch_components(sketches[a:b]) for a, b in ranges])
    doc, node = nodes["doc"].to_numpy(), nodes["node"].to_numpy()
    part = mix(node.view(np.uint64) ^ mix(doc[root].view(np.uint64))).view(np.int64)
    several = np.bincount(root)[root] > 1
    return pa.table({"doc": doc[several], "node": part[several]})


def _compare(nodes: pa.Table) -> pa.Table:
    """Link each document to the first of its component within the node, by the full sets."""
    nodes, ranges = _by_node(nodes)
    data, offsets = raw_bytes(nodes["shingles"].combine_chunks())
    hashes, offsets = np.frombuffer(data.tobytes(), np.uint64), offsets // 8
    root = np.concatenate([a + node_components(offsets[a : b + 1] - offsets[a], hashes[offsets[a] : offsets[b]]) for a, b in ranges])
    doc, linked = nodes["doc"].to_numpy(), np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"doc": doc[linked], "root": doc[root[linked]]})


def _once(nodes: DataFrame, most: int | None = None) -> DataFrame:
    """Keep one of the nodes that hold the same documents, at least two and ``most`` if given."""
    members = nodes.groupBy("node").agg(F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("members"), F.count("*").alias("n"))
    members = members.where("n > 1" if most is None else f"n > 1 and n <= {most}")
    return nodes.join(members.groupBy("members", "n").agg(F.min("node").alias("node")).select("node"), "node").select("doc", "node")


def _in_bins(nodes: DataFrame, column: str) -> GroupedData:
    """Group whole nodes into bins of about ``_BIN_BYTES`` of a column, so that no small node costs a call of its own."""
    size = nodes.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return nodes.groupBy(F.pmod(F.xxhash64("node"), F.lit(size // _BIN_BYTES + 1)))


def _on_paths(documents: DataFrame, branching: list[np.ndarray], found: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Apply ``found`` to the documents' keys and sketches and the nodes that they reach.

    Paths follow from a sketch alone, so they are followed anew instead of being joined with the sketches.
    """
    names = documents.sparkSession.sparkContext.broadcast(branching)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                sketches = np.frombuffer(raw_bytes(batch["sketch"])[0].tobytes(), "<u4").reshape(len(batch), -1)
                yield from found(batch["doc"], sketches, *descend(sketches, names.value)).to_batches()

    return documents.select("doc", "sketch").mapInArrow(follow, schema)


def _reached(docs: pa.Array, sketches: np.ndarray, document: np.ndarray, node: np.ndarray) -> pa.Table:
    return pa.table({"doc": docs.take(pa.array(document)), "node": pa.array(node.view(np.int64))})


def _likeness(documents: DataFrame, branching: list[np.ndarray], names: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How many documents of each named node may be linked with its first one, by their sketches."""
    shared = documents.sparkSession.sparkContext.broadcast((names, firsts))

    def alike(docs: pa.Array, sketches: np.ndarray, document: np.ndarray, node: np.ndarray) -> pa.Table:
        names, firsts = shared.value
        at = positions(names, node)
        document, at = document[at >= 0], at[at >= 0]
        same = (sketches[document] == firsts[at]).sum(axis=1) >= _ALIKE
        held, count = np.unique(at[same], return_counts=True)
        return pa.table({"at": held, "alike": count})

    found = _on_paths(documents, branching, alike, "at long, alike long").groupBy("at").agg(F.sum("alike").alias("alike")).toArrow()
    counts = np.zeros(len(names), np.int64)
    counts[found["at"].to_numpy()] = found["alike"].to_numpy()
    return counts


def branched(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The nodes of all trees, and the crowds, if any.

    ``documents`` has doc and sketch.  The nodes have doc and node; only those with at most ``_NODE``
    documents are to be compared.  The crowds also have ``first``, their smallest document.  A crowd is a
    larger node most of whose documents resemble the first one: branching would only repeat it in many
    children.  Larger nodes of other documents branch on; their names, at most one for ``_NODE`` rows, travel to the tasks.
    """
    nodes, crowds, branching = [], [], []
    for level in range(_DEPTH):
        grown = stored(_on_paths(documents, branching, _reached, "doc long, node long"), "nodes")
        nodes.append(grown)
        large = grown.groupBy("node").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where(F.col("n") > _NODE)
        large = F.broadcast(large).join(documents.select(F.col("doc").alias("first"), "sketch"), "first").toArrow()
        if not len(large):
            break
        names, n = large["node"].to_numpy().view(np.uint64), large["n"].to_numpy()
        order = np.argsort(names)
        large, names, n = large.take(pa.array(order)), names[order], n[order]
        firsts = np.frombuffer(raw_bytes(large["sketch"].combine_chunks())[0].tobytes(), "<u4").reshape(len(large), -1)
        is_crowd = np.full(len(large), level == _DEPTH - 1) | (_likeness(documents, branching, names, firsts) * 2 >= n)
        if is_crowd.any():
            found = documents.sparkSession.createDataFrame(large.select(["node", "first"]).filter(pa.array(is_crowd)))
            crowds.append(grown.join(F.broadcast(found), "node").select("doc", "node", "first"))
        if is_crowd.all():
            break
        branching = [*branching, names[~is_crowd]]
    return reduce(DataFrame.union, nodes), stored(reduce(DataFrame.union, crowds), "crowds") if crowds else None


def crowd_groups(crowd: DataFrame) -> DataFrame:
    """Large nodes that share documents, merged: each document once, with its ``crowd``, that one's size ``n`` and ``hub``."""
    together = connected(crowd.select("doc", F.col("first").alias("root")))
    members = crowd.groupBy("doc").agg(F.count("*").alias("times")).join(together, "doc", "left")
    members = stored(members.select("doc", "times", F.coalesce("root", "doc").alias("crowd")), "crowds")
    hub = F.max_by("doc", F.struct("times", -F.col("doc"))).alias("hub")
    return members.join(F.broadcast(members.groupBy("crowd").agg(F.count("*").alias("n"), hub)), "crowd").drop("times")


def around_hubs(groups: DataFrame) -> DataFrame:
    """Cut each group into blocks that all hold its hub: doc and node."""
    n_blocks = F.ceil(F.col("n") / _NODE)
    every = F.sequence(F.lit(0).cast("long"), n_blocks - 1)
    blocks = F.when(F.col("doc") == F.col("hub"), every).otherwise(F.array(F.pmod(F.xxhash64("doc"), n_blocks)))
    return groups.withColumn("block", F.explode(blocks)).select("doc", F.xxhash64("crowd", "block").alias("node"))


def across_components(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes in which all documents of a group meet that may still join components: doc and node.

    The documents of the largest component need not meet each other again.  They and the others are
    cut into blocks, and each pair of blocks with at least one of the others makes a node.
    """
    own = groups.join(roots, "doc", "left").select("doc", "crowd", F.coalesce("root", "doc").alias("root"))
    parts = own.groupBy("crowd", "root").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("crowd").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("most")).where("n > most.n")
    blocks = lambda n: F.ceil(n * 2 / _NODE)
    loose = blocks(F.col("n") - F.col("most.n"))
    sizes = sizes.select("crowd", F.col("most.root").alias("most"), loose.alias("loose"), blocks(F.col("most.n")).alias("firm"))
    is_firm, place = F.col("root") == F.col("most"), F.xxhash64("doc")
    block = F.when(is_firm, F.col("loose") + F.pmod(place, "firm")).otherwise(F.pmod(place, "loose"))
    others = F.sequence(F.lit(0).cast("long"), F.col("loose") + F.when(is_firm, 0).otherwise(F.col("firm")) - 1)
    met = own.join(F.broadcast(sizes), "crowd").withColumn("block", block).withColumn("other", F.explode(others))
    pair = F.xxhash64("crowd", F.least("block", "other"), F.greatest("block", "other"))
    return met.where("block != other").select("doc", pair.alias("node"))


def node_links(nodes: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare the documents of each node: columns ``doc`` and ``root``, the first of its component there."""
    nodes = stored(nodes.join(sketches, "doc"), "nodes")
    parts = stored(_in_bins(nodes, "sketch").applyInArrow(_alike, "doc long, node long"), "parts")
    parts = stored(_once(parts).join(shingle_sets(docs, parts.select("doc").distinct()), "doc"), "parts")
    return _in_bins(parts, "shingles").applyInArrow(_compare, "doc long, root long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``n_shingles``, ``component_id`` (its smallest key) and ``kept``.

    Null, empty and blank texts have no shingles and are linked with nothing; they are kept.
    Keys are whole numbers; rows with a null key are left out, and rows with equal keys are
    one document if their texts agree and are linked otherwise.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where(F.col("doc").isNotNull())
    sketched = stored(docs.mapInArrow(_sketch, "doc long, n_shingles long, name long, check long, sketch binary"), "sketches")
    same = ["name", "check", "n_shingles"]
    full = sketched.where("n_shingles > 0")
    classes = stored(full.groupBy(*same).agg(F.min("doc").alias("root")), "classes")
    first = full.join(classes.withColumnRenamed("root", "doc"), ["doc", *same])
    sketches = stored(first.select("doc", "sketch").dropDuplicates(["doc"]), "sketches")
    nodes, crowd = branched(sketches)
    nodes = _once(nodes, _NODE)
    if crowd is None:
        roots = connected(node_links(nodes, sketches, docs))
    else:
        groups = stored(crowd_groups(crowd), "groups")
        roots = connected(node_links(nodes.union(around_hubs(groups)), sketches, docs))
        apart = stored(across_components(groups, roots), "apart")
        if not apart.isEmpty():
            roots = connected(roots.union(node_links(apart, sketches, docs)))
    own = classes.select(*same, F.col("root").alias("doc")).join(roots, "doc", "left")
    own = own.select(*same, F.coalesce("root", "doc").alias("component_id"))
    found = sketched.select("doc", *same).join(own, same, "left").withColumn("component_id", F.coalesce("component_id", "doc"))
    return found.select(F.col("doc").alias(key), "n_shingles", "component_id", (F.col("doc") == F.col("component_id")).alias("kept"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that each document belongs to, and whether it is the one to keep."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
