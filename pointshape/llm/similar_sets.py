"""Find all documents whose sets of word runs are alike: a blocked product of the document by n-gram matrix.

A document is a row of a sparse matrix with a 1 for each of its distinct runs of three words.  The
product of this matrix with its transpose counts what two documents have in common, and two of them
are linked if that is at least nine tenths of what they have together.  The result is exact:

1. Sizes bound how far linked sets may differ.  Documents of similar size are cut into one part more
   than that many n-grams can touch, by a hash of the n-gram.  Linked documents thus agree in a whole
   part, and documents that agree in none never meet.
2. Documents that lead to each other by equal parts form a group, a block on the matrix's diagonal.
   Everything outside the blocks is known to be too small.  Small groups are multiplied whole.
3. A large group is cut into blocks of rows.  First each block is multiplied with itself and the
   group's hub, the document that shares most parts.  What that does not link to the hub is then
   multiplied with every other block whose sizes allow a link.

Within a block, n-grams that only one document has are left out, and overlaps are added up over
ranges of the others.  Documents with equal sets count once until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.llm.near_copies import components, connected
from pointshape.llm.shared import stored
from pointshape.llm.words import mix, raw_bytes, shingles, small_batches, words_of

LEAST = (90, 100)  # similarity as a fraction
NGRAM = 3
ROWS = 1024  # documents of a block
_COLUMNS = 4096  # n-grams that are multiplied at once
_BIN_BYTES = 1 << 22


def size_steps(largest: int, least: tuple[int, int] = LEAST) -> np.ndarray:
    """Where ranges of set sizes begin, so that linked documents lie in one range or in neighbouring ones."""
    steps = [1, 2]
    while steps[-2] <= largest:
        steps.append(max(steps[-1] + 1, -(-steps[-1] * least[1] // least[0])))
    return np.array(steps)


def equal_parts(hashes: np.ndarray, offsets: np.ndarray, least: tuple[int, int] = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Names of every set's parts, end to end, and the offsets of the sets.

    Sets a and b are linked only if they differ in at most (1 - s) / (1 + s) * (|a| + |b|) n-grams,
    where s is the least similarity.  A set is cut up twice, for its own range of sizes and for the
    next one, so that it meets larger sets too.
    """
    sizes = np.diff(offsets)
    steps = size_steps(int(sizes.max(initial=1)), least)
    step = np.searchsorted(steps, sizes, "right") - 1
    owner, found, owners = np.repeat(np.arange(len(sizes)), sizes), [], []
    for upper in (step + 1, step + 2):
        differ = 2 * (steps[upper] - 1) * (least[1] - least[0]) // (least[1] + least[0])
        parts = np.where(sizes > 0, differ + 1, 0)
        first = np.cumsum(parts) - parts
        place = first[owner] + (mix(hashes + np.uint64(5)) % parts[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        held, at = np.unique(place[order], return_index=True)
        names = np.zeros(int(parts.sum()), np.uint64)
        names[held] = np.add.reduceat(mix(hashes[order]), at) if len(at) else names[:0]
        of = np.repeat(np.arange(len(sizes)), parts)
        salt = (np.arange(len(names)) - first[of]).astype(np.uint64) + (upper[of].astype(np.uint64) << np.uint64(40))
        found.append(mix(names + mix(salt)))
        owners.append(of)
    of = np.concatenate(owners)
    order = np.argsort(of, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(of[order], np.arange(len(offsets)))


def overlaps(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How many n-grams each two sets have in common, added up over ranges of n-grams."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    several = count > 1
    number = np.cumsum(several) - 1
    keep = several[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(offsets) - 1,) * 2, np.float32)
    for low in range(0, int(several.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        part = np.zeros((len(common), min(_COLUMNS, int(several.sum()) - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common


def linked_rows(offsets: np.ndarray, hashes: np.ndarray, least: tuple[int, int] = LEAST) -> np.ndarray:
    """The first set of each one's component among these sets."""
    sizes, common = np.diff(offsets), overlaps(offsets, hashes).astype(np.int64)
    linked = common * least[1] >= (sizes[:, None] + sizes - common) * least[0]
    return components(len(sizes), lambda one, rest: rest[linked[one, rest]])


def _multiply(blocks: pa.Table) -> pa.Table:
    """Link every document to the first of its component within its block."""
    blocks = blocks.sort_by([("block", "ascending"), ("doc", "ascending")])
    edges = np.flatnonzero(np.diff(blocks["block"].to_numpy())) + 1
    data, offsets = raw_bytes(blocks["ngrams"].combine_chunks())
    hashes, offsets = np.frombuffer(data.tobytes(), np.uint64), offsets // 8
    ranges = zip([0, *edges.tolist()], [*edges.tolist(), len(blocks)])
    root = np.concatenate([a + linked_rows(offsets[a : b + 1] - offsets[a], hashes[offsets[a] : offsets[b]]) for a, b in ranges])
    doc, linked = blocks["doc"].to_numpy(), np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"doc": doc[linked], "root": doc[root[linked]]})


def links_within(blocks: DataFrame) -> DataFrame:
    """Multiply every block: ``doc`` and ``root``, the first document of its component there.

    Whole blocks are put into bins of some megabytes, so that no small one costs a call of its own.
    """
    blocks = stored(blocks.select("doc", "block", "ngrams"), "blocks")
    size = blocks.agg(F.sum(F.octet_length("ngrams"))).first()[0] or 0
    bins = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(size // _BIN_BYTES + 1)))
    return stored(bins.applyInArrow(_multiply, "doc long, root long"), "links")


def _part_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, offsets = shingles(words_of(batch["text"], lower=True), NGRAM)
        full = np.flatnonzero(np.diff(offsets))
        names = np.zeros((2, len(batch)), np.uint64)
        if len(full):
            names[0, full] = np.add.reduceat(hashes, offsets[full])
            names[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(9)), offsets[full])
        parts, ends = equal_parts(hashes, offsets)
        parts = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(parts.view(np.int64)))
        columns = [batch["doc"], pa.array(np.diff(offsets)), *(pa.array(x.view(np.int64)) for x in names), parts]
        yield pa.record_batch(columns, names=["doc", "n_shingles", "name", "check", "parts"])


def _ngram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, offsets = shingles(words_of(batch["text"], lower=True), NGRAM)
        sets = pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
        yield pa.record_batch([batch["doc"], pa.array(np.diff(offsets)), sets], names=["doc", "size", "ngrams"])


def _by_size(size: Column) -> Column:
    """A number for the range of sizes that a set lies in; linked sets differ by one at most."""
    return F.floor(F.log(size.cast("double")) / float(np.log(LEAST[1] / LEAST[0])) + 1e-9).cast("long")


def in_large_groups(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Link the documents of groups that don't fit one block.

    ``members`` has doc, group, shared (the parts it has in common with others), size and ngrams;
    ``sizes`` has each large group, its number of documents ``n`` and its ``hub``.
    """
    own = members.join(sizes, "group")
    slices = F.ceil(F.col("n") / ROWS)
    every = F.explode(F.when(F.col("doc") == F.col("hub"), F.sequence(F.lit(0).cast("long"), slices - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc"), slices))))
    first = links_within(own.withColumn("slice", every).withColumn("block", F.xxhash64("group", "slice")))
    roots = connected(first)
    # Documents that are not yet linked to the hub, each with the blocks of its own range of sizes and the ones next to it.
    hubs = sizes.join(roots, sizes["hub"] == roots["doc"], "left").select("group", F.coalesce("root", "hub").alias("most"))
    own = own.join(roots, "doc", "left").join(hubs, "group")
    own = own.withColumn("loose", F.coalesce("root", "doc") != F.col("most")).withColumn("range", _by_size(F.col("size")))
    own = stored(own.select("doc", "group", "loose", "range", "ngrams"), "members")
    counts = own.groupBy("group", "range", "loose").agg(F.ceil(F.count("*") * 2 / ROWS).alias("slices"))
    counts = stored(counts, "slices")
    mine = own.join(counts, ["group", "range", "loose"]).withColumn("slice", F.pmod(F.xxhash64("doc"), "slices")).drop("slices")
    other = counts.select("group", F.col("range").alias("other_range"), F.col("loose").alias("other_loose"), "slices")
    near = (F.abs(F.col("range") - F.col("other_range")) <= 1) & (F.col("loose") | F.col("other_loose"))
    met = mine.join(other, "group").where(near).withColumn("other_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    name = F.struct("range", "loose", "slice")
    other_name = F.struct(F.col("other_range").alias("range"), F.col("other_loose").alias("loose"), F.col("other_slice").alias("slice"))
    return first.union(links_within(met.withColumn("block", F.xxhash64("group", F.least(name, other_name), F.greatest(name, other_name)))))


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``n_shingles`` (the size of its set) and ``component_id``, the smallest key that links lead to.

    A text of fewer than three words has one n-gram, the whole text.  Null, empty and blank texts
    have none and are linked with nothing.  Keys are whole numbers; rows with a null key are left
    out, and rows with equal keys count as linked.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where(F.col("doc").isNotNull())
    named = stored(docs.mapInArrow(_part_names, "doc long, n_shingles long, name long, check long, parts array<long>"), "parts")
    same = ["name", "check", "n_shingles"]
    classes = stored(named.where("n_shingles > 0").groupBy(*same).agg(F.min("doc").alias("root")), "classes")
    first = named.join(classes, [*same]).where("doc = root").dropDuplicates(["doc", "name", "check"])
    parts = stored(first.select("doc", F.explode("parts").alias("part")), "parts")
    shared = parts.groupBy("part").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    shared = stored(parts.join(shared, "part").select("doc", "least"), "shared")
    groups = connected(shared.select("doc", F.col("least").alias("root")))
    members = shared.groupBy("doc").agg(F.count("*").alias("shared")).join(groups, "doc", "left")
    members = stored(members.select("doc", "shared", F.coalesce("root", "doc").alias("group")), "members")
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.max_by("doc", F.struct("shared", -F.col("doc"))).alias("hub"))
    wanted = docs.join(members.select("doc"), "doc").mapInArrow(_ngram_sets, "doc long, size long, ngrams binary").dropDuplicates(["doc", "ngrams"])
    members = stored(members.join(wanted, "doc"), "members")
    sizes = stored(sizes, "groups")
    small = members.join(sizes.where(F.col("n") <= ROWS).select("group"), "group").withColumn("block", F.col("group"))
    links = links_within(small)
    large = sizes.where(F.col("n") > ROWS)
    if not large.isEmpty():
        links = links.union(in_large_groups(members, large))
    roots = connected(links)
    own = classes.join(roots, classes["root"] == roots["doc"], "left").select(*same, F.coalesce(roots["root"], classes["root"]).alias("component_id"))
    found = named.select("doc", *same).join(own, same, "left")
    return found.select(F.col("doc").alias(key), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of documents with nearly equal sets of word runs that each document belongs to."""
    return similar_sets(spark.read.parquet(f"{folder}/documents.parquet"))
