"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the k smallest distinct hashes of a text's shingles (runs of five words; a
shorter text is one shingle, and a text without words has none).  Sketches of parts merge into
the sketch of the whole, and two sketches estimate how much their texts resemble each other,
how far one contains the other and how many distinct shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE = 5
K = 128


def sketch(text: Column, k: int = K, length: int = SHINGLE) -> Column:
    """The k smallest distinct shingle hashes, in ascending order; null counts as an empty text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: _smallest(_shingles(w, length), k))[0]


def _shingles(words: Column, length: int) -> Column:
    run = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(length)))
    many = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0))), run)
    return F.when(F.size(words) > 0, many).otherwise(F.array().cast("array<bigint>"))


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(left: Column, right: Column, k: int = K) -> Column:
    """The sketch of two parts taken together."""
    return _smallest(F.concat(left, right), k)


def resemblance(left: Column, right: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 for two texts without any."""
    common = lambda joint: F.size(F.array_intersect(joint, F.array_intersect(left, right)))
    share = lambda joint: F.when(F.size(joint) == 0, 1.0).otherwise(common(joint) / F.size(joint))
    return F.transform(F.array(merge(left, right, k)), share)[0]


def n_shingles(found: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(found, k).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(found) < k, F.size(found).cast("double")).otherwise((k - 1) / share)


def containment(part: Column, whole: Column, k: int = K) -> Column:
    """Estimated share of the part's shingles that the whole has too; null for a part without shingles."""
    alike = resemblance(part, whole, k)
    common = alike / (1 + alike) * (n_shingles(part, k) + n_shingles(whole, k))
    return F.when(F.size(part) > 0, F.least(F.lit(1.0), common / n_shingles(part, k)))


def as_text(found: Column) -> Column:
    """A sketch as a string of its hashes, 16 hexadecimal digits each."""
    return F.concat_ws("", F.transform(found, lambda h: F.lpad(F.hex(h), 16, "0")))


def with_next(rows: DataFrame, key: str, payload: Column, parts: int) -> DataFrame:
    """Add ``next``, the payload of the row with the next larger key; the last row gets the first one's.

    Keys are dealt out over ranges that begin at keys of the table.  The first row of a range
    is also put at the end of the range before, so each range finds its successors by itself.
    Rows with equal keys are in the order of their payloads.
    """
    cuts = [i / parts for i in range(parts)]
    found = rows.select(F.min(key), F.percentile_approx(key, cuts, 100 * parts)).first()
    starts = sorted({found[0], *(found[1] or [])} - {None})
    if not starts:
        return rows.withColumn("next", payload)
    begins = F.array(*map(F.lit, starts))
    place = F.size(F.filter(begins, lambda x: x <= F.col(key)))
    before = F.when(F.col("place") == 1, len(starts)).otherwise(F.col("place") - 1)
    at = lambda place, copy: F.struct(place.cast("int").alias("range"), F.lit(copy).alias("copy"))
    own = at(F.col("place"), False)
    both = F.when(F.col(key).isin(starts), F.array(own, at(before, True))).otherwise(F.array(own))
    order = Window.partitionBy("range").orderBy("copy", key, "payload")
    return (
        rows.withColumn("payload", payload)
        .withColumn("place", place)
        .select("*", F.inline(both))
        .withColumn("next", F.lead("payload").over(order))
        .where(~F.col("copy"))
        .drop("payload", "place", "range", "copy")
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edit of it whose last quarter comes from the next document.

    The edit shows how far fingerprints follow the texts: ``near_edited`` is the document's
    resemblance to its own edit, ``near_next`` that to the next document.
    """
    return follow_edits(spark.read.parquet(f"{folder}/documents.parquet"))


def follow_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = K) -> DataFrame:
    """Fingerprint every text, and an edit of it whose last quarter is the beginning of the next text by key.

    Columns: the key, ``n_chars``, the edit's digest, both fingerprints, the text's likeness to its
    edit and to the next text, and the estimated number of its shingles.  The last text is followed
    by the first, a single one by itself.  Null texts count as empty, and rows with equal keys are
    in the order of their texts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("sketch", sketch(F.col("text"), k))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    return (
        with_next(rows, key, F.struct("text", "sketch"), parts)
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - quarter), F.left("next.text", quarter)))
        .withColumn("edited_sketch", sketch(F.col("edited"), k))
        .select(
            key,
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("sketch")).alias("fingerprint"),
            as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next.sketch"), k).alias("near_next"),
            n_shingles(F.col("sketch"), k).alias("n_shingles"),
        )
    )
