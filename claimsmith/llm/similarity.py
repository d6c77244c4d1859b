"""Exact Jaccard similarity join of texts on word n-grams.

A prefix-filtered join: every text orders its distinct n-grams from rare to
frequent and publishes only the first few.  Two texts whose similarity reaches
the threshold must share one of them, so candidates come from a join on these
prefix n-grams, and each candidate pair is verified once on the full sets.

Big groups of copies never become all their pairs.  Equal sets are one node.
Each prefix n-gram first links its texts to one centre, and only texts that are
still in different components afterwards are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import words
from claimsmith.llm.graph import components
from claimsmith.llm.storage import small_batches, stored

#: Counters of the frequency sketch.  They order n-grams; no result depends on them.
COUNTERS = 1 << 21
_BLOCKS = 64
#: The part of a hash that tells n-grams apart in prefixes and fingerprints; their frequency class stands above it.
_IDENTITY = np.uint64((1 << 48) - 1)
_BITS = 8


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def frequency_classes(documents: DataFrame, n: int) -> np.ndarray:
    """Count the n-grams of all texts in hashed counters and return each counter's frequency class.

    A task adds up its texts in one array and ships it in blocks; blocks are
    summed as they stream in.  The driver gets ``COUNTERS`` numbers, whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for chunk in words.chunks(batch.column(0)):
                np.add.at(total, _counter(words.shingles(chunk, n)[0]), np.uint32(1))
        for block, part in enumerate(np.split(total, _BLOCKS)):
            if part.any():
                yield pa.record_batch({"block": pa.array([block]), "counts": pa.array([part.tobytes()])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(counts.as_buffer(), np.uint32)
                sums[block] = sums[block] + part if block in sums else part.astype(np.int64)
        for block, part in sums.items():
            yield pa.record_batch({"block": pa.array([block]), "counts": pa.array([part.tobytes()])})

    schema = "block long, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).repartition(_BLOCKS, "block").mapInArrow(add, schema)
    total = np.zeros(COUNTERS, np.int64)
    for row in rows.toLocalIterator():
        size = COUNTERS // _BLOCKS
        total[row.block * size : (row.block + 1) * size] += np.frombuffer(row.counts, np.int64)
    return (total.astype(np.float32).view(np.uint32) >> 16).astype(np.uint16)  # grows with the count, 1/128 apart


def _signatures(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Per text: its hash, set size, fingerprint, rare-first prefix and a parity bitmap of the whole set."""
    classes = documents.sparkSession.sparkContext.broadcast(frequency_classes(documents, n))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = classes.value
        for batch in batches:
            for chunk in words.chunks(batch.column(1)):
                hashes, bounds = words.shingles(chunk, n)
                keys = order[_counter(hashes)].astype(np.uint64) << np.uint64(48) | hashes & _IDENTITY
                sizes, prints, prefixes, bits = [], [], [], []
                for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                    ordered = np.sort(keys[start:end])
                    fresh = ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered
                    size = len(fresh)
                    scrambled = words.mix(fresh & _IDENTITY)
                    parity = np.bincount((scrambled >> np.uint64(55)).astype(np.int64), minlength=64 * _BITS) & 1
                    sizes.append(size)
                    prints.append(int(scrambled.sum().view(np.int64)) if size else 0)
                    prefixes.append(fresh[: size + (-percent * size // 100) + 1 if size else 0].view(np.int64))
                    bits.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
                bits = np.stack(bits)
                lists = np.concatenate([[0], np.cumsum([len(x) for x in prefixes])])
                yield pa.record_batch(
                    {"id": batch.column(0).slice(chunk.first, chunk.texts), "text_hash": batch.column(2).slice(chunk.first, chunk.texts), "size": pa.array(sizes, pa.int64()), "node": pa.array(prints, pa.int64()),
                     "prefix": pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(np.concatenate(prefixes), pa.int64()))}
                    | {f"bits{k}": pa.array(bits[:, k]) for k in range(_BITS)})

    schema = "id long, text_hash long, size long, node long, prefix array<long>, " + ", ".join(f"bits{k} long" for k in range(_BITS))
    return documents.select("id", "text", F.xxhash64("text")).mapInArrow(sign, schema)


def _sets(documents: DataFrame, signed: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """The full n-gram sets of the texts in the pairs: ``(node, grams)``.

    A node's text is that of its smallest id.  Where rows repeat an id, each has the node
    of its own text, so a row that belongs to no pair is never matched.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunks(batch.column(0)):
                hashes, bounds = words.shingles(chunk, n)
                hashes, bounds = words.distinct(hashes & _IDENTITY, bounds)
                total = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(words.mix(hashes), out=total[1:])
                grams = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.record_batch({"node": pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)), "grams": grams})

    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = stored(signed.select("node", "id").join(members, "node").groupBy("node").agg(F.min("id").alias("id")).select("id").distinct())
    return documents.join(ids, "id", "left_semi").select("text").mapInArrow(expand, "node long, grams array<long>")


def _verified(pairs: DataFrame, documents: DataFrame, signed: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, in whole numbers."""
    sets = _sets(documents, signed, pairs, n)
    a = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    b = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    both = pairs.join(a, "a").join(b, "b").select(
        "a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"), (F.size("grams_a") + F.size("grams_b")).alias("total"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def similarity_classes(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by chains of similar texts.

    Two texts are similar when their sets of distinct ``n``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  Words are runs of
    non-blank characters, A-Z folded to lower case.

    Returns one row per input row: ``doc_id`` (long), ``n_shingles`` (set size)
    and ``component_id``, the smallest id in the row's group.  A text of fewer
    than ``n`` words has one shingle, its whole word sequence.  A null or blank
    text has none and stays alone.  Repeated ids are separate rows, each with its
    own text's result.  Other columns of the input are ignored.
    """
    return _grouped(documents, text, doc_id, n, percent).select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _grouped(documents: DataFrame, text: str, doc_id: str, n: int, percent: int) -> DataFrame:
    """Each row's ``id``, ``text_hash``, ``size``, group (``component``, null for a text without words) and the group's smallest id."""
    with small_batches(documents.sparkSession):
        return _groups(documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), n, percent)


def _groups(rows: DataFrame, n: int, percent: int) -> DataFrame:
    signed = stored(_signatures(rows, n, percent))
    bits = [f"bits{k}" for k in range(_BITS)]
    filled = signed.where("size > 0")
    nodes = filled.groupBy("node").agg(F.min("id").alias("id"))
    postings = filled.select("node", "size", F.posexplode("prefix").alias("place", "gram"))
    repeated = postings.groupBy("gram").count().where("count > 1").select("gram")
    # Copies of one set publish the same prefix; only n-grams of different sets are of use.
    shared = stored(postings.join(repeated, "gram").distinct())
    lists = shared.groupBy("gram").agg(F.min(F.struct("place", "node", "size")).alias("centre"), F.count("*").alias("sets")).where("sets > 1").select("gram", "centre")
    shared = stored(shared.join(lists, "gram"))

    def possible(a: str, b: str, places: tuple[str, str]) -> F.Column:
        """Length and positional filter: what is left after the first common n-gram bounds the overlap."""
        left = F.least(F.col(a) - F.col(places[0]), F.col(b) - F.col(places[1]))
        return (100 + percent) * left >= percent * (F.col(a) + F.col(b))

    pairs = stored(
        shared.where("node != centre.node")
        .where(possible("size", "centre.size", ("place", "centre.place")))
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
    first = stored(components(_verified(pairs, rows, signed, n, percent)))

    def labelled(frame: DataFrame) -> DataFrame:
        return frame.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))

    placed = stored(labelled(shared.drop("centre")))
    split = placed.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("gram")
    open_lists = placed.join(split, "gram", "left_semi")
    suffix = filled.select("node", *bits).dropDuplicates(["node"])
    side = stored(open_lists.join(suffix, "node"))
    a = side.select("gram", *[F.col(c).alias(f"a_{c}") for c in side.columns if c != "gram"])
    b = side.select("gram", *[F.col(c).alias(f"b_{c}") for c in side.columns if c != "gram"])
    differing = sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in bits[1:]), F.bit_count(F.col(f"a_{bits[0]}").bitwiseXOR(F.col(f"b_{bits[0]}"))))
    total = F.col("a_size") + F.col("b_size")
    # Suffix filter: n-grams in only one of the sets are at least as many as differing parity bits.
    near = (100 + percent) * (total - differing) >= 2 * percent * total
    rest = a.join(b, [a["gram"] == b["gram"], F.col("a_component") < F.col("b_component"), possible("a_size", "b_size", ("a_place", "b_place")), near])
    late = _verified(stored(rest.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()), rows, signed, n, percent)
    bridges = late.join(first.select(F.col("node").alias("a"), F.col("component").alias("left")), "a", "left").join(
        first.select(F.col("node").alias("b"), F.col("component").alias("right")), "b", "left"
    ).select(F.coalesce("left", "a").alias("a"), F.coalesce("right", "b").alias("b"))
    second = components(bridges).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    classes = labelled(nodes.select("node", "id")).join(second, "component", "left").select("node", "id", F.coalesce("joined", "component").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(smallest, "component").select("node", "component", "component_id")
    found = signed.select("id", "text_hash", "size", F.when(F.col("size") > 0, F.col("node")).alias("node")).join(classes, "node", "left")
    return found.select("id", "text_hash", "size", "component", "component_id")


def first_of_each_class(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", n: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of every similarity class, with all its columns.

    Rows that repeat an id and its text are one document and stay once; another text under the
    same id is a document of its own, so every class keeps one.  Null and blank texts have no
    copies but repeated rows.  Rows without an id stay.
    """
    rows = stored(_grouped(documents, text, doc_id, n, percent).where("id is not null").select("id", "text_hash", "component"))
    firsts = rows.where("component is not null").groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("first")).select("first.*")
    kept = firsts.unionByName(rows.where("component is null").select("id", "text_hash").distinct())
    # Names longer than all of the input's can't be among them.
    own = "_" * max(map(len, documents.columns))
    key = {f"{own}_id": F.col(doc_id).cast("long"), f"{own}_text": F.xxhash64(text)}
    named = documents.withColumns(key).join(kept.toDF(*key), list(key), "left_semi").dropDuplicates(list(key))
    return named.select(*documents.columns).unionByName(documents.where(F.col(doc_id).isNull()))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.8 or more."""
    return similarity_classes(spark.read.parquet(f"{root}/documents.parquet"))
