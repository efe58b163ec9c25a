"""Near copies by a chosen-path join on the word sequences that texts share.

A text is the set of its runs of ``SHINGLE_WORDS`` words. From a starting point, every set
follows a few of its members, drawn by a hash that all sets have in common. Sets that took
the same path meet in a bucket. Small buckets are compared in full; in large ones the sets
choose again, which parts those that share a member or two from those that share most. Two
similar sets may part by bad luck, so the search is repeated from several starting points
until it finds a pair with the probability asked for.

Buckets are compared by small sketches, and no pair is written down: each text only learns
which texts it hangs together with. Inside such a cluster all sets are then compared in full,
part by part, which counts every link and settles the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.components import connected_components
from orderstar.llm.texts import small_side, stored, text_blocks
from orderstar.llm.words import hashed_words, mixed, sequence_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999  # probability that a pair at the least similarity is found
CHOICES = 2.0  # members that two sets at the least similarity choose in common, on average
SPLIT_ROWS = 20_000  # in larger buckets, the sets choose again
DEPTH = 4  # choices after which buckets are compared whatever their size
PART_ROWS = 1000  # of a bucket or cluster that one task compares with as many others

SKETCH_BYTES = 16  # one per sixteenth of the hash range
SKETCH_SHARE = 0.43  # equal bytes; a pair at the least similarity has fewer once in 5,000 times

_SETS = pa.schema([("key", pa.int64()), ("words", pa.binary()), ("shingles", pa.binary())])
_PATHS = "key long, path long, size int, low long, high long"  # low and high: the sketch


def shingle_sets(texts: list[str]) -> tuple[list[bytes], list[bytes]]:
    """A digest of each text's words, and its shingles' 32-bit hashes, ascending and packed.

    A text of fewer words than a shingle has one shingle; without a word both are empty.
    """
    words = hashed_words(texts)
    counts = np.bincount(words.text, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    weights = mixed(np.arange(SHINGLE_WORDS) + 17) | np.uint64(1)
    padded = np.r_[words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)]
    place = np.arange(len(words.hashes)) - starts[words.text]
    rolled = np.zeros(len(words.hashes), np.uint64)
    for k, weight in enumerate(weights):
        rolled += np.where(place + k < counts[words.text], padded[k:k + len(place)], 0) * weight
    whole = (place == 0) | (place + SHINGLE_WORDS <= counts[words.text])
    shingles = (mixed(rolled[whole]) >> np.uint64(32)) | words.text[whole].astype(np.uint64) << 32
    shingles = np.unique(shingles)
    ends = np.searchsorted(shingles, np.arange(1, len(texts) + 1, dtype=np.uint64) << 32).tolist()
    packed = shingles.astype("<u4").tobytes()
    filled = np.flatnonzero(counts)
    digests = [b""] * len(texts)
    one, two = (sequence_hashes(mixed(words.hashes + np.uint64(salt)), starts[filled])
                for salt in (1, 2))
    for n, text in enumerate(filled.tolist()):
        digests[text] = one[n].tobytes() + two[n].tobytes()
    return digests, [packed[4 * a:4 * b] for a, b in zip([0, *ends[:-1]], ends)]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done, keys = 0, batch.column("key")
        for texts in text_blocks(batch.column("text")):
            digests, shingles = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [keys.slice(done, len(texts)), pa.array(digests, pa.binary()),
                 pa.array(shingles, pa.binary())], schema=_SETS)
            done += len(texts)


def _sketches(members: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """One byte of the smallest member in each sixteenth of the hash range; 0 if it has none."""
    part = owner * SKETCH_BYTES + (members >> 28).astype(np.int64)
    smallest = np.flatnonzero(np.r_[True, np.diff(part) > 0][:len(part)])
    sketch = np.zeros(sets * SKETCH_BYTES, np.uint8)
    sketch[part[smallest]] = mixed(members[smallest]) % np.uint64(255) + np.uint64(1)
    return sketch.reshape(sets, SKETCH_BYTES)


def _choose(similarity: float):
    """From ``key``, ``paths`` and ``shingles`` to the paths that each set takes next."""
    # Two equally large sets at the least similarity share this part of their members.
    shared = 2 * similarity / (1 + similarity)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for at in range(0, large.num_rows, 1000):
                batch = large.slice(at, 1000)
                packed = batch.column("shingles").to_pylist()
                sizes = np.array([len(p) // 4 for p in packed])
                members = np.frombuffer(b"".join(packed), "<u4")
                owner = np.repeat(np.arange(len(packed)), sizes)
                sketches = _sketches(members, owner, len(packed))
                bound = np.minimum(CHOICES / (shared * np.maximum(sizes, 1)), 1) * 2.0 ** 32
                paths = batch.column("paths").to_pylist()
                for turn in range(max(map(len, paths), default=0)):
                    goes = np.array([len(p) > turn for p in paths])
                    path = np.array([p[turn] if len(p) > turn else 0 for p in paths], np.int64)
                    ahead = mixed(members + mixed(path.view(np.uint64))[owner])
                    taken = np.flatnonzero(((ahead >> np.uint64(32)) < bound[owner]) & goes[owner])
                    who = owner[taken]
                    low, high = sketches.view(np.int64)[who].T
                    yield pa.RecordBatch.from_pydict({
                        "key": batch.column("key").take(pa.array(who)),
                        "path": mixed(ahead[taken]).view(np.int64),
                        "size": sizes[who].astype(np.int32), "low": low, "high": high})

    return choose


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each bucket with two keys or more, from rows sorted by ``bucket``.

    Of rows with the same key, one stays.
    """
    waiting: dict[str, np.ndarray] = {}

    def split(rows: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
        edges = np.flatnonzero(np.r_[True, np.diff(rows["bucket"]) != 0, True])
        for at in np.flatnonzero(np.diff(edges) > 1).tolist():
            bucket = {name: values[edges[at]:edges[at + 1]] for name, values in rows.items()}
            keys, first = np.unique(bucket["key"], return_index=True)
            if len(keys) > 1:
                yield {name: values[first] for name, values in bucket.items()}

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False)
                for name in batch.schema.names}
        if waiting:
            rows = {name: np.concatenate([waiting[name], rows[name]]) for name in rows}
        # The last bucket may go on in the next batch.
        whole = int(np.searchsorted(rows["bucket"], rows["bucket"][-1]))
        waiting = {name: values[whole:] for name, values in rows.items()}
        if whole:
            yield from split({name: values[:whole] for name, values in rows.items()})
    if waiting:
        yield from split(waiting)


def _roots(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first row that each row hangs together with, for links between rows."""
    roots = np.arange(rows)
    while True:
        low = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _other_part(rows: dict[str, np.ndarray]) -> np.ndarray | bool:
    """Where two parts meet, only rows of different parts are compared; else all are."""
    part = rows["part"]
    return part[:, None] != part[None] if part.min() != part.max() else True


def _compare_sketches(similarity: float):
    """From buckets to ``a``, ``b``: each key with the first one that it seems to hang on."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            key, size = rows["key"], rows["size"]
            sketch = np.column_stack([rows["low"], rows["high"]]).view(np.uint8)
            equal, filled = (np.zeros((len(key), len(key)), np.uint8) for _ in range(2))
            for byte in sketch.T:
                equal += (byte[:, None] == byte[None]) & (byte > 0)
                filled += (byte[:, None] | byte[None]) > 0
            near = (equal >= SKETCH_SHARE * filled) & _other_part(rows)
            near &= np.minimum(size[:, None], size) >= similarity * np.maximum(size[:, None], size)
            left, right = np.nonzero(np.triu(near, 1))
            if len(left):
                roots = _roots(len(key), left, right)
                linked = np.flatnonzero(roots != np.arange(len(key)))
                yield pa.RecordBatch.from_pydict({"a": key[roots[linked]], "b": key[linked]})

    return compare


def _compare_sets(similarity: float):
    """From clusters to ``key``, ``links`` and ``root``, the first key that it hangs on."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            key, sizes = rows["key"], np.array([len(s) // 4 for s in rows["shingles"]])
            owner = np.repeat(np.arange(len(key)), sizes)
            _, member, held = np.unique(np.frombuffer(b"".join(rows["shingles"]), "<u4"),
                                        return_inverse=True, return_counts=True)
            common = held[member] > 1  # members of one set alone are in no intersection
            owner, member = owner[common], (np.cumsum(held > 1) - 1)[member[common]]
            order = np.argsort(member, kind="stable")
            owner, member = owner[order], member[order]
            shared = np.zeros((len(key), len(key)), np.float32)
            width = max(1, 8_000_000 // len(key))  # bounds the memory of a step
            for low in range(0, int(member[-1]) + 1 if len(member) else 0, width):
                a, b = np.searchsorted(member, [low, low + width])
                holds = np.zeros((len(key), min(width, int(member[-1]) + 1 - low)), np.float32)
                holds[owner[a:b], member[a:b] - low] = 1
                shared += holds @ holds.T
            near = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
            near &= _other_part(rows)
            np.fill_diagonal(near, False)
            roots = _roots(len(key), *np.nonzero(np.triu(near)))
            yield pa.RecordBatch.from_pydict({"key": key, "links": near.sum(1), "root": key[roots]})

    return compare


def _in_parts(rows: DataFrame, group: str, counts: DataFrame) -> DataFrame:
    """Rows sorted by ``bucket``, such that every two rows of a group share one bucket.

    ``counts`` has the groups with more than ``PART_ROWS`` rows. These are dealt into parts
    by the hash of the key, and each part meets every other part in a bucket of its own.
    """
    parts = F.ceil(F.coalesce("count", F.lit(1)) / PART_ROWS).cast("int")
    dealt = (rows.join(small_side(counts), group, "left").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    bucket = F.when(F.col("parts") == 1, F.xxhash64(group)).otherwise(
        F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
    return (dealt.withColumn("bucket", bucket).drop(group, "count", "parts", "other")
            .repartition("bucket").sortWithinPartitions("bucket"))


def similar_sets(sets: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL
                 ) -> DataFrame:
    """``key``, ``links`` and ``group_id`` of the sets with at least this Jaccard similarity to
    another one: how many others, and the smallest key that a chain of links leads to.

    ``sets`` has ``key`` and ``shingles`` as ``shingle_sets`` packs them. Of several sets with
    the same key one is compared.
    """
    # A pair keeps meeting with this probability, however often a bucket is split.
    meets = 1.0
    for _ in range(DEPTH):
        meets = 1 - math.exp(-CHOICES * 0.9 * meets)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - meets))
    starts = F.lit([int(s) for s in mixed(np.arange(runs) + 101).view(np.int64)])
    going, found = sets.withColumn("paths", starts), None
    for depth in range(1, DEPTH + 1):
        rows = (going.select("key", "paths", "shingles").mapInArrow(_choose(similarity), _PATHS)
                .checkpoint())
        counts = rows.groupBy("path").count().where(F.col("count") > PART_ROWS).checkpoint()
        large = counts.where(F.col("count") > SPLIT_ROWS)
        last = depth == DEPTH or large.isEmpty()
        compared = rows if last else rows.join(small_side(large), "path", "left_anti")
        near = _in_parts(compared, "path", counts).mapInArrow(
            _compare_sketches(similarity), "a long, b long")
        found = near if found is None else found.union(near)
        if last:
            break
        deeper = rows.join(small_side(large), "path").groupBy("key").agg(
            F.collect_list("path").alias("paths")).checkpoint()
        going = sets.select("key", "shingles").join(small_side(deeper, F.size("paths")), "key")
    clusters = connected_components(found).withColumnRenamed("node", "key").checkpoint()
    sizes = clusters.groupBy("component").count().where(F.col("count") > PART_ROWS)
    together = sets.select("key", "shingles").join(small_side(clusters), "key")
    compared = _in_parts(together, "component", sizes).mapInArrow(
        _compare_sets(similarity), "key long, links long, root long").checkpoint()
    groups = connected_components(compared.select(F.col("root").alias("a"), F.col("key").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links")).where("links > 0")
    return links.join(groups.select(F.col("node").alias("key"), F.col("component").alias("group_id")),
                      "key")


def near_copies(texts: DataFrame, key: str = "doc_id", text: str = "text",
                similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``texts`` with a key: its group of copies and near copies.

    ``class_id`` is the smallest key with the same words in the same order; case and marks
    don't count. ``links`` counts the other classes whose texts are similar, and ``group_id``
    is the smallest key that a chain of such links leads to. A text that is null or has no
    word stands alone. Rows that share a key count as one text.
    """
    sets = (texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .where("key is not null").mapInArrow(_sets, "key long, words binary, shingles binary")
            .checkpoint())
    # Stored, so that Spark can split the rows of a text with very many copies in the join.
    classes = stored(sets.where("length(words) > 0").groupBy("words").agg(F.min("key").alias("class_id")),
                     "classes-of-copies")
    members = sets.select("key", "words").join(classes, "words", "left").select(
        "key", F.coalesce("class_id", "key").alias("class_id")).checkpoint()
    speakers = members.where("key = class_id").select("key").distinct().checkpoint()
    chosen = sets.where("length(words) > 0").join(small_side(speakers), "key", "left_semi")
    links = similar_sets(chosen, similarity, recall).withColumnRenamed("key", "class_id")
    return members.join(links, "class_id", "left").select(
        F.col("key").alias(key), "class_id", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("group_id", "class_id").alias("group_id"))
