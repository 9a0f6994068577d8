"""Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

1. Documents with the same words in the same order are copies; one of each
   group of copies represents it from here on.
2. Each representative gets a signature by thrown darts: every shingle's region
   (its weight by the rank axis) receives random darts that depend on the
   shingle alone. A dart hits one coordinate of the signature, and the earliest
   dart of each coordinate stays. The number of darts follows the signature,
   not the text. Two texts agree in a coordinate with a probability equal to
   their (weighted) similarity.
3. Documents that agree in a whole band of coordinates share a bucket. Within a
   bucket, all members are compared with a pivot on their exact shingles, never
   with each other. Members that aren't similar to it are compared with four
   further pivots, then sixteen, until none is left.
   A text leaves early once too many of its shingles are in no other text that
   is left: whatever the others hold, none can then be similar to it. So a large
   group of loosely similar texts isn't compared pair by pair.
4. Linked documents form classes, named by their smallest id. A text that a pivot
   took can also be similar to one that the pivot didn't take. By the triangle
   inequality, such a text is at most 0.2 further from the pivot than the first.
   Those of different classes are compared as well, unless the text's own
   shingles rule that out.

Words are compared in lower case without surrounding punctuation. A text of
fewer than five words is one shingle. Texts without words, nulls included, are
copies of each other. Ids may repeat: rows with equal ids get equal classes if
their texts are similar, else the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import connected
from ridelens.llm.text_batches import hash_strings, mix, text_slices, word_pool
from ridelens.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REACH = 1 - SIMILARITY + 1e-9  # how much the similarities of two similar texts to a third can differ
BANDS, BAND_ROWS = 21, 6
COORDINATES = BANDS * BAND_ROWS
PARITY_WORDS = 4  # 64 bits each
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’…–—¿¡"


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words start, and a hash of every word."""
    offsets, codes, words = word_pool(texts)
    return offsets, hash_strings(pc.utf8_trim(pc.utf8_lower(words), MARKS))[codes]


def shingles(offsets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of five words, with the index of its text."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][text]
    last = offsets[1:][text] - 1
    out = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE_WORDS):
        out = mix(out + np.where(at + i <= last, hashes[np.minimum(at + i, last)], 0) + np.uint64(i + 1))
    return out, text


def throw_darts(elements: np.ndarray, owner: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``size`` weighted sets, by default with unit weights: the earliest dart per coordinate.

    An element's darts come in order of rank, at a rate of one per unit of rank
    in each unit cell of its weight; the last cell keeps its share. Darts are
    thrown up to the rank at which a set should have one in every coordinate,
    and twice as far for the sets that still lack some.
    """
    if weights is not None:
        cells = np.ceil(weights).astype(np.int64)
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        share = np.minimum(np.repeat(weights, cells) - cell, 1.0)
        elements, owner = mix(np.repeat(elements, cells) ^ mix(cell.astype(np.uint64) + np.uint64(1))), np.repeat(owner, cells)
    signatures = np.full(size * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    counts = np.bincount(owner, minlength=size)
    reach = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(counts, 1)
    lacking = counts > 0
    while lacking.any():
        mine = np.flatnonzero(lacking[owner])
        left, own, far = elements[mine], owner[mine], reach[owner[mine]]
        kept = None if weights is None else share[mine]
        rank, throw = np.zeros(len(left)), 0
        while len(left):
            throw += 1
            dart = mix(left + np.uint64(throw * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            rank = rank - np.log1p(-((dart >> np.uint64(11)) * 2.0**-53))
            near = rank <= far
            left, own, far, rank, dart = left[near], own[near], far[near], rank[near], dart[near]
            second = mix(dart ^ np.uint64(0xD6E8FEB86659FD93))
            place = own * COORDINATES + ((second >> np.uint64(32)) % np.uint64(COORDINATES)).astype(np.int64)
            value = (rank.view(np.uint64) & np.uint64((1 << 64) - (1 << 24))) | (second & np.uint64((1 << 24) - 1))
            if kept is not None:
                kept = kept[near]
                hit = mix(second + np.uint64(1)) * 2.0**-64 < kept
                place, value = place[hit], value[hit]
            np.minimum.at(signatures, place, value)
        full = signatures.reshape(size, COORDINATES).max(axis=1) < np.iinfo(np.uint64).max
        lacking &= ~full
        reach *= 2
    return signatures.reshape(size, COORDINATES)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of coordinates."""
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(signatures), 0)
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, i::BAND_ROWS])
    return keys.view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """(id, two hashes of the words in order, band keys) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            offsets, hashes = word_hashes(part.column("text"))
            sizes, filled = np.diff(offsets), np.diff(offsets) > 0
            place = np.arange(len(hashes)) - np.repeat(offsets[:-1], sizes)
            whole = np.zeros((2, len(sizes)), np.uint64)
            for i in range(2 if len(hashes) else 0):
                whole[i, filled] = np.add.reduceat(mix(hashes + mix(place.astype(np.uint64) + np.uint64(i << 40))), offsets[:-1][filled])
            keys = band_keys(throw_darts(*shingles(offsets, hashes), len(sizes)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))],
                names=["id", "words_a", "words_b", "keys"],
            )

    return docs.mapInArrow(run, "id long, words_a long, words_b long, keys array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, sorted distinct shingles, parity) of every document.

    Every shingle flips one bit of ``parity``. Two texts thus differ in at least
    as many shingles as bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, text = shingles(*word_hashes(part.column("text")))
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.concatenate(([True], (found[1:] != found[:-1]) | (text[1:] != text[:-1]))) if len(found) else np.zeros(0, bool)
            ends = np.searchsorted(text[new], np.arange(part.num_rows + 1))
            found = found[new]
            sets = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.view(np.int64)))
            word, bit = found % np.uint64(PARITY_WORDS), np.uint64(1) << (found >> np.uint64(58))
            parity, filled = np.zeros((part.num_rows, PARITY_WORDS), np.uint64), ends[1:] > ends[:-1]
            for w in range(PARITY_WORDS if len(found) else 0):
                parity[filled, w] = np.bitwise_xor.reduceat(np.where(word == w, bit, 0), ends[:-1][filled])
            bits = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * PARITY_WORDS), pa.array(parity.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([part.column("id"), sets, bits], names=["id", "shingles", "parity"])

    return docs.mapInArrow(run, "id long, shingles array<long>, parity array<long>")


def near_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, similarity) of the ``pairs`` (a, b) that are similar or might have a similar neighbour in common."""
    firsts = sets.select(F.col("id").alias("a"), F.col("shingles").alias("others")).join(pairs.select("a").distinct(), "a", "left_semi")
    both = sets.withColumnRenamed("id", "b").join(pairs, "b").join(firsts, "a")
    both = both.select("a", "b", F.size("shingles").alias("m"), F.size("others").alias("n"), F.size(F.array_intersect("shingles", "others")).alias("shared"))
    similarity = F.col("shared") / F.greatest(F.col("m") + F.col("n") - F.col("shared"), F.lit(1))
    return both.select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY - REACH)


def common_shingles(ids: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, size, common, parity) of each text in ``ids``: its shingles, and those that another of these texts holds too."""
    texts = sets.join(ids.distinct(), "id", "left_semi")
    holders = texts.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("texts"))
    own = holders.where("texts = 1").groupBy("id").agg(F.count("*").alias("own"))
    texts = texts.select("id", F.size("shingles").alias("size"), "parity").join(own, "id", "left")
    return texts.select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"), "parity")


def may_be_similar(least: str) -> Column:
    """Whether a text of ``size`` shingles, ``common`` of them shared, can be similar to one of at least ``least`` shingles."""
    return F.col("common") / (F.col("size") + F.greatest(F.col(least) - F.col("common"), F.lit(0))) >= SIMILARITY


def with_possible_partners(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``members`` (key, id) that may be similar to another one in their bucket."""
    sized = members.join(materialize(common_shingles(members.select("id"), sets), "common-shingles"), "id")
    least = sized.groupBy("key").agg(F.min("size").alias("least"))
    return sized.join(least, "key").where(may_be_similar("least")).select("key", "id")


def compared_with_pivots(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, similarity) of near pairs of a pivot and a member of its bucket; ``members`` has (key, id).

    Each round compares a bucket's members with its pivots, and goes on with those
    that aren't similar to any. Each round takes four times as many pivots, so a
    bucket of many unlike texts takes few rounds. The pairs are stored first, so that
    Spark knows how few they are and reads only their shingles.
    """
    near, count = None, 1
    while True:
        # The smallest id of each share of a bucket: a minimum, taken before shuffling. The oldest text
        # of a group is mostly the one that the others were made from, so it finds more links than a random one.
        share = F.pmod(F.xxhash64("id", F.lit(count)), F.lit(count))
        pivots = members.groupBy("key", share.alias("share")).agg(F.min("id").alias("pivot")).select("key", "pivot")
        compared = members.join(pivots, "key").where("id <> pivot")
        compared = compared.select("key", "id", F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        compared = materialize(compared, "bucket-members")
        if compared.isEmpty():
            return near if near is not None else compared.select("a", "b", F.lit(0.0).alias("similarity"))
        pairs = materialize(compared.select("a", "b").distinct(), "pairs")
        new = materialize(near_pairs(pairs, sets), "near-pairs")
        near = new if near is None else near.union(new)
        similar = new.where(F.col("similarity") >= SIMILARITY).select("a", "b", F.lit(1).alias("similar"))
        matched = compared.join(similar, ["a", "b"], "left")
        unlike = matched.groupBy("key", "id").agg(F.count("similar").alias("similar")).where("similar = 0").select("key", "id")
        members = materialize(unlike.join(pivots.withColumnRenamed("pivot", "id"), ["key", "id"], "left_anti"), "unlike-members")
        members = materialize(with_possible_partners(members, sets), "unlike-members")
        count *= 4


def links_past_pivots(near: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) pairs of similar documents of different ``classes``, of which a pivot took one and not the other."""
    around = near.union(near.select("b", "a", "similarity")).toDF("pivot", "id", "similarity").distinct()
    taken = around.where(F.col("similarity") >= SIMILARITY).select("pivot", F.col("id").alias("taken"), F.col("similarity").alias("closer"))
    left = around.where(F.col("similarity") < SIMILARITY).join(classes, "id", "left")
    left = left.join(classes.toDF("pivot", "pivot_class"), "pivot").where(F.coalesce("class_id", "id") != F.col("pivot_class"))
    left = materialize(left.select("pivot", "id", "similarity"), "left-members")
    taken = taken.join(left.select("pivot").distinct(), "pivot", "left_semi")
    sizes = materialize(common_shingles(left.select("id").union(taken.select("taken")), sets), "common-shingles")
    taken = materialize(taken.join(sizes.toDF("taken", "taken_size", "taken_common", "taken_parity"), "taken"), "taken-members")
    least = taken.groupBy("pivot").agg(F.min("taken_size").alias("least"))
    left = left.join(sizes, "id").join(least, "pivot").where(may_be_similar("least"))
    bits = sum((F.bit_count(F.col("parity")[w].bitwiseXOR(F.col("taken_parity")[w])) for w in range(PARITY_WORDS)), F.lit(0))
    close = bits <= (F.col("size") + F.col("taken_size")) * ((1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9)
    pairs = left.join(taken, "pivot").where((F.col("closer") - F.col("similarity") <= REACH) & close)
    pairs = materialize(pairs.select(F.least("id", "taken").alias("a"), F.greatest("id", "taken").alias("b")).distinct(), "pairs-past-pivots")
    return materialize(near_pairs(pairs, sets).where(F.col("similarity") >= SIMILARITY).select("a", "b"), "links-past-pivots")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id) of every document; a document without near copies is a class of its own."""
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize(sign(docs), "signatures")
    copies = signed.groupBy("words_a", "words_b").agg(F.min("id").alias("first"))
    first = signed.join(copies, ["words_a", "words_b"]).where(F.col("id") == F.col("first"))
    entries = first.select("id", F.explode("keys").alias("key"))
    # Few keys are shared, and few texts share one. Both are stored first, so that Spark knows it and moves neither all keys nor all texts.
    shared = entries.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least <> most").select("key")
    members = materialize(entries.join(materialize(shared, "shared-keys"), "key").select("key", "id").distinct(), "buckets")
    ids = materialize(members.select("id").distinct(), "bucket-texts")
    sets = materialize(shingle_sets(docs.join(ids, "id", "left_semi")).dropDuplicates(["id"]), "shingles")
    near = compared_with_pivots(members, sets)
    classes = materialize(connected(near.where(F.col("similarity") >= SIMILARITY).select("a", "b")), "pivot-classes")
    more = links_past_pivots(near, classes, sets)
    if not more.isEmpty():
        classes = connected(classes.union(more))
    owner = copies.join(classes.withColumnRenamed("id", "first"), "first", "left")
    owner = owner.select("words_a", "words_b", F.coalesce("class_id", "first").alias("class_id"))
    return signed.join(owner, ["words_a", "words_b"]).select(F.col("id").alias(doc_id), "class_id")
