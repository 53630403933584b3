"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

The 64-bit fingerprint of a text takes each bit by majority over the XXH64
hashes of its word shingles.  Two fingerprints with at most ``max_bits``
differing bits have at least ``8 - max_bits`` equal bytes at equal positions.

Candidates come from an inverted index over positional bytes.  The list of a
single byte would hold 1/256 of all fingerprints, so the index keys are sets of
four positional bytes, chosen such that every possible set of guaranteed
matches contains one of them: no pair is lost.  Within a list, the equal bytes
of a pair are counted first, and only pairs that reach the guaranteed minimum
have their differing bits counted.

Copies share a fingerprint and are one entry of the index.  A list is searched
outwards from one member at a time, which keeps one link per newly reached
member: enough to connect them, and never all pairs of a large group.

Defined results: a null or empty text has fingerprint zero and is linked like
any other; repeated rows each get their row back; ``component_id`` ignores null
ids (null if a component has no other).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.components import connected_components
from twinscore.llm.lookups import split_by_keys
from twinscore.llm.texts import map_texts, read_texts
from twinscore.operators.positions import checkpoint_shared
from twinscore.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Positional bytes in an index key.
KEY_BYTES = 4

# Shingles whose bits are added up at a time.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z lower-cased, words split at ASCII white space, shingles joined by a space."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    ends = ends[shingle_words - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), BLOCK):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b - 1], SEED)
                            for a, b in zip(starts[k:k + BLOCK], ends[k:k + BLOCK])])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text",
                     keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` as a long."""
    def make():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts.to_pylist()]]
    return map_texts(docs, make, "fingerprint long", text_col, keep)


def index_keys(max_bits: int = MAX_BITS) -> list[int]:
    """Byte masks such that fingerprints within ``max_bits`` agree under at least one of them."""
    if not 0 <= max_bits <= 8 - KEY_BYTES:
        raise ValueError(f"max_bits must be from 0 to {8 - KEY_BYTES}")
    left = set(combinations(range(8), 8 - max_bits))
    masks = []
    while left:
        best = max(combinations(range(8), KEY_BYTES), key=lambda s: sum(set(s) <= set(x) for x in left))
        left = {x for x in left if not set(best) <= set(x)}
        masks.append(sum(0xFF << 8 * i for i in best))
    return masks


def links_within(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """A member and the ones first reached from it, until all that are connected have been reached."""
    waiting: list[int] = []
    while len(members):
        if not waiting:
            waiting.append(members[0])
            members = members[1:]
        one = waiting.pop()
        differing = members ^ one
        near = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
        near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
        if near.any():
            yield one, members[near]
            waiting += members[near].tolist()
            members = members[~near]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) that connect distinct fingerprints (column ``fingerprint``) within ``max_bits``."""
    entries = [F.struct(F.lit(i).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("part"))
               for i, m in enumerate(index_keys(max_bits))]
    index = (prints.select("fingerprint", F.explode(F.array(*entries)).alias("e"))
             .select("e.k", "e.part", "fingerprint")
             .repartition("k", "part").sortWithinPartitions("k", "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)]

        def linked(k, part, prints):
            cuts = np.flatnonzero((k[1:] != k[:-1]) | (part[1:] != part[:-1])) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(k)]])
            u, v = [], []
            for a, b in zip(*(x[ends - starts > 1].tolist() for x in (starts, ends))):
                for one, found in links_within(prints[a:b], max_bits):
                    u.append(np.full(len(found), one))
                    v.append(found)
            if u:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (u, v)], names=["u", "v"])

        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            k, part, _ = held
            last = np.flatnonzero((k != k[-1]) | (part != part[-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last list may go on in the next batch
            if cut:
                yield from linked(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if len(held[0]):
            yield from linked(*held)

    return index.mapInArrow(run, "u long, v long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: the id, ``_key`` (a hash of id and text), ``fingerprint``, ``_root`` of its group, ``component_id``.

    The groups are stored before they meet the rows: Spark then knows their size,
    and broadcasts them or splits a fingerprint that very many rows share.
    """
    keyed = docs.select(id_col, text_col, F.xxhash64(id_col, text_col).alias("_key"))
    prints = checkpoint_shared(with_fingerprint(keyed, shingle_words, text_col, [id_col, "_key"]))
    distinct = checkpoint_shared(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    parts = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    least = parts.join(distinct, "fingerprint").groupBy("root").agg(F.min("least").alias("component_id"))
    folder = shared_dir(docs.sparkSession, "near-duplicates")
    (distinct.join(parts.join(least, "root"), "fingerprint", "left")
     .select("fingerprint", F.coalesce("root", "fingerprint").alias("_root"),
             F.coalesce("component_id", "least").alias("component_id")).write.parquet(f"{folder}/groups"))
    return prints.join(docs.sparkSession.read.parquet(f"{folder}/groups"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``fingerprint`` and ``component_id``, the smallest id it is linked to."""
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(id_col, "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row of the smallest id of each group; of rows equal in id and text one stays.

    Rows are told apart by ``_key``, which spreads evenly however large a group
    is.  Only texts that may have to go are shuffled.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark, "near-duplicates")
    groups = checkpoint_shared(_grouped(docs, shingle_words, max_bits, id_col, text_col)
                               .select(id_col, "_key", "_root"))
    first = F.min(F.struct(F.col(id_col).isNull().alias("n"), F.col(id_col).alias("i"), F.col("_key").alias("k")))
    best = groups.groupBy("_root").agg(first.alias("b")).select(F.col("b.k").alias("_key"), F.lit(True).alias("_best"))
    (groups.groupBy("_key").agg(F.count("*").alias("_rows")).join(best, "_key", "left")
     .filter("_best is null or _rows > 1").select("_key", F.col("_best").isNull().alias("_gone"))
     .write.parquet(f"{folder}/changed"))
    changed = spark.read.parquet(f"{folder}/changed")
    some, none = split_by_keys(docs.withColumn("_key", F.xxhash64(id_col, text_col)), "_key", changed)
    left = some.dropDuplicates(["_key"]).join(changed.filter("_gone").hint("merge"), "_key", "left_anti")
    return left.unionByName(none).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id."""
    return (near_duplicate_groups(read_texts(spark, base_dir).select("doc_id", "text"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
