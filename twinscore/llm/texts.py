"""Shared pieces of the text operators: vectorised maps over a text column, training folds, reading documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscore.sources.tables import table_path

# White space between words, as a Java and RE2 character class.
SPACE = r"[\x20\x09-\x0D]"

# Text handed to one call of a batch function, in bytes (a longer single text is one call).
BATCH_BYTES = 2 << 20


def read_texts(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """Table ``name`` with the schema it was stored with."""
    return spark.read.parquet(table_path(base_dir, name))


def fold(id_col: str | Column = "doc_id", folds: int = 5) -> Column:
    """CRC32 of the id written as text, modulo ``folds``: a fixed split into training and held-out rows.

    A null id counts as empty text.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(c.cast("string"), F.lit(""))) % F.lit(folds)


def _slices(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` bytes of text each, one row at least."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + n > limit:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.Array], Sequence]], outputs: str,
              text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with columns computed from its text column, batch by batch in Arrow.

    ``make()`` runs once per task and returns a function from an array of
    texts (null read as empty) to one array or list per column of ``outputs``,
    a DDL string.  ``keep`` names the input columns to carry along (default
    all); one named like an output gives way to the output.
    """
    added = T._parse_datatype_string(outputs)
    carried = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    narrow = df.select(*[F.col(f"`{c}`") for c in carried],
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    schema = T.StructType([narrow.schema[c] for c in carried] + added.fields)
    types = [_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for a, b in _slices(texts, BATCH_BYTES):
                got = [x if isinstance(x, pa.Array) else pa.array(x, t)
                       for x, t in zip(apply(texts.slice(a, b - a)), types)]
                yield pa.RecordBatch.from_arrays(
                    [c.slice(a, b - a) for c in batch.columns[:-1]] + got, names=schema.names)

    return narrow.mapInArrow(run, schema)


def summarise_texts(df: DataFrame, make: Callable[[], tuple[Callable[[pa.Array], None], Callable[[], Iterator[Sequence]]]],
                    outputs: str, text_col: str = "text") -> DataFrame:
    """Rows gathered from all texts of a partition.

    ``make()`` runs once per task and returns two functions: one takes an array
    of texts (null read as empty), the other gives the rows at the end, as
    groups of arrays, one per column of ``outputs``.
    """
    schema = T._parse_datatype_string(outputs)
    types = [_arrow_type(f.dataType) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add, result = make()
        for batch in batches:
            texts = batch.column(0)
            for a, b in _slices(texts, BATCH_BYTES):
                add(texts.slice(a, b - a))
        for columns in result():
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return df.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("t")).mapInArrow(run, schema)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of all texts in one row of codes, the distinct words, and where each text starts (one more at the end).

    Words are runs without ASCII white space, with A-Z in lower case.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    empty = coded.dictionary.index("").as_py()  # leading and trailing white space leaves empty parts
    if empty >= 0:
        real = codes != empty
        owner = np.repeat(np.arange(len(sizes)), sizes)
        codes, sizes = codes[real], np.bincount(owner[real], minlength=len(sizes))
    return codes, coded.dictionary, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def hash_words(words: pa.Array, skip: bytes = b"") -> np.ndarray:
    """64-bit hashes of strings, all at once: random numbers per byte, times powers of an odd number, summed.

    Bytes in ``skip`` are left out first.
    """
    words = pa.concat_arrays([words.cast(pa.large_binary())])
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if skip:
        counted = np.ones(256, bool)
        counted[list(skip)] = False
        used = counted[data]
        offsets = np.concatenate([[0], np.cumsum(used)])[offsets]
        data = data[used]
    sizes = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
    terms = _BYTE_VALUES[data] * powers[place]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    mixed = total[offsets[1:]] - total[offsets[:-1]]
    return mixed ^ mixed >> np.uint64(29)


_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    return {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.BinaryType: pa.binary(),
            T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}[type(t)]
