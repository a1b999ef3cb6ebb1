"""Token counts of documents in flat token files.

A flat token file is nothing but ids, one after another, with a separator id after each
document; there is no index of where documents begin. Spark reads the files in parts, which begin
anywhere, even within an id. So each block of a part is searched for the separator's bytes at every
alignment, and a prefix scan over the blocks, which needs a few numbers from each, tells the right one.
The same scan completes a document that began in an earlier block, or in an earlier file of the folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freightline.session import stage

# Ids that are searched at once.
BLOCK_IDS = 1 << 22

# Spark's text reader leaves these bytes out at the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_PLACE = ["folder", "file", "part", "block"]
_BLOCKS = pa.schema(
    [
        ("folder", pa.string()),
        ("file", pa.string()),
        ("part", pa.int64()),
        ("block", pa.int32()),
        ("file_bytes", pa.int64()),
        ("n_bytes", pa.int64()),
        # By alignment: the last separator, and where documents begin and end.
        ("last_found", pa.list_(pa.int64())),
        ("begins", pa.list_(pa.list_(pa.int64()))),
        ("ends", pa.list_(pa.list_(pa.int64()))),
    ]
)


def _find(data: bytes, separator: bytes) -> tuple[list, list, list]:
    """The last separator and the begins and ends of documents in ``data``, for each alignment."""
    width = len(separator)
    values = np.frombuffer(data, np.uint8)
    starts = max(len(values) - width + 1, 0)
    found = np.flatnonzero(np.logical_and.reduce([values[at : at + starts] == byte for at, byte in enumerate(separator)]))
    ends = [found[found % width == alignment].tolist() for alignment in range(width)]
    # The first document to end here may have begun in an earlier block.
    begins = [[None, *(end + width for end in own[:-1])][: len(own)] for own in ends]
    return [own[-1] if own else None for own in ends], begins, ends


def document_tokens(
    spark: SparkSession, path: str, separator_id: int, id_bytes: int = 2, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """One row per document in the token files of a folder or of several (a path pattern).

    The files of one folder are one stream of ids in the order of their names, so a document
    may run on from file to file. Ids are little-endian unsigned integers of ``id_bytes``
    (2 or 4) bytes. Returns ``folder``, ``start`` (ids in the stream before the document, separators
    included), ``n_tokens`` (without the separator) and ``ended``, which is false for ids after
    the last separator. Two separators in a row enclose a document without tokens; an empty
    file adds nothing. Files may have any size: no task holds more of one than a block.
    """
    separator = separator_id.to_bytes(id_bytes, "little")
    # Spark splits text at this byte. It is none of the separator's, so no separator is torn apart.
    cut = next(bytes([byte]) for byte in b"\n\v\f\r\x0e" if byte not in separator)
    lines = (
        spark.read.option("lineSep", cut.decode())
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("value").cast("binary").alias("line"),
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block_row(place: tuple, block: int, waiting: list[bytes]) -> pa.RecordBatch:
            file_path, file_bytes, part = place
            if file_bytes % id_bytes:
                raise ValueError(f"{file_path} does not hold whole ids of {id_bytes} bytes")
            folder, _, file = unquote(file_path).replace(":///", ":/", 1).rpartition("/")
            data = cut.join([*waiting, b""])
            row = folder, file, part, block, file_bytes, len(data), *_find(data, separator)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for place, own in groupby(rows, key=lambda row: row[:3]):
            block, waiting, size = 0, [], 0
            for *_, line in own:
                waiting.append(line)
                size += len(line) + 1
                if size >= block_ids * id_bytes:
                    yield block_row(place, block, waiting)
                    block, waiting, size = block + 1, [], 0
            if waiting:
                yield block_row(place, block, waiting)

    # Written once, because Spark may part the files otherwise when it reads them again.
    blocks = stage(lines.mapInArrow(search, from_arrow_schema(_BLOCKS)), "token-blocks")

    def ids(n_bytes: Column) -> Column:
        return (n_bytes / id_bytes).cast("long")

    stream = Window.partitionBy("folder").orderBy("file", "part", "block")
    before = stream.rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("folder", "file")
    earlier = file.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.lit(len(BYTE_ORDER_MARK))
    if set(separator) & set(BYTE_ORDER_MARK):
        mark = F.raise_error(F.lit(f"a token file begins with a byte order mark, which may hide separator {separator_id}")).cast("int")
    alignment = F.pmod(-F.col("base"), F.lit(id_bytes)).cast("int")
    after_last = ids(F.col("base") + F.get("last_found", alignment)) + 1
    # The scan runs in one task per folder, so the documents' places stay out of it and meet its
    # results block by block.
    offsets = (
        blocks.select(*_PLACE, "file_bytes", "n_bytes", "last_found")
        .withColumn("in_file", F.sum("n_bytes").over(earlier))
        .withColumn("skipped", F.when(F.sum("n_bytes").over(file) < F.col("file_bytes"), mark).otherwise(0))
        .withColumn("file_end", F.sum(F.when(F.col("in_file").isNull(), F.col("file_bytes"))).over(stream))
        # Bytes of the stream before the block.
        .withColumn("base", F.expr("file_end - file_bytes + skipped + coalesce(in_file, 0)"))
        # Where the document that this block continues began.
        .withColumn("open_since", F.coalesce(F.max(after_last).over(before), F.lit(0)))
        .withColumn("is_last", F.lead("block").over(stream).isNull())
    )
    placed = blocks.select(*_PLACE, "begins", "ends").join(offsets.select(*_PLACE, "base", "open_since"), _PLACE)
    documents = F.arrays_zip(F.get("begins", alignment).alias("begins"), F.get("ends", alignment).alias("ends"))
    complete = placed.select("folder", "base", "open_since", F.explode(documents).alias("doc")).select(
        "folder",
        F.coalesce(ids(F.col("base") + F.col("doc.begins")), "open_since").alias("start"),
        ids(F.col("base") + F.col("doc.ends")).alias("end"),
        F.lit(True).alias("ended"),
    )
    began, end = F.coalesce(after_last, "open_since"), ids(F.col("file_end"))
    rest = offsets.where(F.col("is_last") & (began < end)).select(
        "folder", began.alias("start"), end.alias("end"), F.lit(False).alias("ended")
    )
    found = complete.unionByName(rest)
    return found.select("folder", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
