"""Count the tokens of each document in flat token files that have no index.

A flat file holds token ids of fixed width, and an end-of-document id closes each document. Files are
cut into blocks that tasks search at once, without regard to where documents begin. A document may span
any number of blocks: a prefix scan over the blocks of a file tells each one how many documents ended
before it, and where the last of them did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import saved

BLOCK_BYTES = 16 << 20


def count_tokens(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file``, ``document`` (from 0, in file order) and ``n_tokens``, the end id not counted.

    ``path`` is a file, folder or pattern on a store that Spark and pyarrow both read. Two end ids in a
    row close an empty document. Tokens after the last end id are a document too; an empty file has
    none. A file that ends within a token is an error.
    """
    width = np.dtype(dtype).itemsize
    size = block_bytes // width * width
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    parts = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("offset"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for name, length, offset in zip(*(column.to_pylist() for column in batch.columns)):
                store, inner = fs.FileSystem.from_uri(name)
                with store.open_input_file(inner) as file:
                    data = file.read_at(min(size, length - offset), offset)
                ends.append(np.flatnonzero(np.frombuffer(data, dtype) == end_id) + offset // width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.list_(pa.int64()))],
                                             ["path", "length", "offset", "ends"])

    found = saved(parts.repartition(tasks, "path", "offset").mapInArrow(
        search, "path string, length long, offset long, ends array<long>"), "document-ends")
    earlier = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    last = F.try_element_at("ends", F.lit(-1))
    blocks = found.select("path", "length", "offset", last.alias("last"), F.size("ends").alias("n"))
    scanned = blocks.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
                                  "previous": F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(-1))})
    # The last block also closes what follows the last end id.
    tokens = F.col("length") / width
    tail = F.when((F.col("offset") + size >= F.col("length")) & (F.coalesce(last, "previous") < tokens - 1),
                  F.array(tokens.cast("long"))).otherwise(F.array().cast("array<long>"))
    ends = found.join(scanned.select("path", "offset", "before", "previous"), ["path", "offset"]).withColumn(
        "ends", F.concat("ends", tail)).where(F.size("ends") > 0)
    starts = F.concat(F.array("previous"), F.slice("ends", 1, F.size("ends") - 1))
    return ends.select("path", "before", F.posexplode(F.zip_with("ends", starts, lambda end, start: end - start - 1))).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("before") + F.col("pos")).alias("document"),
        F.col("col").alias("n_tokens"))
