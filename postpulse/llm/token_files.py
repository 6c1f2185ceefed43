"""Token counts of documents in flat token files, found by their separators alone.

A flat file holds 16-bit token ids one after another, each document followed by
an end-of-document id, and has no index. The files are cut into blocks that are
searched on their own, many ids at a time. A document that began in an earlier
block gets its start from a running maximum over the blocks' last separators,
and its number from a running count, so no block waits for another and no task
reads a whole file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.session import Workspace

ID_BYTES = 2
BLOCK_BYTES = 16 << 20


def file_blocks(spark: SparkSession, folder: str, pattern: str = "*.bin") -> DataFrame:
    """``(path, begin, end)`` of every block of the matching files, in ids; an empty file has none."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    ids, step = F.floor(F.col("length") / ID_BYTES), BLOCK_BYTES // ID_BYTES
    begins = files.where(ids > 0).select("path", ids.alias("ids"), F.explode(F.sequence(F.lit(0), ids - 1, F.lit(step))).alias("begin"))
    return begins.select("path", "begin", F.least(F.col("begin") + step, F.col("ids")).alias("end"))


def separators(blocks: DataFrame, separator: int) -> DataFrame:
    """Each block with ``marks``, the places in the file of its end-of-document ids."""

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(path) as file:
                    data = file.read_at((row["end"] - row["begin"]) * ID_BYTES, row["begin"] * ID_BYTES)
                marks = np.flatnonzero(np.frombuffer(data, dtype="<u2") == separator) + row["begin"]
                values = [[row["path"]], [row["begin"]], [row["end"]], [marks]]
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["path", "begin", "end", "marks"])

    spread = blocks.repartition("path", "begin")
    return spread.mapInArrow(search, "path STRING, begin BIGINT, end BIGINT, marks ARRAY<BIGINT>")


def document_lengths(blocks: DataFrame, separator: int) -> DataFrame:
    """``(path, document, start, tokens, closed)`` for every document of the files.

    ``document`` counts from 0 in each file, and ``tokens`` leaves out the
    separator. Two separators in a row hold an empty document. Ids after a
    file's last separator are a document that is not closed.
    """
    found = Workspace(blocks.sparkSession, "token_files").store(separators(blocks, separator))
    in_file = Window.partitionBy("path").orderBy("begin")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("path", "begin", "end", F.size("marks").alias("n"), F.try_element_at("marks", F.lit(-1)).alias("last"))
    known = ends.select(
        "path", "begin", "end", "last", F.lead("begin").over(in_file).isNull().alias("final"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("start"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    # The final block also ends a document that no separator closes.
    open_end = F.when(F.col("final") & (F.coalesce(F.col("last") + 1, F.col("start")) < F.col("end")), F.array("end")).otherwise(F.array().cast("array<bigint>"))
    stitched = found.select("path", "begin", "marks").join(known, ["path", "begin"])
    stops = F.concat("marks", open_end)
    starts = F.concat(F.array("start"), F.transform("marks", lambda m: m + 1))
    spans = F.zip_with(stops, starts, lambda stop, start: F.struct(start.alias("start"), stop.alias("stop")))
    each = stitched.select("path", "before", F.size("marks").alias("n"), F.posexplode(spans).alias("i", "span"))
    # The text after a block's last separator goes on in the next block and is counted there.
    return each.where("span.stop IS NOT NULL").select(
        "path", (F.col("before") + F.col("i")).alias("document"), "span.start", (F.col("span.stop") - F.col("span.start")).alias("tokens"),
        (F.col("i") < F.col("n")).alias("closed"),
    )
