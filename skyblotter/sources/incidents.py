"""The incident export as comma-separated text files."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyblotter.schemas import RAW_INCIDENT_FIELDS

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def joined_lines(lines: DataFrame) -> DataFrame:
    """Text lines (``value``, ``file``, ``block``) put together where a quoted field goes on in the next line.

    ``block`` is where a task's part of the file starts. A line goes on if an odd number of quotes
    stands before its end. Each block's quotes are counted first, which tells whether the next one
    starts inside a field. So many tasks read a large file, each puts its own lines together in the
    order in which it reads them, and only records that lie in several blocks are shuffled.
    """

    def runs(batches):
        for batch in batches:
            *place, value = (batch.column(c) for c in ("file", "block", "inside", "value"))
            changed = [pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in place]
            ends = [0, *np.flatnonzero(np.any(changed, axis=0)) + 1, len(value)]
            for start, end in zip(ends, ends[1:]):
                if end > start:
                    yield tuple(c[start].as_py() for c in place), value[start:end]

    def records(lines, starts, place=(None, None, None)):
        ends = pa.array([*starts, len(lines)], pa.int32())
        values = pc.binary_join(pa.ListArray.from_arrays(ends, lines), pa.scalar("\n", lines.type))
        types = (lines.type, pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays(
            [values, *(pa.repeat(pa.scalar(v, t), len(values)) for v, t in zip(place, types))], ["value", "file", "block", "began"])

    def put_together(batches):
        """Each block's records. Parts of a record have their file, block and whether it ``began`` before the block."""
        for (file, block, began), parts in groupby(runs(batches), lambda run: run[0]):
            odd, held = int(began), None  # held: the last record so far, which may go on
            for _, lines in parts:
                quotes = odd + np.cumsum(pc.count_substring(lines, '"').to_numpy())
                starts = np.flatnonzero(np.append(odd, quotes[:-1]) % 2 == 0)
                odd = int(quotes[-1] % 2)
                if held is not None:
                    lines, starts = pa.concat_arrays([held, lines]), starts + len(held)
                if began and len(starts):
                    yield records(lines[:starts[0]], [0], (file, block, True))
                    lines, starts, began = lines[starts[0]:], starts - starts[0], False
                starts = np.union1d([0], starts).astype(int)
                if len(starts) > 1:
                    yield records(lines[:starts[-1]], starts[:-1])
                held = lines[starts[-1]:]
            yield records(held, [0], (file, block, began)) if began or odd else records(held, [0])

    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", ((so_far - F.col("quotes")) % 2 == 1).alias("inside"), (so_far % 2 == 1).alias("open"))
    # One short row per block. A broadcast leaves the lines where they are, and in order.
    placed = lines.join(F.broadcast(blocks), ["file", "block"])
    schema = "value string, file string, block long, began boolean"
    whole = placed.select("value", "file", "block", "inside").mapInArrow(put_together, schema).where("file is null")
    parts = placed.where("inside or open").select("value", "file", "block", "inside").mapInArrow(put_together, schema).where("file is not null")
    record = F.count_if(~F.col("began")).over(Window.partitionBy("file").orderBy("block", F.desc("began")))
    in_order = F.sort_array(F.collect_list(F.struct("block", "value")))
    cut = parts.withColumn("record", record).groupBy("file", "record").agg(
        F.array_join(F.transform(in_order, lambda p: p.value), "\n").alias("value"))
    return whole.select("value").unionByName(cut.select("value"))


def scan_incident_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a directory (or glob) of incident CSV files into the 23 text fields.

    The schema is fixed and never inferred. Fields are comma-separated, double-quoted
    when needed, with doubled quotes inside. Header lines are ordinary rows. A short line
    leaves its missing fields NULL. Spark reads an empty field as NULL; the first field is
    turned back into '', which every line has, a blank one too.

    Large files are split between tasks. With ``multiline``, quoted fields may hold line breaks;
    lines end with ``\\n`` then.
    """
    if multiline:
        lines = spark.read.option("lineSep", "\n").text(path).select(
            "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        lines = joined_lines(lines)
    else:
        lines = spark.read.text(path)
    schema = ", ".join(f"{c} string" for c in RAW_INCIDENT_FIELDS)
    fields = F.from_csv("value", schema, CSV_OPTIONS | {"multiLine": "true"})
    df = lines.select(fields.alias("line")).select("line.*")
    return df.withColumn("unuse", F.coalesce(F.col("unuse"), F.lit("")))
