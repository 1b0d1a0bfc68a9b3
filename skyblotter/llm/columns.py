"""Column expressions shared by the operators that stay within SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Six ASCII characters part words; everything else, other spaces included, belongs to them.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


# Rows sent to a Python worker at once. Texts are far longer than what Spark's default is meant for.
BATCH_ROWS = 1000
MOST_TASKS = 50_000


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, for functions that get them in Arrow batches.

    Rows without ``doc_id`` are left out, since results are found by it.

    Sets the session's batch size to ``BATCH_ROWS``, so that batches of long texts fit in a worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs.where("doc_id is not null").select("doc_id", "text")


def spread(files: DataFrame) -> DataFrame:
    """Rows that each stand for much to read, one to a task, or a few where there are very many.

    Without a number of partitions, Spark would join such small rows into a single task.
    """
    return files.repartition(min(max(files.count(), 1), MOST_TASKS))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas use it repeatedly."""
    return F.transform(F.array(value), body)[0]


def spaced_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0))
