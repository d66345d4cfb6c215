"""Replaying stored tables through streaming jobs, and running them to completion.

``replay`` publishes a table into an inbox folder chunk by chunk, in the order of a column
(for example reading_id, the arrival order). Spark writes each chunk in parallel, as many
files as it has tasks. After each chunk the streaming job runs from its checkpoint until it
has processed everything published, so chunks stay in order and the job is stopped and
restarted between them exactly as after a failure or deployment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def in_chunks(df: DataFrame, order_col: str, chunks: int) -> list[DataFrame]:
    """``df`` cut into equal-width ranges of ``order_col``; rows without a value come first.
    The range filter is pushed into the scan of the source."""
    b = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    lo, hi = int(b["lo"] or 0), int(b["hi"] or 0)
    width = max(1, (hi - lo + chunks) // chunks)
    at = F.col(order_col)
    first = df.where(at.isNull() | (at < lo + width))
    return [first] + [df.where((at >= lo + k * width) & (at < lo + (k + 1) * width)) for k in range(1, chunks)]


def drain(start: Callable[[], StreamingQuery | list[StreamingQuery]]) -> None:
    """Start one or more queries (which must use the availableNow trigger) and wait
    until they have processed all available input."""
    started = start()
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def replay(df: DataFrame, order_col: str, work_dir: str, start: Callable[[str], StreamingQuery | list[StreamingQuery]],
           chunks: int = 4) -> None:
    """Replay ``df`` in ``order_col`` order through the streaming job that ``start(inbox_dir)``
    builds and starts."""
    inbox = f"{work_dir}/inbox"
    for chunk in in_chunks(df, order_col, chunks):
        chunk.write.mode("append").parquet(inbox)
        drain(lambda: start(inbox))
