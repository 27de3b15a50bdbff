"""Structured Streaming versions of the incremental metrics.

Every stream reads a landing folder of Parquet files in arrival order and
uses an event-time watermark of three days. A window's result is written once,
through ``foreachBatch``, by the micro-batch in which the window closes; the
windows still open when the stream ends are read from its state and added. A
micro-batch replayed after a failure rewrites exactly its own folder, so a
restart from the checkpoint neither loses nor double counts a row.
"""

from gamelens.streaming.runner import open_windows, run_stream, table_stream

__all__ = ["open_windows", "run_stream", "table_stream"]
