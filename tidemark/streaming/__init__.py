"""Recurring, resumable syncs on Structured Streaming (``foreachBatch`` over a feed folder)."""
