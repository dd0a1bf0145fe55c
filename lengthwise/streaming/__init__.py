"""Incremental and Structured Streaming versions of collection and cleaning.

* :mod:`~lengthwise.streaming.upsert` merges batches of landed pages into a stored
  raw table by key, recording processed pages so restarts do not double count.
* :mod:`~lengthwise.streaming.pages_stream` builds the raw table from a stream of
  landed pages, late and re-fetched pages included.
* :mod:`~lengthwise.streaming.raw_stream` cleans a stream of raw rows into the
  tagged unit and keeps the yearly series up to date.
"""
