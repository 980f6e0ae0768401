"""Streaming jobs that update tables incrementally as load, weather and delivered files arrive.

Load can be restated days or months later, so late data is always accepted and there is no
watermark. Instead of keeping all history in Spark's state store, each stream upserts its
micro-batches into stored tables, rewriting only the affected partitions. Conflicts are resolved by
version number, so batches can safely be replayed after a restart or arrive out of order.
"""
