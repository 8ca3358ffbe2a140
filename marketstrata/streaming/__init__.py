"""Structured Streaming versions of the batch cleaning steps and metrics, updated as rows arrive.

None of these streams uses a watermark: data can arrive months late, and the results must not depend on
micro-batch boundaries. State therefore grows with the number of keys and is stored in RocksDB.
"""
