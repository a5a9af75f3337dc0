"""Streaming jobs that incrementally update tables from a feed whose rows may arrive out of order.

Readings can arrive days late and must not be dropped, so no watermark can bound Spark's streaming
state. State is stored in tables instead, partitioned by day or by a hash of the unit, and each
micro-batch reads only the partitions it affects.
"""
