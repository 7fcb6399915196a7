"""Streaming jobs that update warehouse tables as files arrive.

Late data is always accepted, so there are no watermarks. State is kept in partitioned tables instead of accumulating
in the state store, and each micro-batch rewrites only the affected partitions. Every batch handler is idempotent, since
Spark replays the last batch on restart. Results do not depend on arrival order or batch size.
"""
