"""Structured Streaming jobs that update tables as Parquet files arrive in an inbox directory.

Each ``start_*`` function returns its running queries. By default they process the available data and stop; with
``MicroBatchConfig(every="1 hour")`` they run continuously. When restarted with the same directories, they resume from
their checkpoints.

No job sets a watermark, because data may arrive weeks late and must still be counted. Spark may replay a micro-batch
after a failure, so every sink is idempotent.
"""
