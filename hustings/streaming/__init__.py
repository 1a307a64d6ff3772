"""Structured Streaming jobs that keep stored tables up to date as files land.

Posts arrive out of order and years after they were written, so there are no watermarks and late
data is never dropped. Each job checkpoints to its output folder and writes idempotently, so
replaying a batch is safe. Results do not depend on arrival order, batch size or restarts.
"""
