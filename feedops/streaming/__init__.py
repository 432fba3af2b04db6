"""Structured Streaming jobs. Each `follow_...` function starts or resumes a job and returns its query.

Jobs read new files from `<inbox>/<table>.parquet` and write their checkpoint and tables under the
`store` directory. No job sets a watermark, because late rows must never be dropped. Writes are
idempotent: each micro-batch writes a load numbered with its batch ID and depends only on earlier
loads, so a batch replayed after a restart overwrites its previous attempt.
"""
