"""Structured Streaming jobs over a landing folder of order files.

The landing folder holds one Parquet file per landed file (its feed rows as
text), in ``batch_id=<id>`` folders. A file stream source never splits a file
across micro-batches, so every micro-batch holds whole files, and
``foreachBatch`` applies the batch checks and cleaning to them. Progress is
kept in the query's checkpoint folder; what each micro-batch writes is
idempotent, so a batch replayed after a restart neither loses nor repeats a
file's rows.
"""
