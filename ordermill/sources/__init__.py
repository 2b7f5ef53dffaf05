"""Readers and writers: the landing feed, CSV, generated batches, the warehouse,
JDBC and clustered layouts."""
