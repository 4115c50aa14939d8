"""Tables maintained incrementally by Structured Streaming.

The register's messages can arrive arbitrarily late and none may be dropped, so watermarks cannot be used to expire state.
State is therefore kept in Parquet tables rather than in the executors' state stores. Each micro-batch is reduced
map-side like any batch job, and commits its changes to all tables atomically.
"""
