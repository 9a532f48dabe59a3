"""carelake: Spark jobs that turn delivered hospital-readmission CSV feeds into clean
bronze, silver and gold tables and answer questions about readmission outcomes.

Layout:
  functions/  Column expressions (parsing, tokens, hashing, CSV splitting).
  operators/  Generic DataFrame operators (latest row per key, surrogate keys,
              contract checks, change history, connected components, statistics).
  sources/    Readers for bronze tables and landed CSV lines, and the incremental ingest.
  plans/      Feed specifications and the silver, gold and data-quality jobs.
  streaming/  Structured Streaming jobs over the bronze tables.
"""
