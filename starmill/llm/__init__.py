"""Operators that turn a raw text corpus into training data.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise,
each operator:

- returns one row per input row, so duplicates are preserved and empty input produces an empty
  result with the usual schema;
- treats null text as an empty string and never truncates the input text;
- passes extra input columns through, unless an output column of the same name overwrites them.

Intermediate tables are written to the shared directory set in ``spark.checkpoint.dir``. All
randomness is seeded, so a retried task produces the same rows.
"""
