"""Prepare a text corpus for language model training: filtering, deduplication, mixing, packing and sharding.

A corpus is a DataFrame with an integer `doc_id` and a `text`; some operators also read `lang` and `source`. Unless an
operator documents otherwise:

- Null text is treated as empty. A null language or source forms its own group.
- Rows with a null ID are dropped. Rows that share an ID are deduplicated (`corpus.deduplicate_by_id`).
- Other columns are ignored, regardless of name. An empty corpus produces an empty result with the usual schema.
- Texts are never truncated, and results are deterministic.
- Intermediate tables are written under `spark.checkpoint.dir`, so a job survives the loss of any executor.
"""
