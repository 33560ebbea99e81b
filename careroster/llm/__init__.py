"""Prepare a text corpus for language model training: filter, deduplicate, mix, pack, shard.

Unless documented otherwise, each operator takes a DataFrame of documents with the columns `doc_id`
(an integer) and `text`, and follows these conventions:

- Null text is treated as empty, and text is never truncated.
- A null `doc_id` is allowed, and sorts last wherever the smallest ID is selected.
- Other columns may have any name. An output column replaces a pass-through column of the same name.
- Empty input produces empty output.
- Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor requires
  recomputing only one step.

Nothing else in the library imports this package.
"""
