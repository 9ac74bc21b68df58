"""Prepare text and embeddings for language-model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its operators share a few conventions:

- Documents have an integer `doc_id` and a `text`; vectors have an integer `vec_id` and an `embedding`.
- An operator reads only the columns it specifies. When it passes other columns through, an output column replaces any
  input column of the same name.
- Intermediate results are saved under `spark.checkpoint.dir`, so losing an executor recomputes only one step. They are
  deleted when the operator returns, except for the tables that its result depends on.
"""
