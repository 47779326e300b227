"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and storage.

Operators take and return DataFrames. They read only the specified columns, so other input columns cannot cause name
collisions. Intermediate results are written under `spark.checkpoint.dir` and survive executor loss.
`queries` applies each operator to a folder of tables. Nothing else in the library depends on this package.
"""
