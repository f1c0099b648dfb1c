"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Output columns overwrite input columns of the same name,
and unrelated input columns do not affect the result. Texts are never truncated. Intermediate
results are written to the shared folder in `spark.checkpoint.dir`, so they survive executor loss.

The rest of the library does not depend on this package.
"""
