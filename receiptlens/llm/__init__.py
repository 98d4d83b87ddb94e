"""Prepare a text corpus for training a language model: filter, deduplicate, scan and pack it.

Nothing else in the library imports this package. Its operators share these conventions:

- They read only the columns listed in their docstring, such as ``doc_id`` and ``text``, so
  additional columns may have any name.
- Null text is treated as an empty string. Rows with a null id can't be referenced and are ignored.
- An empty input produces an empty result.
- Reused intermediate results are materialized under ``spark.checkpoint.dir``, so losing an
  executor only requires rerunning its active tasks.
"""
