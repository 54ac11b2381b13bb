"""Text corpus preparation for language model training: filtering, deduplication, privacy, mixing and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns (and ``source``, or ``vec_id`` and
``embedding``, where documented). All other columns are ignored, regardless of name. Operators that return
input rows pass those columns through, overwriting only their documented output columns.

The rest of the library does not depend on this package.
"""
