"""Text corpus preparation for language-model training: filtering, deduplication and mixing.

The operators take DataFrames; :mod:`oddsmith.llm.queries` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
