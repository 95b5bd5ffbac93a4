"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Every operator takes DataFrames and column names. Operators that add columns preserve all input rows and columns,
except that an output column overwrites an input column of the same name. ``queries`` applies each operator to the
tables in a data directory. Nothing else in the library depends on this package.

Invalid UTF-8 does not fail a job. Operators that process text in Python treat each invalid byte as ``?``.
"""
