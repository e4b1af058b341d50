"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Each operator reads only the specified columns;
other columns, regardless of name, do not affect it and are not modified. Rows are processed
independently: duplicate or null ids never cause rows to be merged or dropped, except in
deduplication operators. Empty input produces empty output.
"""
