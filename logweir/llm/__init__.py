"""Operators that prepare a text corpus for training a language model.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, invalid UTF-8 is decoded as U+FFFD, texts are not truncated, duplicate
rows each get their own result, empty input produces empty output, and an output column overwrites
an input column of the same name.

The rest of the library does not depend on this package.
"""
