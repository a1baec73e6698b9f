"""Jobs that prepare text corpora for training language models.

Every operator takes DataFrames with at least ``doc_id`` and ``text`` and
reads no other column unless its docstring says so; further columns, whatever
their names, are ignored or carried along untouched.
"""
