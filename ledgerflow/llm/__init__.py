"""Preparation of training text: filtering, deduplication, mixing and archives.

Every operator takes and returns DataFrames. The ``*_table`` functions beside them read the
``documents``, ``pages``, ``benchmark`` and ``labels`` tables below a folder and apply an
operator with production parameters to the whole table.
"""
