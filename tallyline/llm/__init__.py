"""Operators that prepare a text corpus for training a language model.

Each module implements one Spark job over a table of documents or vectors, and ``queries`` applies
them to a directory of tables. ``kernels`` contains the array routines that run inside their tasks.
Nothing else in the library depends on this package.

Operators select only the columns they need, so extra input columns cannot cause name collisions.
Null text is treated as empty, and empty input produces an empty result.
"""
