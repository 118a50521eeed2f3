"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a general function over DataFrames, and a
thin job ``(spark, root) -> DataFrame`` that applies it to the whole table it
is meant for.  Nothing else in the library depends on this subpackage.
"""
