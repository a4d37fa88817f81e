"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over a ``documents``
frame (``doc_id, text, ...``) and a thin query ``(spark, folder of the tables)``
that applies it to the whole table. Nothing else in the library imports this
package.
"""
