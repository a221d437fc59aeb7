"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator (``DataFrame`` in, ``DataFrame`` out) and the
job of ``(spark, base_dir)`` that applies it to its whole table. Nothing else in
the library imports this subpackage.
"""
