"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its own parameters; ``queries`` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
