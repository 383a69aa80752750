"""Preparation of text for training language models, as Spark jobs.

Each module holds one operator with its own general interface; ``queries`` applies them to the
text tables with production settings. Nothing else in the library imports this package.
"""
