"""Operators that prepare a text corpus for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``jobs``
applies them to the tables of a landed data folder.
"""
