"""Operators that prepare a text corpus for language-model training.

Every operator takes a DataFrame of documents and returns one.  The module
``queries`` applies each of them to a folder of tables.
"""
