"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; ``jobs`` applies them to the tables of a data folder.
Nothing else in the library imports this subpackage.
"""
