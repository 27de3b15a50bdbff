"""Operators that prepare documents and web pages as language-model training data.

Each module holds one operator: DataFrame in, DataFrame out, with its meaning
for nulls, ties and repeated rows in the docstring. ``queries`` applies them to
the tables of a data folder.
"""
