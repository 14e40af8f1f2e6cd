"""Operators for preparing language-model training text: cleaning, grouping, encoding and scoring.

Each module holds one operator with its own interface; ``queries`` applies them to the tables of a
folder. Nothing else in the package imports this sub-package.
"""
