"""Operators that prepare text for training language models, over any DataFrame of documents.

Each module holds one operator; ``jobs`` applies them to the landed tables.
An operator reads only the columns that its docstring names, so further
columns, whatever their names, neither reach it nor disturb it.
"""
