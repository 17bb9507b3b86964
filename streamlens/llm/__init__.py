"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies each of them to the tables of a data folder.
"""
