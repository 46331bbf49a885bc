"""Operators for preparing language-model training data.

Each module holds one operator as a function from DataFrame to DataFrame, and
the job that applies it to the tables of a folder.
"""
