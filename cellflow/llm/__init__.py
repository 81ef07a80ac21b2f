"""Operators for preparing language-model training data.

Every module offers one operator as functions from DataFrames to a DataFrame, and most a ``run_<job>``
function that applies it to the tables of a folder. ``words`` holds what several of them share: hashing
the words of Arrow text batches, and finding keys that occur more than once.
"""
