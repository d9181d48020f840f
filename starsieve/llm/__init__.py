"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.
"""
