"""Preparation of text, page and vector tables for language-model training.

Each module holds one operation on DataFrames; :mod:`ridelens.llm.jobs` runs
them over a folder of tables.
"""
