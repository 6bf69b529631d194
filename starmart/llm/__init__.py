"""Preparation of text corpora for training language models.

Each module holds one operator as plain functions over DataFrames;
:mod:`starmart.llm.jobs` applies them to a folder of Parquet tables.
"""
