"""Operators for preparing language-model training text with Spark.

Each module holds one operator on DataFrames of documents, pages or tokens;
``queries`` applies them to the tables of one input folder.
"""
