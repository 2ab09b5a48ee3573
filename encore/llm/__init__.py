"""Preparation of text corpora for language-model training: scoring, de-duplication, mixing,
packing and chat formatting, each as a Spark job over whole tables.

Every operator is a function of DataFrames plus parameters. ``encore.llm.queries`` applies them
to the tables of one folder.
"""
