"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (any column names, any parameters);
`jobs` applies them to a folder of tables.
"""
