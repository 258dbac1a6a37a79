"""Operators for preparing text corpora that train language models.

Each module holds one operator over DataFrames; :mod:`carepulse.llm.jobs`
applies them to the tables of a folder.  Nothing else in the library imports
this package.
"""
