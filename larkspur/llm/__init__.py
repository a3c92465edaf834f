"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions over DataFrames with their own
parameters, and a job that applies it to the corpus tables of a data folder.
"""
