"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to the document tables of a folder.
"""
