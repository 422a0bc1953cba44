"""Preparing large text corpora for training language models.

Every operator takes DataFrames and returns DataFrames (or writes files and
returns what it wrote); ``jobs`` holds one function per job over a folder of
tables. Nothing else in the library depends on this subpackage.
"""
