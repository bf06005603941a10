"""Preparing text corpora for language-model training.

Each module holds one operator and the job that applies it to the tables of a
folder.  Nothing else in the library depends on this package.
"""
