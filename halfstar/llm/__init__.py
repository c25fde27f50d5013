"""Operators that prepare a text corpus for training a language model.

Nothing else in halfstar imports this subpackage, so it can be left out of an installation.

Operators named ``with_*`` add columns to every input row without a shuffle. They overwrite input
columns of the same name, preserve all other columns, give duplicate rows identical results, and
return an empty DataFrame for empty input.
"""
