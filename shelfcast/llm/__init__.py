"""Operators that prepare text corpora for language model training. See this package's README.md."""
