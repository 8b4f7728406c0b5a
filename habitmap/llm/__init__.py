"""Operators that turn a web crawl into training data for language models.

They extract, filter, deduplicate, mix and pack documents. The rest of the library does not depend
on this package.
"""
