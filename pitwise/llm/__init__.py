"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents (or pages or
vectors); ``queries`` applies them to whole tables.  Nothing outside this
package imports it.
"""
