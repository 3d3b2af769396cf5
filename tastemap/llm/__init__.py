"""Preparing text for language-model training: extraction, filtering, deduplication, tokens.

Each module holds one operator on a table of documents or pages; ``jobs`` has
one ``(spark, data_dir)`` function per query. Every operator reads only the
columns it names, so other columns of the input never clash with its own.
"""
