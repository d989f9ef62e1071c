"""Training-data operators: packing, archives, token counts, quality, duplicates, tokenisation and token files.

The modules here work on tables of documents (``doc_id``, ``text`` and any
other columns) or web pages. ``jobs`` holds one function of (spark, data_dir)
per operator.
"""
