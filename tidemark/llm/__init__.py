"""Preparing text for language-model training: cleaning, deduplication, decontamination, mixing and encoding.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any other columns) or web
pages, and beside it the job that applies the operator to a whole tables folder.
"""
