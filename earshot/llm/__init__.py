"""Operators that turn raw documents, web archives and conversations into training data for language models.

Document operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. They handle null and
duplicate ids as described in :func:`earshot.llm.corpus.deduplicate_by_id`.
"""
