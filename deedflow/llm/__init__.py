"""Operators for preparing a text corpus for language model training.

They operate on tables of documents (``doc_id``, ``text``, plus ``source`` for mixing), web pages (``html``) and
embeddings (``vec_id``, ``embedding``). Unless documented otherwise, every operator follows these conventions:

- All input rows and columns are preserved, and result columns are appended. A result column overwrites an input
  column of the same name; no other column names collide.
- Null text is treated as empty and remains null. Text is never truncated.
- Rows with the same id and content are treated as one document and get the same result. Rows that share only the id
  are distinct documents, in an arbitrary but deterministic order. Null ids sort last.
- Empty input produces an empty result with the usual schema.

No other part of the library imports this package.
"""
