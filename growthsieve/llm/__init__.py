"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, operators treat each
row as a separate document, even if its id is null or duplicated, and ignore all other columns regardless of
their names. Filters pass those columns through unchanged. Empty input produces empty output.

Nothing else in the library depends on this subpackage.
"""
