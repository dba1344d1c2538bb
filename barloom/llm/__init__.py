"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Unless a docstring says otherwise, an operator
takes documents with ``doc_id`` and ``text`` columns and handles edge cases as follows:

- A null text is treated as empty. Texts are always processed in full.
- Rows with the same id and text count as one document, and each gets that document's result.
- Null ids sort last.
- Other columns never affect the result. An input column with the same name as a result column is overwritten.
- Empty input produces empty output.
"""

from barloom.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)
