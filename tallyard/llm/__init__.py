"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame and the names of its text and id columns. Unless documented
otherwise, all operators follow these conventions:

- Each input row produces one output row, including duplicate rows and rows with a null id.
- Null text is treated as an empty string, and texts are never truncated.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- An empty input produces an empty result with the same output schema.
"""
