"""Text corpus preparation for language-model training: filtering, deduplication, mixing and archives.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Texts are never truncated, regardless of length.
- Operators that add columns preserve all rows and all other columns. An input column with the same
  name as an added column is overwritten.
- Words, lines and shingles are compared by 64-bit hash; collisions are treated as equal content.
"""
