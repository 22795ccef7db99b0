"""Text corpus preparation for language-model training: deduplication, filtering, redaction, tokenization and search.

Operators take and return DataFrames. Unless documented otherwise:

- all input rows and columns are preserved, including duplicate rows and null ids, and output columns are added;
- an output column replaces any input column with the same name;
- null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD;
- texts are processed in full, without truncation;
- empty input produces an empty result with the same columns.
"""
