"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns one row per input row, including duplicates, and leaves other columns
unchanged. An output column overwrites an input column of the same name.
"""
