"""Text corpus preprocessing for language model training.

The operators take a DataFrame with the columns `doc_id` (an integer) and `text`. Null text is
treated as an empty string, and empty input produces an empty result. Nothing else in the library
depends on this subpackage.
"""
