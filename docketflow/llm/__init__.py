"""Training data preparation for language models: filtering, deduplication, privacy and batching.

Document operators take a DataFrame with a 64-bit ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, words are delimited by ASCII whitespace, empty input gives
an empty result, and an output column overwrites any input column with the same name.
"""
