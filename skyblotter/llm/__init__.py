"""Building blocks for training-text corpora: reading, filtering, deduplicating, packing.

Every module holds one operator with its job function of ``(spark, folder)``. Operators take
the names of the id and text columns and look at nothing else, so further columns of the
input never clash with theirs. Rows without an id are left out of every result, an empty table
gives an empty result, and a null text counts as an empty one unless an operator says more.
"""
