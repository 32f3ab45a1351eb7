"""Text preprocessing for language model training: filter, deduplicate, tokenize, pack and shard.

Operators named ``with_*`` preserve the input rows and columns, overwriting any column with the
same name as an output column. Other operators read only the specified columns, so extra columns
do not affect them. Nothing else in the library depends on this package.
"""
