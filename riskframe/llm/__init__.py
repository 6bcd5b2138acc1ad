"""Text corpus preprocessing for language model training.

Operators take DataFrames and read only their documented columns, so extra columns cannot cause name collisions.
Reports have one row per input row, including duplicates. Filters return the input columns unchanged.
Intermediate tables are written to ``spark.checkpoint.dir``. ``queries`` applies each operator to a data folder.

Nothing else in the library depends on this package.
"""
