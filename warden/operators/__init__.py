"""DataFrame-to-DataFrame transformations of the audit.

Operators take DataFrames and a Policy and return DataFrames; they perform no
I/O, read no clock and trigger no Spark action.
"""
