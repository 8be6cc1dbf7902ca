"""Training-data operators: deduplication, search, quality rules, token work.

Each module holds one operator as ``DataFrame -> DataFrame`` functions that
read only the columns they name and return only their own, so extra columns of
the input never clash. ``queries`` applies them to stored tables.
"""
