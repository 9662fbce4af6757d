"""Training-data operators: quality rules, near duplicates, secrets, mixing, packing and search.

Each module takes and returns DataFrames; ``queries`` applies them to the
stored tables with production parameters.
"""
