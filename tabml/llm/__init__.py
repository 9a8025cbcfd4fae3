"""Training-data operators: extraction, language, deduplication, decontamination, packing, token files, sharding, search.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the tables of a data folder.
"""
