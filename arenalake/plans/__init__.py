"""Jobs over a folder of raw tables: each takes (spark, root) plus parameters.

``root`` is the folder holding the raw tables (catalog_rows, matches, picks,
commands, hits) as Parquet. Jobs that must write tables put them in a fresh
folder under the session's checkpoint root unless given ``out``.
"""
