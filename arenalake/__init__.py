"""arenalake: Spark jobs for a creature-battle game's catalog and match logs.

The package turns raw catalog releases and match logs (matches, roster picks,
cheat commands, hits) into validated entity tables, per-match state after
cheat commands, replayed battle logs, audits against a snapshot, and reports.
Every operator is a plain function from DataFrames to DataFrames; the
``plans`` package wires them into jobs that read a folder of tables.
"""

__version__ = "0.1.0"
