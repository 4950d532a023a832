"""Job entry points that take paths, write their outputs and return a result for inspection.

Each job writes to fixed paths under its ``output`` directory. A rerun overwrites only those paths.
Input paths ending in ``.parquet`` are read as standard tables; all others use the raw text format.
"""
