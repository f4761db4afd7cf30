"""Column expressions used by the jobs: parsing, time handling, ids, lines.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation with no Python in the data path.
"""
