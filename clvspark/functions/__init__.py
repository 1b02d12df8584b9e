"""Column expressions: predicates, special functions and model formulas.

Everything here returns a ``Column`` built from built-in Spark functions, so it
runs inside the JVM and, apart from the series folds, inside whole-stage code
generation.
"""
