"""Column-expression helpers: lenient parsing, calendar arithmetic, guarded ratios.

All helpers return ``Column`` expressions built from Spark's own functions, so
they stay inside whole-stage code generation.
"""
