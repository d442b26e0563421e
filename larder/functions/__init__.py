"""Column expressions: parsing, money, calendar fields, loyalty and review fields.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls Python per row.
"""
