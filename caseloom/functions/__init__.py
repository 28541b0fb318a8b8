"""Column-level rules and expressions.

Expressions are SQL strings. Feature tables have hundreds of columns, and building each one from ``Column`` objects
takes dozens of JVM calls, whereas a SQL string is parsed in a single call.
"""
