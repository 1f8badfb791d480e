"""One function per named query, each taking ``(spark, root)``.

``root`` is the folder holding the tables (``<root>/<table>.parquet``). Each
function reads what it needs with the declared schemas and returns a lazy
DataFrame; nothing is collected.
"""
