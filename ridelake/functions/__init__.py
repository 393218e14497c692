"""Row-level expressions that use only Spark built-in functions.

``json_sql``, ``records`` and ``convert`` take and return SQL strings, because the same expressions are also used in
catalog views and SQL scripts. ``clock``, ``geo`` and ``waits`` operate on columns.
"""
