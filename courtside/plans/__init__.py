"""Jobs that wire operators to a folder of stored tables; each takes ``(spark, root)`` and returns a lazy DataFrame."""
