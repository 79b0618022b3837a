"""Jobs that write to a warehouse.

Functions that take a ``Warehouse`` modify it. Functions that take ``(spark, location, output)`` run
the same job on a branch of the tables at ``location``, leaving the originals unchanged, and return
what was written. The branch is stored at ``output``, by default in the session's checkpoint directory.
"""
