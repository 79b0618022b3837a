"""A layered warehouse for retail orders, built as Spark jobs.

Raw JSON order documents are landed (bronze), validated (silver) and merged into a star schema
(gold). Every load is audited and quality-checked; reports, models and streams share the same tables.
"""
