"""Incrementally update tables from a stream of order documents.

Documents can arrive weeks late and must not be dropped, so no stream uses a watermark and no result
depends on arrival order. Each ``start_*`` function starts a query that writes to a warehouse. Each
``stream_*`` function replays a stored source through such a query and returns the resulting table.
"""
