"""Structured Streaming versions of the jobs.

Each takes its input streams, a ``Ledger`` for settings and static inputs, and the ``Store`` to
update. It returns a ``DataStreamWriter``; the caller sets the trigger and starts the query.
"""
