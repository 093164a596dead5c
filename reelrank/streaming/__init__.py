"""Structured Streaming jobs.

Each job takes a session, a ``source`` and an ``output`` folder and ``StreamOptions``. It runs until
it is stopped or, with ``CATCH_UP``, until it has read what is there, and then returns the table it
maintains. Started again on the same locations, it carries on where it left off.
"""
