"""Keeping results: under a name in the session, or in tables that survive a stopped job."""
