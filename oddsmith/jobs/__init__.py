"""Jobs that persist their output.

Each job reads its inputs through a ``Tables``, writes to a ``Workspace``, and is idempotent:
rerunning it does not create duplicates.
"""
