"""Domain-independent graph algorithms implemented with DataFrame joins and aggregations.

A ``Graph`` may have any number of parallel edges. The algorithms run on its *links*: edges
aggregated to one row per ``src`` and ``dst`` with a ``weight``. Links are computed once and
checkpointed, so the cost of an iteration does not depend on the original number of edges.
"""
