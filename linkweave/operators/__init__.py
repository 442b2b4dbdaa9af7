"""DataFrame transformations that are independent of input and output paths.

Graph operators share these conventions: an edge table has the bigint columns ``src`` and ``dst``,
and a vertex table has one row per ``vertex``. *Pairs* are the edges of a simple undirected graph:
distinct, non-null, and with ``src < dst``.

Operators that read an argument more than once document that it should be *materialized*: a file
scan (see ``sources.scratch.materialize``) rather than a long lazy plan.
"""
