"""Graph algorithms over edge tables with the columns ``src`` and ``dst``.

Each iteration is a Spark job whose result is staged in shared storage, so a lost executor costs at most one iteration.
"""
