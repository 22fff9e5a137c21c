"""Distributed linear algebra on coordinate (COO) matrices: DataFrames of ``i``, ``j`` and ``v``."""
