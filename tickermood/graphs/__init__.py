"""Graph algorithms for networks such as the ticker co-occurrence graph.

Each takes a DataFrame of distinct undirected edges (two endpoints and, where needed, a weight) and runs
iterative joins and aggregations. Iterations are materialized in the shared folder to truncate query plans
and limit recomputation after an executor failure to at most one pass.
"""
