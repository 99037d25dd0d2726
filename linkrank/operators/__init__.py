"""Graph-structure and rank-vector operators on DataFrames."""
