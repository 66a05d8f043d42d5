"""Reachability analytics on directed graphs with Spark DataFrames."""

from hopscotch.operators.closure import STRATEGIES, Closure, RoundLimitExceeded, transitive_closure
from hopscotch.sources.edge_lines import InvalidEdgeList, read_edges, read_lines
from hopscotch.sources.links import as_edges

__all__ = [
    "STRATEGIES",
    "Closure",
    "InvalidEdgeList",
    "RoundLimitExceeded",
    "as_edges",
    "read_edges",
    "read_lines",
    "transitive_closure",
]
