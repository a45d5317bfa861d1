"""Algorithms on each test's similarity graph, where nodes are people and edges are matching pairs."""
