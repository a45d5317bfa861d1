"""Graph query entry points that read their inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermatch.graph.centrality import centrality
from peermatch.graph.clusters import cluster_similar_people
from peermatch.graph.communities import detect_communities
from peermatch.graph.cores import compute_core_numbers
from peermatch.graph.hops import get_hired_people, compute_hops_to_hires
from peermatch.graph.shortlist import build_shortlist
from peermatch.operators.groups import qualify
from peermatch.operators.pairs import match_qualified_people
from peermatch.sources.dataset import load_attempts, load_qualified, read_table


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each test's similarity graph."""
    return cluster_similar_people(load_qualified(spark, data_dir))


def similarity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in each test's similarity graph."""
    return detect_communities(match_qualified_people(load_qualified(spark, data_dir)))


def central_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how representative each high scorer is by their centrality in the similarity graph."""
    return centrality(match_qualified_people(load_qualified(spark, data_dir)))


def similarity_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's k-core number, which is high in dense subgraphs and 1 along chains."""
    return compute_core_numbers(match_qualified_people(load_qualified(spark, data_dir)))


def hops_from_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's hop count to the nearest hire in the same test's similarity graph."""
    attempts = load_attempts(spark, data_dir)
    hires = get_hired_people(attempts, read_table(spark, data_dir, "hiring_labels"))
    return compute_hops_to_hires(match_qualified_people(qualify(attempts)), hires)


def diverse_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist mutually dissimilar high scorers and assign everyone else a representative."""
    qualified = load_qualified(spark, data_dir)
    return build_shortlist(match_qualified_people(qualified), qualified)
