"""linkwise: review-graph analytics and link-prediction recommendation on Spark.

The library turns raw customer reviews and a product catalogue into a
user-product graph, measures it (degrees, PageRank, closeness, eigenvector
centrality, communities), scores product pairs (Adamic-Adar, Jaccard),
recommends products by item similarity or by a logistic-regression link
model, and evaluates the recommendations on held-out links.

Every operator is a function from DataFrames to DataFrames. Iterative graph
algorithms run as driver loops over cached, checkpointed DataFrames; nothing
collects a graph or a table to the driver.
"""

from linkwise.session import get_session, workspace_dir

__all__ = ["get_session", "workspace_dir"]
