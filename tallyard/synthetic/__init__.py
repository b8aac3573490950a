"""Generate synthetic extracts of any size for trying out and load-testing the warehouse.

The data has built-in patterns: an unlabelled 20% of suppliers have more delays and defects, and orders
are skewed towards a few suppliers. A given scenario produces the same rows on any cluster.
"""
