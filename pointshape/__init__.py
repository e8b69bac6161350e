"""pointshape: find the geometric objects hidden in large tables of numeric points, on Spark.

The library cleans point tables, clusters each point set with k-means, fits principal
components for every cluster at once and names and measures the object behind each
cluster (cube, box, rectangle, cuboid, circle or segment).  Points stay on the executors;
only model-sized tables (centres, covariance matrices) ever reach the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
