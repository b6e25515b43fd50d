"""Review ranking on Spark.

Ranks restaurant cuisines by the signed points of their reviews: per cuisine it
counts reviews and Negative reviews, sums the points of Positive reviews minus
those of Negative ones, keeps cuisines with at least the mean number of reviews
per cuisine and a Negative share below a threshold, and orders them by average
points.  The same analysis runs over a static dataset, over each micro-batch of
a file stream, over windows of micro-batches and over arrival-time windows.
"""

__version__ = "0.1.0"
