"""End-to-end batch jobs.

``ranking`` holds the analysis over any review frame and the jobs that read a
dataset folder and write the text ranking; ``tables`` holds one job per
question asked of the review tables, each taking a SparkSession and the folder
holding ``reviews``, ``feed_files`` and ``feed_lines`` as Parquet.
"""
