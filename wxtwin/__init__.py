"""wxtwin: weather-station analytics on Spark.

Decode fixed-width surface observation lines, mask bad readings, summarise
them per station and month, export monthly snapshots, and find for every
station the station whose weather was most similar.
"""
