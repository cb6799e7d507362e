"""Query plans over a data folder: each takes (spark, data_dir) and returns a
lazy DataFrame, or runs a job and returns what it wrote."""
