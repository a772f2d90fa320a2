"""Plans: the jobs, each a function of the Spark session and the data folder."""
