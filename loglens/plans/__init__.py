"""Query plans: each takes (spark, base folder of the tables) and returns a lazy DataFrame."""
