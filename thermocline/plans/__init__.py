"""End-to-end batch jobs over stored tables.

Each job takes a Spark session and the folder holding the tables, runs the
operators, performs the job's writes (into a fresh folder under the shared
checkpoint root), and returns its result as a DataFrame.
"""
