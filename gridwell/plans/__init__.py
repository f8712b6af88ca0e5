"""Query plans over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""
