"""shopfloor: a Spark engine for factory production data.

It cleans a flat feed of production lines into a star schema (customers,
employees, items, machines, operations, departments and one fact table) and
computes the plant's reports and analyses with the DataFrame API.
"""
