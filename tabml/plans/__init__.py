"""Named jobs over the listing marketplace tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the data
folder and returns a DataFrame; nothing is collected unless the result is
model-sized.
"""
