"""custodia: a Spark-native data-governance toolkit.

It takes raw tables to trusted, analysis-ready data: profile every column,
check completeness, uniqueness and referential integrity, mask or encrypt
sensitive columns, conform tables to a staging schema, load a star schema
with slowly changing dimensions, and analyse quality reports and run logs.
Every operation is a lazy DataFrame transformation; only sinks write.
"""

__version__ = "0.1.0"
