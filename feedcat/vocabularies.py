"""The built-in car vocabulary, used when no vocabulary table is supplied.

The same entries as the ``vocab_entries`` table: the catalogue job's fixed
translations of supplier colours and transmissions, and its one unit code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Supplier body colour (German, exact text) -> catalogue colour.
COLORS = {
    "anthrazit": "anthrazit",
    "beige": "beige",
    "blau": "blue",
    "bordeaux": "bordeaux",
    "braun": "brown",
    "gelb": "yellow",
    "gold": "gold",
    "grau": "gray",
    "grün": "green",
    "orange": "orange",
    "rot": "red",
    "schwarz": "black",
    "silber": "silver",
    "weiss": "white",
    "anthrazit mét.": "anthrazit met.",
    "beige mét.": "beige met.",
    "blau mét.": "blue met.",
    "bordeaux mét.": "bordeaux met.",
    "braun mét.": "brown met.",
    "gelb mét.": "yellow met.",
    "gold mét.": "gold met.",
    "grau mét.": "gray met.",
    "grün mét.": "green met.",
    "orange mét.": "orange met.",
    "rot mét.": "red met",
    "schwarz mét.": "black met.",
    "silber mét.": "silver met.",
    "violett mét.": "violet met.",
    "weiss mét.": "white met.",
}

# Supplier transmission label -> catalogue transmission type.
TRANSMISSIONS = {
    "Schaltgetriebe": "manual",
    "Schaltgetriebe manuell": "manual",
    "Automatisiertes Schaltgetriebe": "automatic",
    "Automat": "automatic",
}

# Consumption unit -> catalogue unit code.
UNITS = {"l/100km": "l_km_consumption"}


def car_vocabulary(spark: SparkSession) -> DataFrame:
    """The built-in vocabulary as a table like ``vocab_entries``."""
    rows = []
    for vocabulary, entries in (("color", COLORS), ("transmission", TRANSMISSIONS), ("unit", UNITS)):
        rows += [(len(rows) + 1, vocabulary, src, tgt) for src, tgt in entries.items()]
    rows = [(i + 1, v, s, t) for i, (_, v, s, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "entry_id int, vocabulary string, source_text string, target_text string")
