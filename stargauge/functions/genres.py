"""Genre parsing. A *combination* is an item's full ``genres`` string; a *genre* is one token."""

from pyspark.sql import Column
from pyspark.sql.functions import array_except, coalesce, explode, lit, split

# Placeholder that catalogs use for an empty genre list.
NO_GENRES = "(no genres listed)"


def genre_list(col_name: str = "genres") -> Column:
    """Return an array of distinct genres, untrimmed and case-sensitive; empty for null input."""
    tokens = split(coalesce(col_name, lit("")), r"\|")
    return array_except(tokens, lit(["", NO_GENRES]))


def explode_genres(col_name: str = "genres") -> Column:
    """Explode a genre combination into one row per genre, in a column named ``genre``."""
    return explode(genre_list(col_name)).alias("genre")
