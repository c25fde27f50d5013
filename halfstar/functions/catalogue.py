"""Column expressions for parsing titles such as 'Name (1987)' and pipe-delimited genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a space followed by a parenthesised year or year range at the very end of a title.
YEAR_SUFFIX_PATTERN = r" \(([0-9 \-]*)\)\z"
YEAR_DIGITS = 4

GENRE_SEPARATOR = r"\|"


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def extract_title_name(title: Column | str) -> Column:
    """Return the trimmed title with any year suffix removed."""
    return F.regexp_replace(strip_whitespace(title), YEAR_SUFFIX_PATTERN, "")


def extract_title_year(title: Column | str) -> Column:
    """Return the year in the title's suffix (the start year for a range), or null if absent."""
    year_text = F.regexp_extract(strip_whitespace(title), YEAR_SUFFIX_PATTERN, 1)
    start_year = F.when(
        F.length(year_text) > YEAR_DIGITS, F.substring_index(year_text, "-", 1)
    )
    return start_year.otherwise(year_text).try_cast("int")


def split_genres(genres: Column | str) -> Column:
    """Split the genre string into its raw values, keeping empty and duplicate ones.

    Null input gives an array with a single null, so exploding the result never drops a row.
    """
    return F.coalesce(
        F.split(genres, GENRE_SEPARATOR), F.array(F.lit(None).cast("string"))
    )


def extract_genre_labels(genres: Column | str) -> Column:
    """Return the distinct, non-empty genre labels, or null for null input."""
    return F.array_remove(F.array_distinct(F.split(genres, GENRE_SEPARATOR)), "")
