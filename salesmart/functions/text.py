"""Text column functions, all built from JVM-side Spark expressions.

Spark's own ``trim`` only removes spaces and ``initcap`` capitalises after
white space only ('north-west' -> 'North-west'). Region names need Unicode
white space stripped and every run of letters capitalised
('  NORTH-WEST ' -> 'North-West'), so both are written here from regular
expressions and ``initcap``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 characters of the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, the eleven spaces from en quad to hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``btrim`` with an explicit character set strips without a regular
    expression, which matters on a column parsed for every landed row.
    """
    return F.btrim(col, F.lit(UNICODE_WHITE_SPACE))


def title_letter_runs(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Non-letters are left as they are, so 'nORTH-wEST' becomes 'North-West'
    and "o'neil" becomes "O'Neil". NULL stays NULL.

    ``initcap`` starts a word only after a space, so a space is first
    inserted after every non-letter, ``initcap`` applied, and each inserted
    space removed again. Every step is a plain expression, so the whole
    rule compiles into the surrounding generated code.
    """
    spaced = F.regexp_replace(col, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def standardise_region(col: Column) -> Column:
    """The standard form of a region: outer white space stripped, letter runs title-cased."""
    return title_letter_runs(strip_space(col))
