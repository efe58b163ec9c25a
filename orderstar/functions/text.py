"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
                       "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                       "\u2028\u2029\u202f\u205f\u3000")


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; null stays null.

    Spark's one-argument trim() removes only spaces; trimming a character set
    keeps the work a plain scan of each end, with no regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(UNICODE_WHITE_SPACE))


def pad_postal(col: Column | str, width: int = 5) -> Column:
    """Trim, then left-pad with zeros to ``width`` characters, never shortening."""
    c = trim_ws(col)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")
