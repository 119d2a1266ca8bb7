"""Ticket text expressions: the combined text for the text model and word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_TEXT = "no text available"
UNRESOLVED = "unresolved"
# Unicode white space, the characters Python's str.isspace() accepts: tab, line feed,
# vertical tab, form feed, carriage return, the four ASCII separators, space, next
# line, no-break space, ogham space, the en quad to hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                     "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                     "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(text, F.lit(WHITE_SPACE_CHARS))


def combined_text(message: str = "initial_message", reply: str = "agent_first_reply",
                  summary: str = "resolution_summary") -> Column:
    """Message, reply and summary joined by single spaces; nulls skipped, summary defaulted."""
    joined = F.concat_ws(" ", F.col(message), F.col(reply), F.coalesce(F.col(summary), F.lit(UNRESOLVED)))
    stripped = strip_unicode(joined)
    return F.when(stripped == "", F.lit(NO_TEXT)).otherwise(stripped)


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters; null for null text.

    Every white-space character becomes a plain space (translate, no regex),
    the text is split on spaces and empty pieces are not counted.
    """
    spaced = F.translate(text, WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    words = F.size(F.filter(F.split(spaced, " "), lambda piece: piece != ""))
    return F.when(text.isNotNull(), words).cast("long")
