"""Tokenizing and rendering expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, line feed,
# carriage return and form feed. Vertical tab, no-break space and other Unicode
# spaces stay inside tokens; case and punctuation are kept.
TOKEN_PATTERN = "[^ \t\n\r\f]+"

DONATION_PROJECT_LABEL = "|project="
DONATION_CITY_LABEL = "|city="
DUMP_PREFIX = "Hello"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; NULL text gives NULL."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def tab_join(*cols: Column | str) -> Column:
    """Join columns with tabs, without quoting or escaping."""
    return F.concat_ws("\t", *cols)


def render_donation(donation_id: Column, project_id: Column, donor_city: Column) -> Column:
    """Readable one-line form of a donation, e.g. ``d1|project=p1|city=Oslo``."""
    return F.concat(
        donation_id,
        F.lit(DONATION_PROJECT_LABEL),
        project_id,
        F.lit(DONATION_CITY_LABEL),
        donor_city,
    )


def render_dump_line(key: Column, rendered: Column, prefix: str = DUMP_PREFIX) -> Column:
    """Archive dump line: the prefix, the key and the rendered donation, tab-joined."""
    return F.concat(F.lit(prefix), F.lit("\t"), key, F.lit("\t"), rendered)
