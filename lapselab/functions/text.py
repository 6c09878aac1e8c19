"""Text normalisation for location names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case accented letters and the plain letters they fold to.
ACCENTED = "ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ"
PLAIN = "AAAAEEEEIIIIOOOOUUUUN"


def clean_text(c: Column) -> Column:
    """Upper-case, fold accents, turn runs of other characters into one space, trim.

    NULL stays NULL, and cleaning a cleaned value changes nothing.
    """
    folded = F.translate(F.upper(c), ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(folded, "[^A-Z0-9]+", " "))
