"""The printed window report: a banner of 75 asterisks and five labelled lines.

Rendering joins the lines with line feeds. Parsing accepts what log collection
does to such blocks: carriage returns, trailing blanks, cut-off blocks and
foreign lines mixed in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BANNER = "*" * 75
# Labels of the five report lines, in printed order.
PROCESSING = "Processing time: "
EXPECTED = "Expected time: "
PROCESSED = "Processed messages: "
EXAMPLE = "Message example: "
RECOVERED = "Recovered json: "


def render_report(processing: str = "first_age_ms", expected: str = "expected_ms",
                  count: str = "message_count", raw: str = "first_raw", canonical: str = "first_json") -> Column:
    """The text block of a report row."""
    return F.concat_ws("\n", F.lit(BANNER),
                       F.concat(F.lit(PROCESSING), F.col(processing).cast("string")),
                       F.concat(F.lit(EXPECTED), F.col(expected).cast("string")),
                       F.concat(F.lit(PROCESSED), F.col(count).cast("string")),
                       F.concat(F.lit(EXAMPLE), F.col(raw)),
                       F.concat(F.lit(RECOVERED), F.col(canonical)))


def report_lines(text: Column) -> Column:
    """Lines of a block: split at line feeds, a carriage return before one dropped, trailing blanks removed."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.transform(lines, lambda line: F.regexp_replace(line, r"[ \t]+$", ""))


def labelled_value(lines: Column, label: str) -> Column:
    """Text after ``label`` on the first line that starts with it; null if none does."""
    hits = F.filter(lines, lambda line: line.startswith(label))
    return F.substr(F.try_element_at(hits, F.lit(1)), F.lit(len(label) + 1))


def labelled_integer(lines: Column, label: str) -> Column:
    """The integer after ``label``; null when the line is missing or holds no integer."""
    value = labelled_value(lines, label)
    return F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("bigint"))
