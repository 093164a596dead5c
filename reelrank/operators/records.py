"""Delimited text formats and parsers that flag malformed records instead of failing on them."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    contains,
    get,
    inline,
    isnull,
    lit,
    split,
    struct,
    when,
)

from reelrank.functions.text import decimal, integer, padded_integer, trimmed, utf8_text
from reelrank.sources.schemas import MOVIE_TEXT_COLUMNS


@dataclass(frozen=True)
class RecordFormat:
    """A delimited record format with no quoting support. Extra trailing fields are ignored."""

    column: str
    separator: str
    fields: dict[str, Callable[[Column], Column]]

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the typed fields and a ``reason`` column with the record's first parse error, or null if valid."""
        parts = split(self.column, re.escape(self.separator), len(self.fields) + 1)
        field_exprs = {
            name: parser(get("_parts", i))
            for i, (name, parser) in enumerate(self.fields.items())
        }
        reason = when(isnull(get("_parts", len(self.fields) - 1)), "too_few_fields")
        for name in self.fields:
            reason = reason.when(isnull(name), f"bad_{name}")
        parsed = (
            df.withColumn("_parts", parts)
            .withColumns(field_exprs)
            .withColumn("reason", reason)
        )
        # The generator blocks predicate pushdown, which would split and parse each record again.
        return parsed.select(*df.columns, inline(array(struct(*self.fields, "reason"))))

    def accepted(self, parsed: DataFrame) -> DataFrame:
        """Return the valid parsed records, without their raw text."""
        return parsed.filter("reason IS NULL").drop("reason", self.column)

    def rejected(self, parsed: DataFrame) -> DataFrame:
        """Return the malformed records, with their raw text and rejection reason."""
        return parsed.filter("reason IS NOT NULL").drop(*self.fields)

    def read(self, df: DataFrame) -> DataFrame:
        """Parse raw records and keep the valid ones."""
        return self.accepted(self.parse(df))


RATING_FIELDS = {"uid": integer, "mid": integer, "score": decimal, "ts": integer}

MOVIE_LINE = RecordFormat(
    "line", "^", {"mid": integer, **dict.fromkeys(MOVIE_TEXT_COLUMNS, trimmed)}
)
RATING_LINE = RecordFormat("line", ",", RATING_FIELDS)
TAG_LINE = RecordFormat(
    "line", ",", {"uid": integer, "mid": integer, "tag": trimmed, "ts": integer}
)
RATING_MESSAGE = RecordFormat("payload", "|", RATING_FIELDS)
RECENT_ENTRY = RecordFormat("entry", ":", {"mid": padded_integer, "score": decimal})

# Prefix that marks a rating message in the web server logs.
RATING_MARKER = "MOVIE_RATING_PREFIX:"


def logged_message(payload: Column | str) -> Column:
    """Extract the trimmed text between the first marker and the next marker or end of record; null if unmarked."""
    return trimmed(get(split(utf8_text(payload), re.escape(RATING_MARKER), 3), 1))


def extract_log_messages(log: DataFrame) -> DataFrame:
    """Extract rating messages from a log, preserving their offsets. Messages are not validated."""
    rating_records = log.filter(contains("payload", lit(RATING_MARKER.encode())))
    messages = rating_records.select(
        col("log_offset").alias("msg_offset"),
        "received_at",
        logged_message("payload").alias("payload"),
    )
    return messages.filter("payload != ''")
