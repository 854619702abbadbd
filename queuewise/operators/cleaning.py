"""Row filters and text composition over the normalised ticket table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuewise.functions.text import clean, is_missing, join_tag_columns, known_text, remove_stop_words, tokenize
from queuewise.sources.tickets import TAG_COLUMNS, require_columns

FEATURE_MODES = ("subject", "body", "subject_body", "subject_body_tags")


def filter_language(tickets: DataFrame, lang: str = "en", column: str = "language") -> DataFrame:
    """Rows whose language, lower-cased, equals `lang` lower-cased; 'all' keeps every row.

    No trimming: ' en' does not match 'en'. Null and missing tokens never match.
    """
    wanted = lang.lower()
    if wanted == "all":
        return tickets
    c = F.col(column)
    return tickets.filter(~is_missing(c) & (F.lower(c) == F.lit(wanted)))


def drop_unlabelled(tickets: DataFrame, label: str = "queue") -> DataFrame:
    """Rows with a label: not null and not a missing token. The label is kept as written."""
    return tickets.filter(~is_missing(F.col(label)))


def one_per_ticket(tickets: DataFrame, key: str = "ticket_id") -> DataFrame:
    """One row per ticket id; rows sharing an id are copies of one ticket.

    The rows are hash-partitioned on the id into `spark.sql.shuffle.partitions`
    parts, and the de-duplication reuses that partitioning. Text work after it
    (tokenising, counting terms per ticket) is CPU-heavy for its size, so the
    partition count is fixed here rather than shrunk by adaptive coalescing.
    """
    n = int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tickets.repartition(n, key).dropDuplicates([key])


def labelled_tickets(tickets: DataFrame, lang: str = "en") -> DataFrame:
    """The training population: language filter, labelled rows, one row per ticket."""
    require_columns(tickets)
    return one_per_ticket(drop_unlabelled(filter_language(tickets, lang)))


def clean_text(tickets: DataFrame) -> DataFrame:
    """ticket_id with cleaned subject and body."""
    return one_per_ticket(tickets).select(
        "ticket_id", clean("subject").alias("subject"), clean("body").alias("body")
    )


def join_tags(tickets: DataFrame) -> DataFrame:
    """ticket_id with its eight tags joined in order and cleaned."""
    return one_per_ticket(tickets).select("ticket_id", join_tag_columns(TAG_COLUMNS).alias("tags"))


def mode_text(mode: str):
    """Column building the model input text of one feature mode.

    The joined forms are not trimmed again, so an empty subject leaves a
    leading space.
    """
    s, b = clean("subject"), clean("body")
    if mode == "subject":
        return s
    if mode == "body":
        return b
    if mode == "subject_body":
        return F.concat(s, F.lit(" "), b)
    if mode == "subject_body_tags":
        return F.concat(s, F.lit(" "), b, F.lit(" "), join_tag_columns(TAG_COLUMNS))
    raise ValueError(f"unknown feature mode: {mode!r}")


FIELD_TOKENS = {"subject": "__tok_subject", "body": "__tok_body", "tags": "__tok_tags"}
MODE_FIELDS = {
    "subject": ["subject"], "body": ["body"], "subject_body": ["subject", "body"],
    "subject_body_tags": ["subject", "body", "tags"],
}


def field_texts(modes) -> dict[str, Column]:
    """The texts of subject, body and tags that the given feature modes need.

    The parts of a mode's text are joined by spaces, so no token spans two
    parts and the tokens of the joined text are the parts' tokens in order;
    each field is therefore tokenised once, whatever the number of modes.
    Whitespace only separates tokens, so the texts need no cleaning first.
    """
    sources = {"subject": known_text("subject"), "body": known_text("body"),
               "tags": F.concat_ws(" ", *[known_text(t) for t in TAG_COLUMNS])}
    return {f: sources[f] for f in sorted({f for m in modes for f in mode_fields(m)})}


def with_field_tokens(docs: DataFrame, modes, stop_words) -> DataFrame:
    """ticket_id with the token arrays of the fields that the given feature modes need."""
    return docs.select("ticket_id", *[remove_stop_words(tokenize(text), stop_words).alias(FIELD_TOKENS[f])
                                      for f, text in field_texts(modes).items()])


def mode_fields(mode: str) -> list[str]:
    if mode not in MODE_FIELDS:
        raise ValueError(f"unknown feature mode: {mode!r}")
    return MODE_FIELDS[mode]


def mode_tokens(mode: str):
    """Token array of a feature mode, from the columns added by `with_field_tokens`."""
    cols = [F.col(FIELD_TOKENS[f]) for f in mode_fields(mode)]
    return cols[0] if len(cols) == 1 else F.concat(*cols)


def compose_text(tickets: DataFrame, modes=FEATURE_MODES) -> DataFrame:
    """ticket_id with one text_<mode> column per feature mode."""
    return one_per_ticket(tickets).select(
        "ticket_id", *[mode_text(m).alias(f"text_{m}") for m in modes]
    )


def preview(subject="subject", body="body", width: int = 450):
    """clean(subject) + ' | ' + clean(body), cut to `width` code points, not trimmed."""
    return F.substring(F.concat(clean(subject), F.lit(" | "), clean(body)), 1, width)
