"""Declared schemas of the campaign tables, with column comments.

Every table is declared once as a ``StructType``; readers apply it instead of
inferring types, and the catalog publisher stores the comments with it.  The
spellings ``compaigns``, ``compaign_id`` and ``compaign_description`` are the
established column names of this dataset and are kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _field(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, {"comment": comment})


LONG = T.LongType()
STRING = T.StringType()
DOUBLE = T.DoubleType()

PROSPECTS = T.StructType([
    _field("prospect_id", LONG, "Company identifier"),
    _field("name", STRING, "Company name"),
    _field("annual_revenue", DOUBLE, "Yearly revenue in millions of US dollars"),
    _field("employees", LONG, "Headcount of the company"),
    _field("industry", STRING, "Business sector"),
    _field("country", STRING, "Country code of the company address"),
    _field("city", STRING, "City of the company address"),
    _field("postcode", STRING, "Postal code of the company address"),
])

CONTACTS = T.StructType([
    _field("contact_id", LONG, "Person identifier"),
    _field("prospect_id", LONG, "Company the person works for"),
    _field("department", STRING, "Department of the person"),
    _field("job_title", STRING, "Job title of the person"),
    _field("source", STRING, "Channel through which the contact was acquired"),
    _field("device", STRING, "Device the person mostly reads mail on"),
    _field("opted_out", T.BooleanType(), "Whether the person asked to receive no marketing mail"),
])

CAMPAIGNS = T.StructType([
    _field("compaign_id", LONG, "Campaign identifier"),
    _field("campaign_name", STRING, "Short campaign title"),
    _field("compaign_description", STRING, "Longer description of the campaign"),
    _field("subject_line", STRING, "Subject line of the campaign mails"),
    _field("template", STRING, "Mail template the campaign uses"),
    _field("cost", DOUBLE, "Total campaign cost"),
    _field("start_date", T.DateType(), "First mailing day, included"),
    _field("end_date", T.DateType(), "Last mailing day, included"),
    _field("mailing_list", T.ArrayType(LONG), "Recipient contact ids in mailing order"),
])

EVENTS = T.StructType([
    _field("event_id", STRING, "Event identifier"),
    _field("compaign_id", LONG, "Campaign the event belongs to"),
    _field("contact_id", LONG, "Recipient the event concerns"),
    _field("event_type", STRING, "Kind of event such as sent, delivered, html_open or click"),
    _field("event_date", T.TimestampType(), "When the event happened"),
    _field("metadata", T.MapType(STRING, STRING), "Extra key-value details; target and cta for clicks"),
])

FEEDBACKS = T.StructType([
    _field("compaign_id", LONG, "Campaign the reply answers"),
    _field("feedbacks", STRING, "Free-text reply"),
    _field("contact_id", LONG, "Person who replied"),
])

ISSUES = T.StructType([
    _field("compaign_id", LONG, "Campaign complained about"),
    _field("complaint_type", T.ArrayType(STRING), "Compliance rules the complaint cites"),
    _field("contact_id", LONG, "Person who complained"),
])

# Stored table name -> declared schema.  The event log is stored as ``events``.
TABLES: dict[str, T.StructType] = {
    "prospects": PROSPECTS,
    "contacts": CONTACTS,
    "compaigns": CAMPAIGNS,
    "events": EVENTS,
    "feedbacks": FEEDBACKS,
    "issues": ISSUES,
}

TABLE_COMMENTS: dict[str, str] = {
    "prospects": "Companies that campaigns target",
    "contacts": "People at the target companies who can receive campaign mail",
    "compaigns": "Mail campaigns with their dates, cost, text and mailing list",
    "events": "Every tracked mail event of every campaign",
    "feedbacks": "Free-text replies received during campaigns",
    "issues": "Compliance complaints raised about campaigns",
}

METRICS_VIEW = "metrics_daily_rolling"
METRICS_VIEW_COMMENT = (
    "Daily mail metrics per campaign day, with first-time clicks and event totals; "
    "the campaign column is not shown"
)
METRICS_COLUMN_COMMENTS: list[tuple[str, str]] = [
    ("date", "Calendar day of the events"),
    ("unique_clicks", "Contacts whose first click on the campaign fell on this day"),
    ("total_delivered", "Mails delivered"),
    ("total_sent", "Mails sent"),
    ("total_opens", "Mails opened"),
    ("total_clicks", "Link clicks"),
    ("total_optouts", "Opt-out link clicks"),
    ("total_spam", "Mails reported as spam"),
]
