"""Data-quality checks over the campaign tables.

Each check returns a small report DataFrame.  Membership tests against
mailing lists use the long-form ``recipients`` relation, matched on
(campaign, contact), rather than shipping whole list arrays to every event row,
and child tables are pre-aggregated per referenced id before they meet the
parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions import vocab
from inboxlens.functions.columns import child_id, event_day, metadata_entry_col
from inboxlens.operators.expand import prospect_slots, recipients
from inboxlens.operators.funnel import OUTCOMES
from inboxlens.operators.metrics import metrics_daily_by_campaign
from inboxlens.operators.reports import send_outcomes


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def check_event_windows(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign with events: rows outside its dates, undated rows and rows to unlisted contacts.

    Events are first combined to one row per (campaign, contact, UTC day).
    They then meet the mailing lists by grouping both on (campaign, contact),
    not by a join: stored lists are small for the entries they hold, so a join
    could choose to broadcast them all.
    """
    ev = events.where(F.col("compaign_id").isNotNull())
    per_day = (ev.groupBy("compaign_id", "contact_id", event_day(ev).alias("day"))
               .agg(F.count(F.lit(1)).alias("_n")))
    dates = campaigns.select("compaign_id", "start_date", "end_date")
    n, none = F.col("_n"), F.lit(0).cast("long")
    outside = (F.col("day") < F.col("start_date")) | (F.col("day") > F.col("end_date"))
    mailed = per_day.join(dates, "compaign_id").select(
        "compaign_id", "contact_id", n.alias("events"),
        F.when(outside, n).otherwise(none).alias("outside_window"),
        F.when(F.col("day").isNull(), n).otherwise(none).alias("null_dates"), F.lit(False).alias("_listed"))
    listed = recipients(campaigns).where(F.col("contact_id").isNotNull()).select(
        "compaign_id", "contact_id", none.alias("events"), none.alias("outside_window"), none.alias("null_dates"),
        F.lit(True).alias("_listed"))
    counts = ["events", "outside_window", "null_dates"]
    per_pair = (mailed.unionByName(listed).groupBy("compaign_id", "contact_id")
                .agg(*[F.sum(c).alias(c) for c in counts], F.max("_listed").alias("_listed")))
    no_contact = F.col("contact_id").isNull()
    return (per_pair.groupBy("compaign_id")
            .agg(*[F.sum(c).alias(c) for c in counts],
                 F.sum(F.when(~no_contact & ~F.col("_listed"), F.col("events")).otherwise(none)).alias("off_list"),
                 F.sum(F.when(no_contact, F.col("events")).otherwise(none)).alias("null_contacts"))
            .where(F.col("events") > 0))


def first_positions(campaigns: DataFrame) -> DataFrame:
    """First 0-based list position of each listed contact per campaign."""
    return (recipients(campaigns).where(F.col("contact_id").isNotNull())
            .groupBy("compaign_id", "contact_id").agg(F.min("list_pos").alias("pos")))


def check_send_prefixes(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign day with sends: do the sent contacts form a list prefix, and did only the last opt out?"""
    ev = events.where(F.col("compaign_id").isNotNull() & F.col("contact_id").isNotNull()
                      & F.col("event_date").isNotNull() & F.col("event_type").isin("sent", "optout_click"))
    ev = ev.join(campaigns.select("compaign_id"), "compaign_id", "left_semi")
    per_contact = (ev.groupBy("compaign_id", event_day(ev).alias("date"), "contact_id")
                   .agg(F.max(_is("sent")).alias("_sent"), F.max(_is("optout_click")).alias("_opt")))
    with_pos = per_contact.join(first_positions(campaigns), ["compaign_id", "contact_id"], "left")
    sent_pos = F.when(F.col("_sent"), F.col("pos"))
    day = (with_pos.groupBy("compaign_id", "date")
           .agg(F.count_if("_sent").alias("sent_contacts"),
                F.count_if(F.col("_sent") & F.col("pos").isNotNull()).alias("_listed"),
                F.min(sent_pos).alias("_min"), F.max(sent_pos).alias("_max"),
                F.count_if("_opt").alias("optouts"),
                F.max(F.when(F.col("_opt"), F.col("pos"))).alias("_opt_pos"))
           .where(F.col("sent_contacts") > 0))
    is_prefix = ((F.col("_listed") == F.col("sent_contacts")) & (F.col("_min") == 0)
                 & (F.col("_max") == F.col("sent_contacts") - 1))
    optout_last = (F.col("optouts") == 0) | (
        (F.col("optouts") == 1) & F.coalesce(F.col("_opt_pos") == F.col("_max"), F.lit(False)))
    return day.select("compaign_id", "date", "sent_contacts",
                      F.coalesce(is_prefix, F.lit(False)).alias("is_prefix"), "optouts",
                      optout_last.alias("optout_last"))


def check_funnel_inequalities(events: DataFrame) -> DataFrame:
    """Campaign days whose daily metrics break the order sent >= delivered >= opens >= clicks."""
    d = metrics_daily_by_campaign(events)
    rules = {
        "sent_lt_delivered": F.col("total_sent") < F.col("total_delivered"),
        "delivered_lt_opens_spam": F.col("total_delivered") < F.col("total_opens") + F.col("total_spam"),
        "opens_lt_clicks_optouts": F.col("total_opens") < F.col("total_clicks") + F.col("total_optouts"),
        "clicks_lt_unique": F.col("total_clicks") < F.col("unique_clicks"),
    }
    flagged = d.select("date", "compaign_id", *[c.alias(n) for n, c in rules.items()])
    return flagged.where(reduce(lambda a, b: a | b, [F.col(n) for n in rules]))


def check_click_metadata(events: DataFrame) -> DataFrame:
    """Per campaign: clicks missing a target or cta, distinct targets and ctas, other rows with metadata."""
    ev = events.where(F.col("compaign_id").isNotNull())
    target, cta = metadata_entry_col("metadata", "target"), metadata_entry_col("metadata", "cta")
    base = (ev.groupBy("compaign_id")
            .agg(F.count_if(_is("click")).alias("clicks"),
                 F.count_if(_is("click") & target.isNull()).alias("clicks_without_target"),
                 F.count_if(_is("click") & cta.isNull()).alias("clicks_without_cta"),
                 F.count_if(~F.coalesce(_is("click"), F.lit(False)) & F.col("metadata").isNotNull()
                            & (F.size("metadata") > 0)).alias("other_with_metadata")))
    distinct = (ev.where(_is("click")).groupBy("compaign_id")
                .agg(F.count_distinct(target).alias("distinct_targets"),
                     F.count_distinct(cta).alias("distinct_ctas")))
    out = base.join(distinct, "compaign_id", "left")
    return out.select("compaign_id", "clicks", "clicks_without_target", "clicks_without_cta",
                      F.coalesce(F.col("distinct_targets"), F.lit(0)).alias("distinct_targets"),
                      F.coalesce(F.col("distinct_ctas"), F.lit(0)).alias("distinct_ctas"),
                      "other_with_metadata")


def _row_digest(df: DataFrame) -> Column:
    """A 256-bit digest of a whole row; maps count as their entries sorted by key."""
    values = [F.array_sort(F.map_entries(f.name)).alias(f.name) if f.dataType.typeName() == "map" else F.col(f.name)
              for f in df.schema.fields]
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*values), exact), 256))


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct, null and repeated keys, and exact copies of one table.

    One scan: rows are counted by key and digest, then by key, so a shuffle
    carries the key and 32 bytes of a row, never the row.
    """
    per_row = df.select(key, _row_digest(df).alias("_row")).groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_copies"))
    known = F.col(key).isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return per_key.agg(
        F.sum("_n").cast("long").alias("rows"), F.count_if(known).alias("distinct_keys"),
        total(F.when(~known, F.col("_n"))).alias("null_keys"),
        F.count_if(known & (F.col("_n") > 1)).alias("repeated_keys"),
        total(F.col("_copies")).alias("exact_copies"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "rows", "distinct_keys",
             "null_keys", "repeated_keys", "exact_copies")


def check_unique_keys(prospects: DataFrame, contacts: DataFrame, campaigns: DataFrame,
                      events: DataFrame) -> DataFrame:
    """Key profile of the four identified tables."""
    parts = [key_profile(prospects, "prospects", "prospect_id"),
             key_profile(contacts, "contacts", "contact_id"),
             key_profile(campaigns, "compaigns", "compaign_id"),
             key_profile(events, "email_events", "event_id")]
    return reduce(DataFrame.unionByName, parts)


def _reference(name: str, ids: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Checked, unresolved and null ids of one reference; ``ids`` has a single column ``id``."""
    counted = ids.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).cast("long").alias("id")).distinct() \
        .withColumn("_found", F.lit(True))
    joined = counted.join(parents, "id", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                   F.lit(0)).cast("long").alias("unresolved"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
    ).select(F.lit(name).alias("reference"), "checked", "unresolved", "null_ids")


def check_foreign_keys(prospects: DataFrame, contacts: DataFrame, campaigns: DataFrame, events: DataFrame,
                       feedbacks: DataFrame, issues: DataFrame) -> DataFrame:
    """Unresolved and null ids of every reference between the campaign tables."""
    pk_prospects = prospects.select("prospect_id")
    pk_contacts = contacts.select("contact_id")
    pk_campaigns = campaigns.select("compaign_id")

    def ids(df, column):
        return df.select(F.col(column).cast("long").alias("id"))

    list_ids = campaigns.select(F.explode("mailing_list").alias("id"))
    parts = [
        _reference("contacts.prospect_id", ids(contacts, "prospect_id"), pk_prospects),
        _reference("compaigns.mailing_list", list_ids, pk_contacts),
        _reference("email_events.compaign_id", ids(events, "compaign_id"), pk_campaigns),
        _reference("email_events.contact_id", ids(events, "contact_id"), pk_contacts),
        _reference("feedbacks.compaign_id", ids(feedbacks, "compaign_id"), pk_campaigns),
        _reference("feedbacks.contact_id", ids(feedbacks, "contact_id"), pk_contacts),
        _reference("issues.compaign_id", ids(issues, "compaign_id"), pk_campaigns),
        _reference("issues.contact_id", ids(issues, "contact_id"), pk_contacts),
    ]
    return reduce(DataFrame.unionByName, parts)


COST_PER_ENTRY = 4.2


def check_mailing_lists(campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per campaign: list size, distinct and repeated entries, unknown contacts, cost and date sanity."""
    known = contacts.select("contact_id").distinct()
    unknown = (recipients(campaigns).where(F.col("contact_id").isNotNull())
               .select("compaign_id", "contact_id").distinct()
               .join(known, "contact_id", "left_anti")
               .groupBy("compaign_id").agg(F.count(F.lit(1)).alias("unknown_contacts")))
    size = F.coalesce(F.size("mailing_list"), F.lit(0))
    distinct = F.coalesce(F.size(F.array_distinct(F.filter("mailing_list", lambda x: x.isNotNull()))), F.lit(0))
    expected_cost = F.floor(size * F.lit(COST_PER_ENTRY) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)
    base = campaigns.select(
        "compaign_id", size.cast("int").alias("list_size"), distinct.cast("int").alias("distinct_contacts"),
        (size - distinct).cast("int").alias("repeats"),
        F.when(F.col("cost").isNotNull(), F.abs(F.col("cost") - expected_cost) < F.lit(1e-6)).alias("cost_ok"),
        F.coalesce(F.col("start_date") > F.col("end_date"), F.lit(True)).alias("bad_dates"))
    out = base.join(unknown, "compaign_id", "left")
    return out.select("compaign_id", "list_size", "distinct_contacts", "repeats",
                      F.coalesce(F.col("unknown_contacts"), F.lit(0)).cast("int").alias("unknown_contacts"),
                      "cost_ok", "bad_dates")


def contact_id_collisions(prospects: DataFrame) -> DataFrame:
    """Contact ids that the digit-joining scheme gives to more than one company slot."""
    slots = prospect_slots(prospects).select("prospect_id", child_id("prospect_id", "ordinal").alias("contact_id"))
    counted = slots.groupBy("contact_id").agg(F.count(F.lit(1)).alias("slots")).where(F.col("slots") >= 2)
    ids = (slots.join(counted.select("contact_id"), "contact_id", "left_semi")
           .groupBy("contact_id").agg(F.array_sort(F.collect_set("prospect_id")).alias("prospect_ids")))
    return counted.join(ids, "contact_id").select("contact_id", "slots", "prospect_ids")


# --- distributions ---------------------------------------------------------

FUNNEL_RATES = [(outcome, round(p, 9)) for outcome, p in OUTCOMES]


def _checked_values(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One ``(check, value)`` row per checked column of each row: a single scan of ``df``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), col.cast("string").alias("value"))
                      for name, col in checks.items()])
    return df.select(F.inline(pairs))


def check_distributions(contacts: DataFrame, campaigns: DataFrame, events: DataFrame,
                        issues: DataFrame) -> DataFrame:
    """Observed frequencies of generated categories and funnel outcomes against their stated weights.

    One row per (check, value) with the sample size (non-null values of the
    check, unexpected ones included), hits, observed share, expected share,
    z-score and whether it lies within five standard errors.  Each table is
    scanned once; all checks share one aggregate and one join with the small
    table of expected shares.
    """
    spark = contacts.sparkSession
    expected = {
        "contacts.source": vocab.SOURCES,
        "contacts.device": vocab.DEVICES,
        "contacts.department": [(d, 1) for d in vocab.DEPARTMENTS],
        "compaigns.template": [(f"Template {i}", 1) for i in range(vocab.N_TEMPLATES)],
        "issues.complaint_type": vocab.COMPLAINT_TYPES,
        "email_events.outcome": FUNNEL_RATES,
        "email_events.cta": vocab.CTAS,
    }
    rows = []
    for check, weights in expected.items():
        total = float(sum(w for _, w in weights))
        rows += [(check, v, float(w) / total) for v, w in weights]
    exp = spark.createDataFrame(rows, "check string, value string, expected double")
    values = reduce(DataFrame.unionByName, [
        _checked_values(contacts, {"contacts.source": F.col("source"), "contacts.device": F.col("device"),
                                   "contacts.department": F.col("department")}),
        _checked_values(campaigns, {"compaigns.template": F.col("template")}),
        _checked_values(issues.select(F.explode("complaint_type").alias("t")), {"issues.complaint_type": F.col("t")}),
        _checked_values(send_outcomes(events), {"email_events.outcome": F.col("outcome")}),
        _checked_values(events.where(_is("click")), {"email_events.cta": metadata_entry_col("metadata", "cta")}),
    ])
    counts = values.where(F.col("value").isNotNull()).groupBy("check", "value").agg(
        F.count(F.lit(1)).alias("hits"))
    both = exp.join(counts, ["check", "value"], "full_outer").withColumn(
        "n", F.coalesce(F.sum("hits").over(Window.partitionBy("check")), F.lit(0)))
    joined = both.where(F.col("expected").isNotNull())
    hits = F.coalesce(F.col("hits"), F.lit(0))
    observed = F.when(F.col("n") > 0, hits / F.col("n"))
    se = F.sqrt(F.col("expected") * (F.lit(1.0) - F.col("expected")) / F.col("n"))
    z = F.when(se > 0, (observed - F.col("expected")) / se)
    return joined.select("check", "value", F.col("n").cast("long").alias("n"), hits.cast("long").alias("hits"),
                         "expected", observed.alias("observed"), z.alias("z_score"),
                         F.coalesce(F.abs(z) <= 5, F.lit(False)).alias("within_5se"))
