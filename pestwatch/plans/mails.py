"""The report mails: section tables, finished bodies, digests and the outbox.

A section is printed in parts of a fixed number of rows where its tables are
stored one by one. A mail body is a single value, as a mail is sent whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.functions import markup
from pestwatch.operators import sections, watchlists
from pestwatch.operators.display import CA_LAYOUT, COMMENTS_LAYOUT, LINKS, SUMMARY_DISPLAY_NAMES, US_LAYOUT
from pestwatch.operators.versions import latest_where
from pestwatch.plans import comment_report as CR
from pestwatch.plans.reports import titled_report
from pestwatch.session import broadcast_if_small, job_dir
from pestwatch.sources.tables import read_table

PART_ROWS = 500
FIELDS = {heading: field for field, heading in SUMMARY_DISPLAY_NAMES.items()}


def printed_row(layout: tuple[str, ...]) -> Column:
    return markup.table_row({heading: F.col(FIELDS[heading]) for heading in layout}, LINKS)


def day_rows(spark: SparkSession, base: str, day) -> DataFrame:
    """Both legs' rows of a day, each with its table's title and headings and its own HTML."""
    rows = titled_report(spark, base, day, day)
    rows = rows.withColumnsRenamed({"first_image": "image_urls", "posted_at": "created_at"})
    html = F.when(F.col("leg") == "CA", printed_row(CA_LAYOUT)).otherwise(printed_row(US_LAYOUT))
    return rows.select("leg", "section_no", "section", "title", "row_no", html.alias("html"))


def leg_table(rows: Column) -> Column:
    return F.when(F.col("leg") == "CA", markup.table(CA_LAYOUT, rows)).otherwise(markup.table(US_LAYOUT, rows))


def in_order(*order: str) -> Column:
    """The ``html`` of a group's rows by ``order``, as an array."""
    return F.transform(F.array_sort(F.collect_list(F.struct(*order, "html"))), lambda r: r["html"])


def section_tables(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF, part_rows: int = PART_ROWS) -> DataFrame:
    """The sections of the day before ``as_of`` as titled tables of at most ``part_rows`` rows; only non-empty sections appear."""
    rows = day_rows(spark, base, C.as_date(as_of) - dt.timedelta(days=1))
    parts = rows.groupBy("leg", "section", "title", F.floor(F.col("row_no") / part_rows).cast("int").alias("part"))
    parts = parts.agg(F.count("*").alias("n_rows"), in_order("row_no").alias("rows"))
    return parts.select("leg", "section", "part", "title", "n_rows", markup.titled(F.col("title"), leg_table(F.col("rows"))).alias("html"))


def shorten_links(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The section tables with every link shortened to ' URL ' and no new-window target."""
    return section_tables(spark, base, as_of).select("leg", "section", "part", markup.shorten_links(F.col("html")).alias("html"))


def flagged_rows(spark: SparkSession, base: str, as_of) -> DataFrame:
    """The comment report's rows in printing order, with their HTML."""
    first, last = CR.window_days(as_of)
    taxon = F.col("taxon")
    details = {
        "name": taxon["preferred_common_name"], "name_alt": taxon["name"], "uri": F.col("uri"), "image_urls": C.first_image(),
        "created_at": C.posted_at(), "flagged_comments": F.col("flagged_comment"), "flagged_terms": F.col("term"),
    }
    hits = CR.comment_hits(spark, base, first, last, keep=("taxon", "uri", "photos", "created_at", "created_at_details")).withColumns(details)
    newest_first = -F.unix_micros("created_at")
    return hits.select("posted_day", newest_first.alias("age"), "id", "comment_pos", "term", printed_row(COMMENTS_LAYOUT).alias("html"))


def mail_tables(spark: SparkSession, base: str, as_of) -> DataFrame:
    """(report, html): all tables of each mail, links shortened; '' for a mail without rows."""
    sections = day_rows(spark, base, C.as_date(as_of) - dt.timedelta(days=1)).groupBy("leg", "section_no", "title").agg(in_order("row_no").alias("rows"))
    sections = sections.select("leg", "section_no", markup.titled(F.col("title"), leg_table(F.col("rows"))).alias("html"))
    observations = sections.agg(F.array_join(in_order("leg", "section_no"), "").alias("html")).withColumn("report", F.lit("observations"))
    flagged = flagged_rows(spark, base, as_of).agg(in_order("posted_day", "age", "id", "comment_pos", "term").alias("rows"))
    table = markup.titled(F.lit(config.COMMENTS_SECTION_TITLE), markup.table(COMMENTS_LAYOUT, F.col("rows")))
    comments = flagged.select(F.when(F.size("rows") > 0, table).otherwise("").alias("html"), F.lit("comments").alias("report"))
    return observations.unionByName(comments).select("report", markup.shorten_links(F.col("html")).alias("html"))


def finished(summary: Column, tables: Column) -> Column:
    """A whole mail body; one without tables says that nothing was found."""
    empty = F.when(F.col("report") == "comments", config.COMMENTS_EMPTY_MESSAGE).otherwise(config.OBSERVATIONS_EMPTY_MESSAGE)
    content = F.when(tables == "", F.concat(F.lit("<p>"), empty, F.lit("</p>"))).otherwise(tables)
    return F.concat(F.lit("<html><body>"), summary, content, F.lit("</body></html>"))


def report_mails(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Write the body of both mails, then read every printed row back from what was written."""
    path = f"{job_dir(spark, 'report_mails', base=base)}/bodies/as_of={C.as_date(as_of)}"
    bodies = mail_tables(spark, base, as_of).select("report", finished(F.lit(""), F.col("html")).alias("body"))
    bodies.write.mode("overwrite").parquet(path)
    rows = markup.read_tables(spark.read.schema(bodies.schema).parquet(path), "body")
    printed = lambda heading: F.coalesce(F.col("cells")[heading], F.lit(""))
    return rows.select(
        "report", "table_no", "title", "row_no", printed("Observation URL").alias("uri"), printed("Scientific Name").alias("scientific_name"),
        printed("Flagged Comments").alias("flagged_comment"), printed("Flagged Terms").alias("term"),
    )


def observations_digest_rows(spark: SparkSession, base: str, day) -> DataFrame:
    """US-listed rows posted on ``day`` in the US box, with their section."""
    ids = broadcast_if_small(
        watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_US_WATCHLIST).withColumnRenamed("taxon_id", "_t")
    )

    def keep(df: DataFrame) -> DataFrame:
        return df.filter(C.posted_on(day) & C.in_box(config.US_BOX)).join(ids, F.col("taxon.id") == F.col("_t"), "left_semi")

    rows = latest_where(read_table(spark, base, "observations"), keep)
    group = F.col("taxon.iconic_taxon_name")
    return rows.select("id", sections.section_no(group).alias("section_no"), sections.section_name(group).alias("section"))


def report_digest(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Two rows: the observations digest for the day before ``as_of`` and the comments digest for the seven days before.

    The body lists the digest's sections with their sizes, then prints the whole report.
    """
    day = C.as_date(as_of) - dt.timedelta(days=1)
    sizes = observations_digest_rows(spark, base, day).groupBy("section_no", "section").agg(F.count_distinct("id").alias("n"))
    titled = F.struct("section_no", F.concat(F.lit("US iconic_taxa: "), F.col("section")).alias("title"), "n")
    observations = sizes.agg(F.array_sort(F.collect_list(titled)).alias("s")).select(F.lit("observations").alias("report"), F.lit(day).alias("period_start"), "s")
    first, last = CR.window_days(as_of)
    flagged = CR.stored_comment_report(spark, base, as_of, refresh=True).agg(F.count("*").alias("n")).where("n > 0")
    flagged = flagged.agg(F.collect_list(F.struct(F.lit(1).alias("section_no"), F.lit(config.COMMENTS_SECTION_TITLE).alias("title"), "n")).alias("s"))
    comments = flagged.select(F.lit("comments").alias("report"), F.lit(first).alias("period_start"), "s")
    digests = observations.unionByName(comments).join(mail_tables(spark, base, as_of), "report")

    n_rows = F.aggregate("s", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    about = F.when(F.col("report") == "comments", "Alert terms in insect comments").otherwise("Watch-list sightings")
    period = F.when(F.col("report") == "comments", F.concat(F.lit(f"{first} to "), F.lit(str(last)))).otherwise(str(day))
    lines = F.transform("s", lambda x: F.concat(F.lit("<p>"), markup.escape(x["title"]), F.lit(": "), x["n"].cast("string"), F.lit("</p>")))
    return digests.select(
        "report", "period_start", F.lit(last).alias("period_end"), F.when(n_rows > 0, "ok").otherwise("empty").alias("status"), n_rows.alias("n_rows"),
        F.transform("s", lambda x: x["title"]).alias("section_titles"),
        F.concat(about, F.lit(", "), period, F.when(n_rows == 0, ": none").otherwise("")).alias("subject"),
        finished(F.array_join(lines, ""), F.col("html")).alias("body"),
    )


def outbox_messages(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One message per active recipient address and report.

    The messages are written as a table with a partition per ``period_end``, which is replaced even by no messages.
    """
    recipients = read_table(spark, base, "recipients").filter(F.col("active") & F.col("email").isNotNull())
    addresses = recipients.select("report", F.lower(F.trim(F.col("email"))).alias("email")).distinct()
    digest = report_digest(spark, base, as_of)
    messages = addresses.join(digest, "report").select(
        "report", "email", F.lit(config.SENDER).alias("sender"), "subject", "body"
    )
    period_end = C.as_date(as_of) - dt.timedelta(days=1)
    path = f"{job_dir(spark, 'outbox', base=base)}/messages/period_end={period_end}"
    messages.write.mode("overwrite").parquet(path)
    out = spark.read.schema(messages.schema).parquet(path)
    return out.select("report", "email", F.lit(period_end).alias("period_end"), "subject", "body")
