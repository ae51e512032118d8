"""Approximate statistics against exact computations, and rendered reports parsed back into their rows."""

import datetime as dt
import html
import math
import os
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.functions import markup
from pestwatch.operators.display import CA_LAYOUT, US_LAYOUT
from pestwatch.operators.versions import latest_versions
from pestwatch.plans import comment_report, mails, stats
from pestwatch.plans.reports import titled_report
from pestwatch.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_hold_their_rank(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    q = stats.posting_delay_quantiles(spark, base)
    rows = latest_versions(read_table(spark, base, "observations")).select(
        stats.group_label().alias("group"),
        C.hours_between(C.posted_at(), F.col("observed_on")).alias("posting_delay_h"),
        C.hours_between(F.col("fetched_at"), C.posted_at()).alias("landing_delay_h"),
    )
    exact = {}
    for measure in ("posting_delay_h", "landing_delay_h"):
        for r in rows.filter(F.col(measure).isNotNull()).groupBy("group").agg(F.collect_list(measure).alias("v")).collect():
            exact[(r["group"], measure)] = sorted(r["v"])
    got = q.collect()
    assert {(r["group"], r["measure"]) for r in got} == set(exact)
    for r in got:
        values = exact[(r["group"], r["measure"])]
        n = len(values)
        assert r["n"] == n
        slack = math.ceil(n / stats.QUANTILE_ACCURACY) + 1
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            at_most = sum(x <= v for x in values)
            below = sum(x < v for x in values)
            target = math.ceil(p * n)
            assert below < target + slack and at_most >= target - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_observers_near_exact(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {(r["posted_day"], r["group"]): r for r in stats.approx_daily_observers(spark, base).collect()}
    obs = read_table(spark, base, "observations")
    exact = (
        obs.select(C.posted_day().alias("posted_day"), stats.group_label().alias("group"), F.col("user.id").alias("u"), "id")
        .filter(F.col("posted_day").isNotNull())
        .groupBy("posted_day", "group")
        .agg(F.count_distinct("u").alias("u"), F.count_distinct("id").alias("n"))
        .collect()
    )
    assert {(r["posted_day"], r["group"]) for r in exact} == set(got)
    for r in exact:
        g = got[(r["posted_day"], r["group"])]
        assert g["n_rows"] == r["n"]
        assert abs(g["n_observers"] - r["u"]) <= max(1, 0.05 * r["u"])


class TableRows(HTMLParser):
    """Collects the text of every <th>/<td> cell, row by row, from rendered tables."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.row, self.cell, self.links = [], None, None, []

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.row = []
        elif tag in ("td", "th"):
            self.cell = ""
        elif tag == "a":
            self.links.append(dict(attrs))

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.row is not None:
            self.row.append(self.cell)
            self.cell = None
        elif tag == "tr":
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data


@pytest.mark.parametrize("folder,part_rows", [("sf0.01", mails.PART_ROWS), ("odd", 3)])
def test_section_tables_parse_back_to_their_rows(spark, data_dir, folder, part_rows):
    base = os.path.join(data_dir, folder)
    day = C.as_date(config.DEFAULT_AS_OF) - dt.timedelta(days=1)
    rows = [r.asDict() for r in titled_report(spark, base, day, day).withColumns({c: F.col(c).cast("string") for c in ("posted_at", "observed_at", "id")}).collect()]
    fields = {**mails.FIELDS, "Image URLs": "first_image", "Posted On": "posted_at"}
    seen = 0
    for t in mails.section_tables(spark, base, config.DEFAULT_AS_OF, part_rows=part_rows).collect():
        parser = TableRows()
        parser.feed(t["html"])
        layout = CA_LAYOUT if t["leg"] == "CA" else US_LAYOUT
        printed = sorted((r for r in rows if r["title"] == t["title"] and r["row_no"] // part_rows == t["part"]), key=lambda r: r["row_no"])
        assert parser.rows == [list(layout), *[["" if r[fields[h]] is None else r[fields[h]] for h in layout] for r in printed]]
        assert all(link.get("target") == "_blank" for link in parser.links)
        assert len(printed) == t["n_rows"] <= part_rows
        seen += len(printed)
    assert seen == len(rows) > 0


def test_shortened_links_keep_their_targets(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    full = {(r["leg"], r["section"], r["part"]): r["html"] for r in mails.section_tables(spark, base).collect()}
    short = mails.shorten_links(spark, base).collect()
    assert {(r["leg"], r["section"], r["part"]) for r in short} == set(full)
    for r in short:
        before, after = TableRows(), TableRows()
        before.feed(full[(r["leg"], r["section"], r["part"])])
        after.feed(r["html"])
        assert [link["href"] for link in after.links] == [link["href"] for link in before.links]
        assert all("target" not in link for link in after.links)
        assert r["html"].count("> URL </a>") == len(after.links)


def test_tables_give_back_whatever_they_print(spark):
    # Made up for the test: values that look like markup, entities or empty space.
    odd = [None, "", " ", "<td>x</td><tr>", "&lt;b&gt; &amp;amp;", 'a"b\'c', "line\r\nbreak\t\u00a0", "</h3><h3>", '<a href="u">', "\\1 $1 é 東京 🙂"]
    rows = spark.createDataFrame([(i, v, odd[-1 - i]) for i, v in enumerate(odd)], "n int, text string, url string")
    cells = markup.table_row({"Text": F.col("text"), "Link": F.col("url")}, ("Link",))
    page = rows.select("n", cells.alias("html")).agg(mails.in_order("n").alias("rows"))
    page = page.select(F.lit("r").alias("report"), F.concat(*[markup.titled(F.lit(t), markup.table(("Text", "Link"), F.col("rows"))) for t in ("One", "<Two> & more")]).alias("body"))
    for body in (page, page.select("report", markup.shorten_links(F.col("body")).alias("body"))):
        read = markup.read_tables(body, "body").collect()
        assert sorted((r.table_no, r.title, r.row_no, r.cells["Text"], r.cells["Link"]) for r in read) == [
            (t, title, i, v or "", odd[-1 - i] or "") for t, title in ((1, "One"), (2, "<Two> & more")) for i, v in enumerate(odd)
        ]


def test_rows_read_from_a_long_table_do_not_carry_it_along(spark):
    rows = spark.range(6000).select("id", markup.table_row({"Text": F.format_string("%0400d", "id")}).alias("html"))
    page = rows.agg(mails.in_order("id").alias("rows")).select(markup.titled(F.lit("Long"), markup.table(("Text",), F.col("rows"))).alias("body"))
    read = markup.read_tables(page, "body").select("row_no", F.col("cells")["Text"].cast("long").alias("n"))
    assert [tuple(r) for r in read.agg(F.count("*"), F.sum((F.col("row_no") == F.col("n")).cast("int"))).collect()] == [(6000, 6000)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mails_print_every_report_row(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    day = C.as_date(config.DEFAULT_AS_OF) - dt.timedelta(days=1)
    rows = titled_report(spark, base, day, day).select("leg", "section_no", "title", "row_no", "uri", "name_alt").collect()
    tables = {t: i for i, t in enumerate(dict.fromkeys(r.title for r in sorted(rows, key=lambda r: (r.leg, r.section_no))), 1)}
    expected = {("observations", tables[r.title], r.title, r.row_no, r.uri, r.name_alt or "", "", "") for r in rows}
    found = mails.report_mails(spark, base).collect()
    assert {tuple(r) for r in found if r.report == "observations"} == expected
    flagged = comment_report.comment_report(spark, base).select("flagged_comment", "term").collect()
    comments = [r for r in found if r.report == "comments"]
    assert sorted((r.flagged_comment, r.term) for r in comments) == sorted(map(tuple, flagged))
    assert sorted(r.row_no for r in comments) == list(range(len(flagged)))


def test_digest_and_outbox_follow_the_sections(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    digests = {r["report"]: r for r in mails.report_digest(spark, base).collect()}
    day = C.as_date(config.DEFAULT_AS_OF) - dt.timedelta(days=1)
    obs = digests["observations"]
    rows = mails.observations_digest_rows(spark, base, day).collect()
    assert obs["n_rows"] == len({r["id"] for r in rows})
    assert obs["status"] == ("ok" if rows else "empty")
    sections = sorted({(r["section_no"], r["section"]) for r in rows})
    assert obs["section_titles"] == ["US iconic_taxa: " + s for _, s in sections]
    assert str(day) in obs["subject"] and "<table" in obs["body"]
    for title in obs["section_titles"]:
        assert html.escape(title) in obs["body"]
    recipients = read_table(spark, base, "recipients").collect()
    wanted = {(r["report"], r["email"].strip().lower()) for r in recipients if r["active"] and r["email"] is not None}
    wanted = {(rep, mail) for rep, mail in wanted if rep in digests}
    messages = mails.outbox_messages(spark, base).collect()
    assert sorted((m["report"], m["email"]) for m in messages) == sorted(wanted)
    for m in messages:
        assert m["subject"] == digests[m["report"]]["subject"] and m["body"] == digests[m["report"]]["body"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comments_digest_counts_the_report(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    com = {r["report"]: r for r in mails.report_digest(spark, base).collect()}["comments"]
    n = comment_report.comment_report(spark, base).count()
    first, last = comment_report.window_days(config.DEFAULT_AS_OF)
    assert (com["period_start"], com["period_end"]) == (first, last)
    assert com["n_rows"] == n
    assert com["status"] == ("ok" if n else "empty")
    assert com["section_titles"] == ([config.COMMENTS_SECTION_TITLE] if n else [])
    assert (config.COMMENTS_EMPTY_MESSAGE in com["body"]) == (n == 0)
    assert f"{first} to {last}" in com["subject"]


def test_digest_forgets_comments_that_are_gone(spark, data_dir, tmp_path):
    base, copy = os.path.join(data_dir, "sf0.01"), str(tmp_path)
    for name in ("observations", "species_roles", "places", "project_responses", "photo_scores"):
        read_table(spark, base, name).write.parquet(f"{copy}/{name}.parquet")
    before = {r["report"]: r for r in mails.report_digest(spark, copy).collect()}["comments"]
    read_table(spark, base, "observations").limit(0).write.mode("overwrite").parquet(f"{copy}/observations.parquet")
    after = {r["report"]: r for r in mails.report_digest(spark, copy).collect()}["comments"]
    assert before["n_rows"] > 0 == after["n_rows"]
