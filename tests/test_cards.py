"""Listing-card extraction from HTML, and the bronze rows built from it.

Every page below is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import html

import pytest
from pyspark.sql import functions as F

from listingkit.plans.bronze import pages_to_bronze
from listingkit.sources.cards import explode_cards, page_cards, scan_cards
from listingkit.sources.pages import split_page_status

CARD = '<div class="row ListingCell-row ListingCell-agent-redesign">{}</div>'
INFO = '<div class="ListingCell-AllInfo ListingUnit" {}></div>'


def card(attrs: str = 'data-sku="A"', body: str = "") -> str:
    return CARD.format(body + INFO.format(attrs))


def test_fixture_card_attributes():
    page = card(
        'data-sku="A" data-price="5000000" data-category="house" '
        'data-subcategories="[&quot;house&quot;,&quot;detached&quot;]" data-subdivisionname="Oak &amp; Pine" '
        'data-geo-point="[14.6,121.0]"'
    )
    (attrs,) = scan_cards(page)
    assert attrs["data-sku"] == "A"
    assert attrs["data-subcategories"] == '["house","detached"]'
    assert attrs["data-subdivisionname"] == "Oak & Pine"


def test_card_without_block_uses_a_position():
    page = CARD.format("<p>no block</p>") + card('data-sku="B"')
    cards = scan_cards(page)
    assert cards[0] is None and cards[1]["data-sku"] == "B"


def test_first_of_two_blocks():
    page = CARD.format(INFO.format('data-sku="first"') + INFO.format('data-sku="second"'))
    assert scan_cards(page)[0]["data-sku"] == "first"


def test_block_at_any_depth():
    page = CARD.format("<div><section><div>" + INFO.format('data-sku="deep"') + "</div></section></div>")
    assert scan_cards(page)[0]["data-sku"] == "deep"


@pytest.mark.parametrize(
    "page",
    [
        INFO.format('data-sku="loose"'),
        "<!-- " + card() + " -->",
        "<script>var x = '" + card() + "';</script>",
        '<div class="ListingCell-row row ListingCell-agent-redesign">' + INFO.format("") + "</div>",
        '<div class="row ListingCell-row ListingCell-agent-redesign extra">' + INFO.format("") + "</div>",
    ],
)
def test_not_a_card(page):
    assert scan_cards(page) == []


def test_attribute_rules():
    page = card('data-sku="A" data-furnished data-price="" DATA-BEDROOMS="4" data-sku="Z" data-category="a &gt; b" data-year_built="&#241;"')
    attrs = scan_cards(page)[0]
    assert attrs["data-furnished"] == ""
    assert attrs["data-price"] == ""
    assert attrs["data-bedrooms"] == "4"
    assert attrs["data-sku"] == "Z"
    assert attrs["data-category"] == "a > b"
    assert attrs["data-year_built"] == "ñ"


def test_unclosed_break_and_whitespace_between_class_tokens():
    page = '<div class="row  ListingCell-row\nListingCell-agent-redesign"><br><p>x<br>' + INFO.format('data-sku="A"') + "</div>"
    assert scan_cards(page)[0]["data-sku"] == "A"


def test_empty_and_missing_pages():
    assert scan_cards(None) == []
    assert scan_cards("") == []
    assert scan_cards("<html><body>No results</body></html>") == []


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, status_code int, fetched_at timestamp_ntz, html string")


def test_bronze_rows_and_defaults(spark):
    day = dt.datetime(2026, 5, 1, 3, 0)
    page = card('data-sku="A" data-subcategories="[\'lot\']" data-geo-point="[N/A, N/A]"') + card(
        'data-sku="B" data-subcategories="(&quot;a&quot;,)" data-geo-point="[&quot;14.5&quot;, &quot;121&quot;]"'
    )
    pages = _pages(
        spark,
        [
            (1, "u1", 200, day, page),
            (1, "u1", 200, day, page),  # the same fetch stored twice
            (2, "u2", 404, day, card('data-sku="X"')),
            (3, "u3", None, day, None),
            (4, "u4", 200, day, None),
        ],
    )
    rows = pages_to_bronze(pages, "2026-09-02").orderBy("pos").collect()
    assert [r.sku for r in rows] == ["A", "B"]
    a, b = rows
    assert a.price == "N/A" and a.new_development == "false" and a.subcategory == ["lot"] and a.geo_point is None
    assert b.subcategory is None and b.geo_point == [14.5, 121.0]
    assert a.date_ingested == dt.date(2026, 9, 2) and a.page_id == 1 and (a.pos, b.pos) == (0, 1)


def test_failed_pages_split(spark):
    day = dt.datetime(2026, 5, 1, 3, 0)
    pages = _pages(spark, [(1, "a", 200, day, ""), (2, "b", 503, day, None), (3, "c", None, day, None)])
    ok, failed = split_page_status(pages)
    assert {r.page_id for r in ok.collect()} == {1}
    assert {r.page_id for r in failed.collect()} == {2, 3}


def test_render_then_extract_round_trip(spark, sf0001):
    """Cards rendered from stored bronze rows extract back to the same fields."""
    bronze = spark.read.parquet(f"{sf0001}/bronze_listings.parquet").dropDuplicates(["date_ingested", "page_id", "pos"])
    finite = F.forall("geo_point", lambda x: x.isNotNull() & ~F.isnan(x))
    rows = bronze.where(F.col("subcategory").isNotNull() & F.col("geo_point").isNotNull() & finite).limit(200).collect()

    def render(r):
        attrs = {
            "data-price": r.price,
            "data-category": r.category,
            "data-subcategories": "[" + ",".join('"' + s + '"' for s in r.subcategory) + "]",
            "data-sku": r.sku,
            "data-bedrooms": r.bedrooms,
            "data-geo-point": "[" + ",".join(repr(x) for x in r.geo_point) + "]",
        }
        text = " ".join(f'{k}="{html.escape(v, quote=True)}"' for k, v in attrs.items())
        return card(text)

    page = "".join(render(r) for r in rows)
    pages = _pages(spark, [(7, "u", 200, dt.datetime(2026, 5, 1), page)])
    out = pages_to_bronze(pages, "2026-05-01").orderBy("pos").collect()
    assert len(out) == len(rows)
    for want, got in zip(rows, out):
        assert (got.price, got.category, got.sku, got.bedrooms) == (want.price, want.category, want.sku, want.bedrooms)
        assert got.subcategory == list(want.subcategory)
        assert got.geo_point == list(want.geo_point)


def test_pages_of_other_sites_have_no_cards(spark, sf0001):
    """The general web-page table holds no listing markup, so it yields no cards."""
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    ok = pages.select("page_id", "html")
    assert explode_cards(page_cards(ok)).count() == 0


def test_random_cards_round_trip():
    # Made-up cards with random attributes; the expected map follows the extraction rules.
    import random

    rng = random.Random(5)
    alphabet = "abcXYZ 0123&<>\"'ñ-_,[]"
    names = ["data-price", "data-sku", "data-category", "data-subcategories", "data-geo-point", "data-x"]
    cards, expected = [], []
    for _ in range(300):
        attrs, text = {}, []
        for name in rng.sample(names, rng.randint(0, len(names))):
            for _ in range(rng.choice([1, 1, 1, 2])):  # sometimes repeated: the last wins
                value = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
                shown = name.upper() if rng.random() < 0.2 else name
                if value == "" and rng.random() < 0.3:
                    text.append(shown)  # valueless attribute
                    attrs[name] = ""
                    continue
                quote = rng.choice(['"', "'"])
                escaped = html.escape(value, quote=True)
                text.append(f"{shown}={quote}{escaped}{quote}")
                attrs[name] = value
        has_block = rng.random() < 0.9
        body = INFO.format(" ".join(text)) if has_block else "<p>no block</p>"
        cards.append(CARD.format("<span>x</span>" + body))
        expected.append({"class": "ListingCell-AllInfo ListingUnit", **attrs} if has_block else None)
    got = scan_cards("<html><body>" + "\n".join(cards) + "</body></html>")
    assert got == expected


def test_cards_per_page_counts(spark):
    from listingkit.plans.bronze import distinct_ok_pages
    from listingkit.sources.cards import card_counts

    day = dt.datetime(2026, 5, 1, 3, 0)
    # Made-up pages: two cards (one without a block), no cards, a repeated fetch, a failed fetch.
    pages = _pages(
        spark,
        [
            (1, "a", 200, day, card('data-sku="A"') + CARD.format("<p>x</p>")),
            (2, "b", 200, day, "<html><body>No results</body></html>"),
            (3, "c", 200, day, card('data-sku="C"')),
            (3, "c", 200, day, card('data-sku="C"')),
            (4, "d", 503, day, card('data-sku="D"')),
        ],
    )
    per_page = page_cards(distinct_ok_pages(pages), ("url",)).dropDuplicates(["page_id"])
    got = {r.page_id: (r.cards, r.listings) for r in card_counts(per_page, ("url",)).collect()}
    assert got == {1: (2, 1), 2: (0, 0), 3: (1, 1)}
