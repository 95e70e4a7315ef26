"""Listing-card extraction from fetched HTML pages.

A *card* is a ``div`` whose class tokens are exactly the card class tokens,
in order.  Its *listing block* is the first descendant ``div`` whose class
tokens are exactly the block's tokens.  Every attribute of the block is
returned as a map: names lower-cased, character references decoded, a
repeated attribute taking its last value and a valueless one ``''``.
Comments and ``script``/``style`` content are never searched, and blocks
outside any card are ignored.

Parsing runs in a row-wise Python function with the standard library's tolerant
HTML tokenizer: one pass per page, no shuffle, and only ``html`` crosses into
Python.  Pages are large, so they go there a hundred at a time; Arrow batches of
thousands would take hundreds of MB in every worker.
"""

from __future__ import annotations

import json
import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.schemas import CARD_CLASS, INFO_CLASS

# The parsing code runs on executors.  It only needs the standard library,
# so it is shipped with each job by value: executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

# Cards leave Python as JSON text (one string per card, NULL without a
# block) and become maps on the JVM side, which is much cheaper than
# converting nested maps through Arrow.
CARDS_TEXT_TYPE = T.ArrayType(T.StringType())
ATTRS_TYPE = T.MapType(T.StringType(), T.StringType())


class _CardScanner(HTMLParser):
    """Collects, per card in document order, the attributes of its first block."""

    def __init__(self, card_tokens: list[str], info_tokens: list[str]):
        # Text content is never used, so character references in it are left
        # alone; attribute values are always decoded by the tokenizer.
        super().__init__(convert_charrefs=False)
        self.card_tokens = card_tokens
        self.info_tokens = info_tokens
        self.stack: list[tuple[str, int | None]] = []
        self.cards: list[dict[str, str] | None] = []

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def _open(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        card_index = None
        if tag == "div":
            values = {name: ("" if value is None else value) for name, value in attrs}
            tokens = values["class"].split() if "class" in values else []
            if tokens == self.info_tokens:
                for _, idx in self.stack:
                    if idx is not None and self.cards[idx] is None:
                        self.cards[idx] = values
            if tokens == self.card_tokens:
                card_index = len(self.cards)
                self.cards.append(None)
        self.stack.append((tag, card_index))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return


def scan_cards(html: str | None, card_class: str = CARD_CLASS, info_class: str = INFO_CLASS) -> list[dict | None]:
    """Cards of one page in document order: the block's attributes, or None."""
    if not html:
        return []
    marker = card_class.split()[-1] if card_class.split() else card_class
    if marker not in html and "&" not in html:
        return []
    scanner = _CardScanner(card_class.split(), info_class.split())
    scanner.feed(html)
    scanner.close()
    return scanner.cards


def page_cards(
    pages: DataFrame,
    carry: tuple[str, ...] = (),
    card_class: str = CARD_CLASS,
    info_class: str = INFO_CLASS,
) -> DataFrame:
    """Per page: ``page_id``, the ``carry`` columns and ``cards``.

    ``cards`` is an array with one element per card in document order: the
    listing block's attribute map, or NULL for a card without a block.
    """
    inp = pages.select("page_id", *carry, "html")
    # Pages are parsed where they are read.  Only a table that fits a single
    # split (128 MB unless configured otherwise) is spread over the cores first.
    if not inp.isStreaming and inp.rdd.getNumPartitions() == 1:
        inp = inp.repartition(pages.sparkSession.sparkContext.defaultParallelism)

    def parse(html: str | None) -> list[str | None]:
        return [None if c is None else json.dumps(c) for c in scan_cards(html, card_class, info_class)]

    # Called non-deterministic so that no later filter repeats the parsing.
    parsed = F.udf(parse, CARDS_TEXT_TYPE, useArrow=False).asNondeterministic()
    texts = inp.select("page_id", *carry, parsed("html").alias("cards"))
    return texts.withColumn("cards", F.transform("cards", lambda c: F.from_json(c, ATTRS_TYPE)))


def explode_cards(per_page: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per card that has a listing block: page_id, pos, attrs."""
    exploded = per_page.select("page_id", *carry, F.posexplode("cards").alias("pos", "attrs"))
    return exploded.where(F.col("attrs").isNotNull()).select("page_id", *carry, F.col("pos").cast("int"), "attrs")


def card_counts(per_page: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per page: number of cards and number of cards with a listing block."""
    return per_page.select(
        "page_id",
        *carry,
        F.size("cards").cast("int").alias("cards"),
        F.size(F.filter("cards", lambda c: c.isNotNull())).cast("int").alias("listings"),
    )
